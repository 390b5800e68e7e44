"""Column expressions for counts, rates and pass/fail statuses."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_count(alias: str) -> Column:
    """Return a row count aggregate with the given alias."""
    return F.expr(f"count(*) AS {alias}")


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, keeping its name and coalescing null sums to 0."""
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns]


def flag_rate(flag: Column | str) -> Column:
    """Return the fraction of rows where ``flag`` is true. Null flags count in the denominator."""
    return F.try_divide(F.count_if(flag), F.count("*"))


def rounded_ratio(numerator: str, denominator: str, per: int, digits: int) -> Column:
    """Return ``numerator / denominator * per``, rounded half away from zero to ``digits`` places.

    Returns null if the denominator is null or zero. Uses integer arithmetic, since a floating-point
    quotient can fall just below an exact half and round the wrong way.
    """
    scale = 10**digits
    abs_denominator = f"nullif(abs(CAST({denominator} AS BIGINT)), 0)"
    scaled_ratio = f"(CAST({numerator} AS DECIMAL(20)) * {2 * per * scale} + {abs_denominator}) DIV (2 * {abs_denominator})"
    return F.expr(f"CAST(sign({denominator}) AS INT) * ({scaled_ratio}) / {scale}")


def pass_or_fail(condition: Column) -> Column:
    """Return ``pass`` where the condition is true and ``fail`` where it is false or null."""
    return F.when(condition, "pass").otherwise("fail")
