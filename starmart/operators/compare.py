"""Reconciliation of two relations that are expected to match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import sum_columns
from starmart.operators.frames import limit_rows_per_task
from starmart.sources.scratch import materialize


class RowCountMismatch(RuntimeError):
    """Raised when a step that must preserve the row count drops or duplicates rows."""


def require_same_row_count(
    source: DataFrame, result: DataFrame, name: str, weight: str = "1"
) -> None:
    """Raise if the row counts differ, counting each ``source`` row ``weight`` times."""
    signed = result.selectExpr("1 AS sign").union(source.selectExpr(f"-{weight}"))
    if count_diff := signed.agg(F.sum("sign")).first()[0]:
        raise RowCountMismatch(f"{name} differs from its source by {count_diff:+} rows")


def count_row_changes(
    before: DataFrame, after: DataFrame, numbered: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_count, added_rows, removed_rows`` from a full-row diff that counts duplicates.

    ``numbered`` lists columns with long, frequently repeated strings, such as dimension keys. They
    are dictionary-encoded as integers to reduce shuffle size, which does not affect the result.
    """
    aliases = {name: f"column_{i}" for i, name in enumerate(after.columns)}
    combined = after.selectExpr("*", "1").union(before.selectExpr("*", "-1"))
    combined = combined.toDF(*aliases.values(), "sign")
    df = limit_rows_per_task(combined, combined.columns[0])
    for column in (aliases[name] for name in numbered):
        values = combined.select(column).distinct()
        value_ids = materialize(
            values.withColumn("n", F.monotonically_increasing_id()), "numbers"
        )
        df = df.join(value_ids, column, "left").withColumn(column, F.col("n")).drop("n")
    return (
        df.groupBy(*aliases.values())
        .agg(F.expr("count_if(sign > 0) AS row_count"), F.expr("sum(sign) AS net"))
        .selectExpr(
            "*", "greatest(net, 0) AS added_rows", "greatest(-net, 0) AS removed_rows"
        )
        .agg(*sum_columns("row_count", "added_rows", "removed_rows"))
    )


def compare_fields(pairs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count the equal, differing and missing rows for each field.

    ``pairs`` has the struct columns ``expected`` and ``actual``; the latter is null for a missing
    row. Fields are compared with null-safe equality.
    """
    counts = pairs.selectExpr(
        "count(actual) AS matched_rows",
        "count(*) - count(actual) AS missing_rows",
        *(
            f"count_if(actual IS NOT NULL AND expected.{f} <=> actual.{f}) AS {f}"
            for f in fields
        ),
    )
    id_cols = ["matched_rows", "missing_rows"]
    return counts.unpivot(
        id_cols, list(fields), "column_name", "equal_rows"
    ).selectExpr(
        "column_name",
        "equal_rows",
        "matched_rows - equal_rows AS differing_rows",
        "missing_rows",
    )
