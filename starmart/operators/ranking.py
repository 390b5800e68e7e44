"""Per-group row selection and ranking without shuffling an entire group to one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.measures import row_count


def max_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return the maximum row per key, comparing ``order_cols`` left to right with nulls lowest.

    This is an aggregation, so a skewed key is reduced to one row per task before the shuffle, it
    supports streaming, and additional per-key ``aggregates`` can be computed in the same pass.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order_cols)]
    max_row = F.expr(
        f"max(struct({', '.join([*order_cols, *other_cols])})) AS greatest"
    )
    extra_aggs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    output_cols = [
        name if name in keys else f"greatest.{name}" for name in rows.columns
    ]
    return (
        rows.groupBy(*keys)
        .agg(max_row, *extra_aggs)
        .selectExpr(*output_cols, *aggregates)
    )


def with_rank_and_total(rows: DataFrame, group_col: str, count_col: str) -> DataFrame:
    """Add ``rank`` by descending ``count_col`` within each group, and the group's ``total`` count.

    Ties share a rank. The window runs over a group's distinct counts rather than its rows: counts
    that sum to n take at most sqrt(2n) distinct values.
    """
    rank_window = Window.partitionBy(group_col).orderBy(F.desc(count_col))
    ranks = (
        rows.groupBy(group_col, count_col)
        .agg(row_count("tied"))
        .select(
            group_col,
            count_col,
            (F.sum("tied").over(rank_window) - F.col("tied") + 1)
            .cast("int")
            .alias("rank"),
            F.sum(F.col("tied") * F.col(count_col))
            .over(Window.partitionBy(group_col))
            .alias("total"),
        )
    )
    return rows.join(ranks, [group_col, count_col])


def discrete_percentiles(
    rows: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute ``value_count`` and the named discrete percentiles (0-100) per key.

    Each percentile is the smallest value whose cumulative frequency reaches that percent of rows.

    Intended for low-cardinality values, such as whole days. Their histogram is smaller than a
    quantile sketch would be, merges across tasks just as well, and has no rank error.
    """
    window = Window.partitionBy(*keys)
    histogram = (
        rows.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(row_count("frequency"))
        .select(
            "*",
            F.sum("frequency").over(window.orderBy(value_col)).alias("reached"),
            F.sum("frequency").over(window).alias("value_count"),
        )
    )
    percentile_aggs = (
        F.expr(
            f"min({value_col}) FILTER (WHERE reached * 100 >= value_count * {pct}) AS {name}"
        )
        for name, pct in percentiles.items()
    )
    return histogram.groupBy(*keys, "value_count").agg(*percentile_aggs)
