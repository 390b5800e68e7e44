"""Gap filling for counts, so that charts show zero where there is no data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_gaps(
    counts: DataFrame, series_cols: Sequence[str], spine: DataFrame
) -> DataFrame:
    """Return a row for every series in ``counts`` and value in ``spine``, zero-filling the gaps.

    ``spine`` has one column, such as calendar months. It is collected into a single array, so it
    must not grow with the data. ``counts`` has at most one row per series and spine value, and its
    other columns are the counts. Rows outside the spine are dropped, but their series still appear.
    """
    (spine_col,) = spine.columns
    measures = [
        name for name in counts.columns if name not in (*series_cols, spine_col)
    ]
    cell = f"struct({spine_col}, {', '.join(measures)})"
    zero_cell = (
        f"struct(gap AS {spine_col}, {', '.join(f'0L AS {name}' for name in measures)})"
    )
    gaps = f"transform(array_except(points, cells.{spine_col}), gap -> {zero_cell})"
    spine_values = spine.agg(F.collect_set(spine_col)).scalar()
    return (
        counts.withColumn("on_axis", F.array_contains(spine_values, F.col(spine_col)))
        .groupBy(*series_cols)
        .agg(F.expr(f"collect_list(if(on_axis, {cell}, NULL)) AS cells"))
        .withColumn("points", spine_values)
        .selectExpr(*series_cols, f"inline_outer(concat(cells, {gaps}))")
        .filter(f"{spine_col} IS NOT NULL")
    )
