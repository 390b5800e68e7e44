"""Reconciliation checks that verify no pipeline step dropped or duplicated complaints."""

from pyspark.sql import DataFrame

from starmart.functions.dates import month_start
from starmart.functions.measures import row_count, sum_columns
from starmart.models.staging import staging_filter
from starmart.models.states import with_unknown_state_flag
from starmart.operators.checks import RelationResolver
from starmart.operators.frames import union_all
from starmart.settings import Settings
from starmart.sources.tables import BUCKET_COUNT_COLUMNS, RESPONSE_BUCKETS


def reconcile_row_counts(
    get_relation: RelationResolver, settings: Settings
) -> DataFrame:
    """Account for every raw row across the pipeline, returning ``measure, row_count``.

    The raw table is scanned once, and the fact table is joined on its product keys. Each relation
    is counted independently, so these equations are real checks, not true by construction:

    - raw = null_id + undated_or_early + staged, and staged = fact
    - fact = no_group + after_calendar + in_trends
    - fact = no_group + no_state + unknown_state + in_state_summary
    """
    raw_df = get_relation("raw_complaints").withColumn(
        "is_kept", staging_filter(settings.staging_start)
    )
    raw_counts_df = raw_df.selectExpr(
        "count(*) AS raw",
        "count_if(complaint_id IS NULL) AS null_id",
        "count_if(complaint_id IS NOT NULL AND is_kept IS NOT TRUE) AS undated_or_early",
        "count_if(is_kept) AS staged",
    )
    is_future_month = (month_start("received_date") > settings.today).alias("is_late")
    agg_df = (
        get_relation("fct_complaints")
        .groupBy("product_key", "state_code", is_future_month)
        .agg(row_count("n"))
    )
    agg_df = agg_df.join(get_relation("dim_product"), "product_key", "left")
    agg_df = with_unknown_state_flag(agg_df, get_relation("dim_state"))
    conditions = {
        "fact": "true",
        "no_group": "product_group IS NULL",
        "after_calendar": "product_group IS NOT NULL AND is_late",
        "no_state": "product_group IS NOT NULL AND state_code IS NULL",
        "unknown_state": "product_group IS NOT NULL AND unknown_state",
    }
    count_dfs = [
        raw_counts_df,
        agg_df.selectExpr(
            *(f"if({cond}, n, 0) AS {name}" for name, cond in conditions.items())
        ).agg(*sum_columns(*conditions)),
        _sum_reported_complaints(
            get_relation("monthly_trends"), "month_start_date", "in_trends"
        ),
        _sum_reported_complaints(
            get_relation("state_summary"), "state_code", "in_state_summary"
        ),
    ]
    return union_all(
        df.unpivot([], df.columns, "measure", "row_count") for df in count_dfs
    )


def check_bucket_totals(state_summary_df: DataFrame) -> DataFrame:
    """Check that the report's response bucket counts sum to ``complaint_count``.

    The ``none`` row is the actual check. Each other row excludes one bucket, to show that the
    check would detect a missing bucket.
    """
    diff_expr = f"complaint_count - ({' + '.join(BUCKET_COUNT_COLUMNS)})"
    diff_df = state_summary_df.selectExpr(
        f"{diff_expr} AS none",
        *(f"{diff_expr} + {bucket}_count AS {bucket}" for bucket in RESPONSE_BUCKETS),
    )
    struct_exprs = (
        f"struct('{name}' AS left_out, count(*) AS cells,"
        f" count_if({name} != 0) AS mismatched_cells,"
        f" coalesce(sum({name}), 0) AS missing_complaints)"
        for name in diff_df.columns
    )
    return diff_df.selectExpr(
        f"array({', '.join(struct_exprs)}) AS results"
    ).selectExpr("inline(results)")


def _sum_reported_complaints(
    report_df: DataFrame, grain_col: str, alias: str
) -> DataFrame:
    deduplicated_df = report_df.select(
        grain_col, "product_group", "complaint_count"
    ).distinct()
    return deduplicated_df.selectExpr(f"coalesce(sum(complaint_count), 0) AS {alias}")
