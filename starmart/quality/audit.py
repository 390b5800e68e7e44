"""Audit the star schema against the raw feed.

The legacy scorecard predates the star schema and is computed directly from raw data. The audit
compares its totals with the star's, so that every difference must be accounted for.

Star totals always come from the fact table joined to its dimensions, which exposes missing months,
broken keys and duplicate dimension rows. ``get_relation`` resolves a stored or lazy star's relations.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import (
    pass_or_fail,
    rounded_ratio,
    row_count,
    sum_columns,
)
from starmart.functions.text import trim_to_null
from starmart.models.companies import with_company_name
from starmart.models.responses import got_relief, is_timely
from starmart.models.staging import staging_filter, received_from
from starmart.models.star import Star
from starmart.operators.checks import RelationResolver
from starmart.operators.frames import union_with_label, union_all

_COUNT_COLUMNS = ("complaints", "timely_ct", "relief_ct")
_METRICS = ("companies", *_COUNT_COLUMNS)


@dataclass(frozen=True)
class AuditScope:
    """The complaints to audit: those for ``products`` received on or after ``first_date``."""

    first_date: date
    products: tuple[str, ...]

    def holds(self) -> Column:
        """Return a predicate on ``received_date`` and ``product`` that matches in-scope rows."""
        return (F.col("received_date") >= self.first_date) & F.col("product").isin(
            *self.products
        )


def legacy_scorecard(raw_df: DataFrame, scope: AuditScope) -> DataFrame:
    """Compute the scorecard from uncleaned raw rows, sorted by complaint count descending."""
    percentages = {
        "timely_pct": rounded_ratio("timely_ct", "complaints", per=100, digits=1),
        "relief_pct": rounded_ratio("relief_ct", "complaints", per=100, digits=1),
    }
    return (
        _raw_counts(raw_df, scope)
        .withColumns(percentages)
        .orderBy(F.desc("complaints"), "company")
    )


def audit_totals(get_relation: RelationResolver, scope: AuditScope) -> DataFrame:
    """Compute the four audit metrics from both the raw feed and the star schema."""
    totals_by_source = {
        "legacy_monolith": _sum_company_counts(
            _raw_counts(get_relation("raw_complaints"), scope), "company"
        ),
        "star_schema": _sum_company_counts(
            _star_counts(get_relation, scope), "company_name"
        ),
    }
    return union_with_label(totals_by_source, "source")


def audit_verdict(get_relation: RelationResolver, scope: AuditScope) -> DataFrame:
    """Return a pass/fail status for each audit metric.

    The counts must be equal. The star may have fewer companies, but only by exactly the number of
    name variants merged by overrides.
    """
    variants_df = (
        get_relation("stage_complaints")
        .filter(scope.holds())
        .select("company_name_raw")
        .distinct()
    )
    merged_count_df = with_company_name(
        variants_df, get_relation("company_overrides")
    ).selectExpr(
        "'companies' AS metric",
        "count(company_name) - count(DISTINCT company_name) AS merged",
    )
    legacy_df = _sum_company_counts(
        _raw_counts(get_relation("raw_complaints"), scope), "company"
    )
    star_df = _sum_company_counts(_star_counts(get_relation, scope), "company_name")
    metric_dfs = [
        legacy_df.unpivot([], _METRICS, "metric", "legacy_value"),
        star_df.unpivot([], _METRICS, "metric", "star_value"),
        merged_count_df,
    ]
    return (
        union_all(metric_dfs)
        .groupBy("metric")
        .agg(*sum_columns("legacy_value", "star_value", "merged"))
        .selectExpr(
            "metric",
            "legacy_value",
            "star_value",
            "legacy_value - star_value AS difference",
            "merged AS expected_difference",
        )
        .withColumn("status", pass_or_fail(F.expr("difference = expected_difference")))
    )


def audit_warehouse(
    get_relation: RelationResolver, reference_star: Star, scope: AuditScope
) -> DataFrame:
    """Audit a stored warehouse, returning ``metric, raw_value, expected_value, stored_value, status``.

    Expected values come only from the raw feed and lookups of ``reference_star``, so dirty source
    data does not fail the audit, but corruption of the stored star does. The ``all_rows`` metric
    covers all complaints; the other four cover those in ``scope``. Nothing is written.
    """
    raw_df = reference_star.inputs.raw_complaints
    recent_star = reference_star.since(scope.first_date)
    expected_by_company = recent_star.company_facts.filter(scope.holds()).groupBy(
        "company_name"
    )
    totals_by_source = {
        "raw_value": _sum_company_counts(_raw_counts(raw_df, scope), "company"),
        "expected_value": _sum_company_counts(
            expected_by_company.agg(*_count_aggregates("is_timely", "got_relief")),
            "company_name",
        ),
        "stored_value": _sum_company_counts(
            _star_counts(get_relation, scope), "company_name"
        ),
    }
    staged_count = F.count_if(staging_filter(reference_star.staging_start)).alias(
        "expected_value"
    )
    fact_df = get_relation("fct_complaints")
    row_count_dfs = raw_df.agg(row_count("raw_value"), staged_count), fact_df.agg(
        row_count("stored_value")
    )
    metric_dfs = [
        df.unpivot([], _METRICS, "metric", name)
        for name, df in totals_by_source.items()
    ]
    return (
        union_all(
            [
                *metric_dfs,
                *(df.withColumn("metric", F.lit("all_rows")) for df in row_count_dfs),
            ]
        )
        .groupBy("metric")
        .agg(*sum_columns(*totals_by_source))
        .withColumn("status", pass_or_fail(F.expr("stored_value = expected_value")))
    )


def audit_by_company(get_relation: RelationResolver, scope: AuditScope) -> DataFrame:
    """Return the companies whose raw and star counts differ, to help diagnose a failed audit."""
    raw_counts_df = _raw_counts(get_relation("raw_complaints"), scope)
    raw_counts_df = raw_counts_df.withColumn(
        "company_name_raw", trim_to_null("company")
    )
    sources = {
        "legacy": with_company_name(raw_counts_df, get_relation("company_overrides")),
        "star": _star_counts(get_relation, scope),
    }
    aliases = dict(zip(_COUNT_COLUMNS, ("complaints", "timely", "relief")))
    renamed_dfs = (
        df.selectExpr(
            "company_name", *(f"{c} AS {source}_{name}" for c, name in aliases.items())
        )
        for source, df in sources.items()
    )
    return (
        union_all(renamed_dfs)
        .groupBy("company_name")
        .agg(
            *sum_columns(
                *(f"{source}_{name}" for name in aliases.values() for source in sources)
            )
        )
        .filter(
            " OR ".join(f"legacy_{name} != star_{name}" for name in aliases.values())
        )
    )


def _raw_counts(raw_df: DataFrame, scope: AuditScope) -> DataFrame:
    in_scope = received_from(scope.first_date) & F.col("product").isin(*scope.products)
    aggregates = _count_aggregates(
        is_timely("timely_response"), got_relief("company_response_to_consumer")
    )
    return raw_df.filter(in_scope).groupBy("company").agg(*aggregates)


def _star_counts(get_relation: RelationResolver, scope: AuditScope) -> DataFrame:
    """Return counts per ``company_name``, pre-aggregating the fact table before the dimension joins."""
    products_df = get_relation("dim_product").filter(
        F.col("product").isin(*scope.products)
    )
    companies_df = (
        get_relation("dim_company").select("company_key", "company_name").distinct()
    )
    return (
        get_relation("fct_complaints")
        .filter(F.col("received_date") >= scope.first_date)
        .groupBy("company_key", "product_key")
        .agg(*_count_aggregates("is_timely", "got_relief"))
        .join(products_df, "product_key")
        .join(companies_df, "company_key", "left")
        .groupBy("company_name")
        .agg(*sum_columns(*_COUNT_COLUMNS))
    )


def _count_aggregates(
    timely_col: Column | str, relief_col: Column | str
) -> list[Column]:
    return [
        row_count("complaints"),
        F.count_if(timely_col).alias("timely_ct"),
        F.count_if(relief_col).alias("relief_ct"),
    ]


def _sum_company_counts(company_counts_df: DataFrame, company_col: str) -> DataFrame:
    return company_counts_df.agg(
        F.count(company_col).alias("companies"),
        *sum_columns("complaints"),
        F.sum("timely_ct").alias("timely_ct"),
        F.sum("relief_ct").alias("relief_ct"),
    )
