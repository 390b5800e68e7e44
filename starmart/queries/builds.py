"""Jobs that run a full warehouse build."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.models.staging import STAGING_VIEW
from starmart.operators.frames import union_with_label
from starmart.plans import build
from starmart.plans.gated_build import build_gated
from starmart.plans.load import RAW_TABLE, store_raw
from starmart.plans.publish import publish_submissions
from starmart.plans.stored_star import MARTS, STORED_TABLES, get_relation_sizes
from starmart.quality.inventory import describe_catalog_objects
from starmart.quality.suite import GATE_POLICIES
from starmart.queries.common import SETTINGS, create_temp_warehouse
from starmart.session import run_concurrently, clone_session
from starmart.sources.inputs import DataFolder
from starmart.sources.scratch import materialize

CATALOG_SCHEMAS = ("landing", "marts")
TARGETS = {"prod": SETTINGS, "dev": replace(SETTINGS, lookback_days=90)}


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and check the warehouse, and report each relation's row count and failed checks."""
    star = build.build_warehouse(
        DataFolder(spark, data_dir), create_temp_warehouse(spark), SETTINGS
    )
    return build.summarize_build(star)


def build_warehouse_dev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the production target and a 90-day development target, and report row counts for both."""
    inputs = DataFolder(spark, data_dir)
    warehouse = create_temp_warehouse(spark)

    def build_target(target: str) -> DataFrame:
        view_name = f"{target}_{STAGING_VIEW}"
        star = build.build_warehouse(
            inputs, warehouse.area(target), TARGETS[target], (), view_name
        )
        return get_relation_sizes(
            star.relation, ["stage_complaints", *(mart.name for mart in MARTS)]
        )

    row_count_dfs = run_concurrently(
        spark, (partial(build_target, target) for target in TARGETS)
    )
    return union_with_label(dict(zip(TARGETS, row_count_dfs)), "target")


def build_warehouse_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build under each gate policy, and report which relations passed, failed or were skipped."""
    inputs = DataFolder(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    builds = (
        partial(build_gated, inputs, warehouse.area(policy), SETTINGS, blocking_checks)
        for policy, blocking_checks in GATE_POLICIES.items()
    )
    return union_with_label(
        dict(zip(GATE_POLICIES, run_concurrently(spark, builds))), "policy"
    )


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalog objects a new session sees after a build, then after a raw-only reload."""
    inputs = DataFolder(spark, data_dir)
    landing, marts = (
        create_temp_warehouse(spark, schema) for schema in CATALOG_SCHEMAS
    )
    objects = [(landing.catalog_schema, RAW_TABLE.name)]
    objects += [(marts.catalog_schema, name) for name in (STAGING_VIEW, *STORED_TABLES)]

    store_raw(inputs.raw_complaints, landing)
    build.build_warehouse(
        build.read_warehouse_inputs(landing, inputs.lookups), marts, SETTINGS
    )
    built_df = materialize(
        describe_catalog_objects(clone_session(spark, {}), objects), "catalog"
    )
    store_raw(inputs.all_loads, landing)
    reloaded_df = materialize(
        describe_catalog_objects(clone_session(spark, {}), objects), "catalog"
    )
    return union_with_label({"built": built_df, "reloaded": reloaded_df}, "phase")


def publish_submitted_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reports, and publish or reject each schema revision submitted by their owners."""
    inputs = DataFolder(spark, data_dir)
    star = build.build_warehouse(
        inputs, create_temp_warehouse(spark), SETTINGS, checks=()
    )
    return publish_submissions(star.warehouse, inputs.report_revisions, star.relation)
