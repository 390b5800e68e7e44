"""Tests for versioned report publishing."""

from dataclasses import replace
from datetime import date

import pytest

from starmart.models.star import Star
from starmart.operators.frames import create_literal_df
from starmart.plans.publish import (
    PublicationRefused,
    ReportSchema,
    publish,
    publish_submissions,
    list_published_editions,
    read_published,
)
from starmart.settings import Settings
from starmart.sources.tables import REPORT_REVISIONS
from tests.builders import make_complaint, make_sources
from tests.comparison import rows

SCHEMA_V1 = ReportSchema(
    "volume", 1, {"state": "string", "n": "int"}, ["state"], ["state", "n"]
)


def release(warehouse, schema: ReportSchema, records: list[tuple]) -> int:
    ddl = ", ".join(map(" ".join, schema.columns.items()))
    return publish(warehouse, schema, create_literal_df(warehouse.spark, records, ddl))


def test_contract_violations_are_rejected_without_affecting_readers(spark, warehouse):
    release(warehouse, SCHEMA_V1, [("XA", 1)])
    cases = {
        "n is missing": (replace(SCHEMA_V1, columns={"state": "string"}), [["XA"]]),
        "n is bigint, not int": (
            replace(SCHEMA_V1, columns={"state": "string", "n": "bigint"}),
            [],
        ),
        "n may now be null": (replace(SCHEMA_V1, required=["state"]), []),
        "the grain is no longer state": (replace(SCHEMA_V1, key=["state", "n"]), []),
        "without gaps": (replace(SCHEMA_V1, version=3), []),
        "not_null fails on n": (SCHEMA_V1, [("XA", None)]),
        "unique_combination fails on state": (SCHEMA_V1, [("XA", 1), ("XA", 2)]),
    }
    for reason, args in cases.items():
        with pytest.raises(PublicationRefused, match=reason):
            release(warehouse, *args)
    with pytest.raises(PublicationRefused, match="n is string, not int"):
        publish(
            warehouse,
            SCHEMA_V1,
            create_literal_df(spark, [("XA", "1")], "state string, n string"),
        )

    assert rows(read_published(warehouse, "volume", 1)) == [("XA", 1)]
    with pytest.raises(FileNotFoundError):
        read_published(warehouse, "volume", 1, edition=2)


def test_older_editions_and_versions_stay_readable(warehouse):
    extended_schema = replace(
        SCHEMA_V1, columns={**SCHEMA_V1.columns, "rate": "double"}
    )
    schema_v2 = ReportSchema("volume", 2, {"region": "string"}, ["region"], [])
    assert release(warehouse, SCHEMA_V1, [("XA", 1)]) == 1
    assert release(warehouse, extended_schema, [("XA", 2, 0.5), ("XB", 0, None)]) == 2
    assert release(warehouse, schema_v2, []) == 1

    assert rows(read_published(warehouse, "volume", 1)) == [
        ("XA", 2, 0.5),
        ("XB", 0, None),
    ]
    assert rows(read_published(warehouse, "volume", 1, edition=1)) == [("XA", 1)]
    assert rows(list_published_editions(warehouse, ["volume"]).drop("report")) == [
        (1, 1, "state string, n int", 1),
        (1, 2, "state string, n int, rate double", 2),
        (2, 1, "region string", 0),
    ]


def test_submissions_allow_widening_and_reordering_but_reject_invalid_schemas(
    spark, warehouse
):
    key_col = ("company_key", "string", True)
    count_col = ("complaint_count", "bigint", True)
    grain = [("month_start_date", "date", True), ("product_group", "string", False)]
    cases = [
        ("company_scorecard", [key_col], None),
        ("company_scorecard", [count_col, key_col], None),
        ("monthly_trends", [*grain, ("display_order", "bigint", False)], None),
        ("company_scorecard", [key_col], "complaint_count is missing"),
        ("channel_summary", [key_col], "there is no such report"),
        ("company_scorecard", [key_col, key_col], "company_key is listed twice"),
        ("company_scorecard", [key_col, None], "None is not fully declared"),
        (
            "company_scorecard",
            [key_col, (count_col[0], "int", True)],
            "complaint_count is bigint, not int",
        ),
        ("company_scorecard", [], "company_key is part of the grain"),
    ]
    revisions = [
        (n, report, 1, columns) for n, (report, columns, _) in enumerate(cases)
    ]
    submissions_df = spark.createDataFrame(revisions[::-1], REPORT_REVISIONS.schema)
    star = Star(
        make_sources(spark, [make_complaint(1)]), Settings(today=date(2024, 3, 15))
    )
    results_df = publish_submissions(warehouse, submissions_df, star.relation)
    assert [row[-1] for row in rows(results_df)] == [reason for *_, reason in cases]
