"""Builders for small test inputs. All companies, complaints and places are fictional."""

import csv
import io
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starmart.models.staging import stage_complaints
from starmart.operators.frames import create_literal_df
from starmart.sources import tables
from starmart.sources.inputs import Sources

CLOSED_WITH_EXPLANATION = "Closed with explanation"
MONETARY_RELIEF = "Closed with monetary relief"
NONMONETARY_RELIEF = "Closed with non-monetary relief"
IN_PROGRESS = "In progress"

OVERRIDES = [("ACME BANK, N.A.", "Acme"), ("Z.E.D. LOANS", "Zed Loans")]
GROUPS = [
    ("Home loan", "Lending", 1),
    ("Car loan", "Lending", 1),
    ("Card", "Cards", 2),
    ("Wire", "Transfers", 3),
]
JURISDICTIONS = [
    ("XA", "Alpha", "West", "state", 200_000),
    ("XB", "Beta", "South", "state", 300_000),
    ("XC", "Gamma", "Midwest", "state", 50_000),
    ("UM", "Islands", None, "territory", None),
]


def instant(text: str | None) -> datetime | None:
    if text is None:
        return None
    timestamp = datetime.fromisoformat(text)
    return timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc).astimezone(
        timezone.utc
    )


def make_complaint(
    complaint_id: int | None,
    received: str | None = "2024-01-15",
    sent: str | None = None,
    outcome: str | None = CLOSED_WITH_EXPLANATION,
    loaded: str = "2024-03-15",
    **columns: str | None,
) -> tuple:
    """Build a raw complaint row, using valid defaults for any values not given."""
    row = {
        "complaint_id": complaint_id,
        "date_received": instant(received),
        "date_sent_to_company": instant(sent),
        "product": "Card",
        "company": "Solo Inc",
        "state": "XA",
        "submitted_via": "Web",
        "company_response_to_consumer": outcome,
        "timely_response": "Yes",
        "loaded_at": instant(loaded),
        **columns,
    }
    assert set(row) <= set(tables.RAW_COMPLAINTS.columns)
    return tuple(row.get(name) for name in tables.RAW_COMPLAINTS.columns)


def make_df(
    spark: SparkSession, table: tables.Table, rows: Iterable[Sequence]
) -> DataFrame:
    return create_literal_df(spark, rows, table.schema)


def make_staged_df(spark: SparkSession, complaints: Iterable[tuple]) -> DataFrame:
    return stage_complaints(make_df(spark, tables.RAW_COMPLAINTS, complaints))


def make_sources(
    spark: SparkSession,
    complaints: Iterable[tuple] = (),
    overrides: Sequence[tuple] = OVERRIDES,
    groups: Sequence[tuple] = GROUPS,
    jurisdictions: Sequence[tuple] = JURISDICTIONS,
) -> Sources:
    return Sources(
        make_df(spark, tables.RAW_COMPLAINTS, complaints),
        make_df(spark, tables.COMPANY_OVERRIDES, overrides),
        make_df(spark, tables.PRODUCT_GROUPS, groups),
        make_df(spark, tables.JURISDICTIONS, jurisdictions),
    )


def split_into_unordered_batches(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split rows into batches by hash, so versions, including ties, arrive out of load order."""
    return [
        df.filter(f"pmod(xxhash64(*), {num_batches}) = {bucket}")
        for bucket in range(num_batches)
    ]


def get_parquet_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each Parquet file under a directory."""
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }
