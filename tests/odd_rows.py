"""Helpers for generating small synthetic input tables with deliberately dirty data.

Values are sampled from short lists of edge cases to produce duplicate IDs within and across loads,
dates on every window boundary, and conflicting lookup entries.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starmart.sources import tables
from tests.builders import (
    CLOSED_WITH_EXPLANATION,
    MONETARY_RELIEF,
    IN_PROGRESS,
    NONMONETARY_RELIEF,
    make_complaint,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    tables.REPORT_REVISIONS.columns["declared_columns"]: pa.list_(
        pa.struct(
            {
                "column_name": pa.string(),
                "data_type": pa.string(),
                "required": pa.bool_(),
            }
        )
    ),
}
_IDS = [None, -5, 0, 2**63 - 1, *[7] * 40, *range(1, 140)]
_DAYS = """1969-12-31 2019-12-31 2020-01-01 2020-02-03 2020-02-04 2020-02-29 2021-02-28 2023-03-01
    2024-02-29 2025-05-07 2025-05-08 2025-07-03 2025-07-31 2025-08-05 2025-08-06 2025-12-31
    2026-01-01 2026-05-05 2026-05-06 2026-05-07 2026-05-08 2026-05-31 2026-06-01 2026-06-06
    2026-06-07 2026-07-08 2026-07-09 2026-07-21 2026-07-22 2026-07-31 2026-08-01 2026-08-06
    2026-08-07 2026-08-31 2026-09-01 2062-02-11""".split()
_TIMES = [
    None,
    *(f"{day}T{time}Z" for day in _DAYS for time in ("00:00:00", "23:59:59.999999")),
]
_FULL_LOADS = ["2026-08-06T22:00:00", "2026-08-06T22:00:00", "2026-08-07T00:00:00"]
_INCREMENTAL_LOADS = [
    "2026-07-31T23:00:00",
    "2026-08-06T22:00:00",
    "2026-08-08T00:00:00",
    "2026-08-08T00:00:00.000001",
    "2026-08-21T00:00:00",
    "2026-09-02T03:00:00",
]
_COMPANIES = [
    *["Acme Bank, N.A."] * 12,
    *(
        "ACME BANK NA",
        "Acme Bnk NA",
        "Acne Bank NA",
        "Acme",
        "Crédit Uno",
        "CRÉDIT UNO",
    ),
    *(
        "Credit Uno",
        "Ping",
        "Pong",
        "Into Loop",
        "First",
        "self",
        "...",
        "--",
        "A",
        "B",
        "AB",
    ),
    *('The "Easy" Cash: 2', "\U0001d4b5ed Loans", "Ｚed Loans", "Long " * 70),
]
_TEXTS = {
    "product": [
        "Home loan",
        "Credit file",
        "Everyday account",
        "Wire",
        "Lease",
        "wire",
        "a-b",
    ],
    "sub_product": ["Fixed", "-", "1:a", "b"],
    "issue": ["Fees", "fees", "Delay", "\U0001d4b5", "Ｚ", "1:2"],
    "sub_issue": ["Late"],
    "tags": ["Older"],
    "company": _COMPANIES,
    "state": [
        "XA",
        "xa",
        "XB",
        "XZ",
        "ZZ",
        "none",
        "United States Minor Outlying Islands",
    ],
    "zip_code": ["01234", "123XX"],
    "submitted_via": ["Web", "Web", "Phone", "web", "Pigeon"],
    "outcome": [
        CLOSED_WITH_EXPLANATION,
        MONETARY_RELIEF,
        NONMONETARY_RELIEF,
        IN_PROGRESS,
        IN_PROGRESS,
        f"{IN_PROGRESS}.",
        f"{MONETARY_RELIEF} soon",
        MONETARY_RELIEF.lower(),
    ],
    "company_public_response": ['Said "no",\r\nthen \\ left'],
    "timely_response": ["Yes", "Yes", "No", "yes"],
}
_OVERRIDES = [
    *[("ACME BANK, N.A.", "Acme")] * 2,
    ("acme bank, n.a.", "Zenith"),
    ("crédit uno", 'Uno, "the" first'),
    ("Credit Uno ", " padded\\ "),
    ("Ping", "Pong"),
    ("PONG", "Ping"),
    ("Into Loop", "ping"),
    ("First", "Second"),
    ("second", "Third"),
    ("THIRD", "Acme"),
    ("SELF", "Self"),
    ("...", "Acme"),
    ("B", ""),
    ("#A", "two\r\nlines\rand\nmore"),
    ("A", None),
    (None, "Nobody"),
    (None, None),
]
_GROUPS = [
    ("Home loan", "Housing", 1),
    ("Lease", "Housing", 9),
    ("Credit file", "Credit files", None),
    ("Wire", "Transfers", 3),
    ("Everyday account ", "Banking", 4),
]
_JURISDICTIONS = [
    ("XA", "Alpha, North", "West", "state", 800_000),
    ("XB", " Béta ", "west", "state", 0),
    ("XC", "", "", "province", 7),
    ("xz", "Lower", "South", "state", 2**31 - 1),
    ("UM", "Islands", None, "territory", None),
]
_NARRATIVES = [
    "",
    "The late fee, again: a late fee on my late fee",
    'Said "no"\r\n\r\nthen\nleft \\',
    "número 5 ☃",
    '"',
]


def write_tables(
    output_dir: Path, rows_by_table: dict[tables.Table, list[tuple]]
) -> str:
    for table, rows in rows_by_table.items():
        schema = pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
        )
        records = [dict(zip(table.columns, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{table.name}.parquet"
        )
    return str(output_dir)


def _random_dirty_value(rng: random.Random, values: list[str]) -> str | None:
    value = rng.choice(values)
    dirty_variants = [
        None,
        "",
        " \u00a0",
        f" {value}\u3000",
        f"{value} ",
        f"\t{value}",
        f"{value}\n",
    ]
    return rng.choice(dirty_variants) if rng.random() < 0.25 else value


def _random_complaint(rng: random.Random, load_timestamps: list[str]) -> tuple:
    text_fields = {
        name: _random_dirty_value(rng, values) for name, values in _TEXTS.items()
    }
    received_at, sent_at = rng.choices(_TIMES, k=2)
    return make_complaint(
        rng.choice(_IDS),
        received_at,
        sent_at,
        loaded=rng.choice(load_timestamps),
        **text_fields,
    )
