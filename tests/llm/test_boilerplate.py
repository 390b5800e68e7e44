"""Tests for removing boilerplate, defined as lines repeated across pages of the same site."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart.llm.boilerplate import _explode_page_lines, remove_boilerplate
from starmart.llm.url_filter import url_host
from starmart.operators.frames import create_literal_df
from starmart.sources.scratch import temporary_tables
from tests.comparison import rows
from tests.llm.corpus import assert_job_matches_sql, with_conflicting_columns

PAGE_SCHEMA = "doc_id bigint, source string, text string"
LONG_TEXT = "\n".join(f"line {n}" for n in range(50_000))


@pytest.mark.parametrize("inline_lines", [100, 0], ids=["inlined", "joined"])
def test_removes_only_lines_above_max_ratio(spark, inline_lines):
    cases = [
        (1, "a", "Menu\nfirst\n\nhalf\n Menu \r", "first\n\nhalf", 5, 2),
        (2, "a", f"Menu\n{LONG_TEXT}\n\nhalf", f"{LONG_TEXT}\n\nhalf", 50_003, 1),
        (3, "a", "Menu\n\nhalf\nmenu", "\nhalf\nmenu", 4, 1),
        (
            None,
            "a",
            "own\nown\nown\nown\n\nhalf\nMenu",
            "own\nown\nown\nown\n\nhalf",
            7,
            1,
        ),
        (5, "a", "Menu\n", "", 2, 1),
        (6, "a", None, None, 0, 0),
        (7, "a", "", "", 0, 0),
        (8, "a", " ", " ", 1, 0),
        *[(5, "small", "Menu\n", "Menu\n", 2, 0)] * 2,
        *[(9, None, "Footer\nbody", "body", 2, 1)] * 2,
        (9, None, "other\nFooter", "other", 2, 1),
        (10, None, "third\nFooter", "third", 2, 1),
    ]
    docs = with_conflicting_columns(
        create_literal_df(spark, [case[:3] for case in cases], PAGE_SCHEMA)
    )
    cleaned = remove_boilerplate(
        docs, "source", max_ratio=0.5, inline_lines=inline_lines
    )
    actual = rows(cleaned, "doc_id", "source", "text", "n_lines", "n_removed")
    assert sorted(actual, key=repr) == sorted(
        (case[:2] + case[3:] for case in cases), key=repr
    )
    assert cleaned.columns == [*docs.columns, "n_lines", "n_removed"]

    filtered_df = remove_boilerplate(
        docs, "source", 0.5, drop_emptied=True, inline_lines=inline_lines
    )
    assert rows(filtered_df, "doc_id", "source") == [
        row[:2] for row in actual if row[:2] != (5, "a")
    ]


def test_small_boilerplate_set_avoids_shuffle_with_url_host_as_site_key(spark, capsys):
    pages = [(n, f"http://Site.test/{n}", f"Menu\npage {n}") for n in range(3)]
    docs = create_literal_df(spark, pages, PAGE_SCHEMA)
    cleaned = remove_boilerplate(docs, url_host(F.col("source")))
    assert rows(cleaned, "text") == [("page 0",), ("page 1",), ("page 2",)]
    cleaned.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert rows(remove_boilerplate(docs.limit(0), "source")) == []
    assert rows(remove_boilerplate(docs.limit(1), "source"), "n_removed") == [(0,)]


def test_duplicate_pages_do_not_skew_boilerplate_detection(spark, tmp_path):
    story = "a short story\nthat was passed on"
    cases = [
        *[
            ("loose", f"{story}\nnote {n}\nMenu", f"{story}\nnote {n}")
            for n in range(20)
        ],
        *[("loose", f"page {n}\nMenu", f"page {n}") for n in range(3)],
        ("loose", story, story),
        *[("crowded", story, story)] * 400,
        *[("crowded", f"page {n}\nMenu", f"page {n}") for n in range(3)],
    ]
    pages = [
        dict(doc_id=n, source=case[0], text=case[1]) for n, case in enumerate(cases)
    ]
    pq.write_table(pa.Table.from_pylist(pages), tmp_path / "documents.parquet")
    cleaned = remove_boilerplate(
        spark.read.parquet(f"{tmp_path}/documents.parquet"), "source"
    )
    assert dict(rows(cleaned, "doc_id", "text")) == {
        n: case[2] for n, case in enumerate(cases)
    }
    assert_job_matches_sql(spark, "site_line_dedup", "documents", str(tmp_path))


def test_counts_words_per_line_without_regex(spark, capsys):
    text = "a  b\tc\n\n\xa0 é\xa0d \xa0\r\n\xa0\né\xa0d"
    docs = create_literal_df(spark, [(1, "a", text), (2, "a", None)], PAGE_SCHEMA)
    with temporary_tables(spark, "test") as materialize:
        lines = _explode_page_lines(
            docs, F.col("doc_id"), lambda df: df.explain() or materialize(df)
        )
        actual = rows(lines, "site", "place", "words", "page_words", "key")
    expected = [
        (1, position, word_count, 5)
        for position, word_count in enumerate([3, 0, 1, 0, 1])
    ]
    assert [row[:4] for row in actual] == [*expected, (2, 0, 0, 0)]
    assert actual[2][4] == actual[4][4] != actual[0][4]
    assert "regexp" not in capsys.readouterr().out


def test_job_matches_reference_sql(spark, sample_dir):
    assert_job_matches_sql(spark, "site_line_dedup", "documents", sample_dir)
