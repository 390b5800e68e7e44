"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import queries
from starmart.llm.plain_sql import get_job_sql
from starmart.operators.frames import create_literal_df
from tests.comparison import assert_same_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "It's  O'Neil's:\r\n\r\n\r\n12,50 €\u00a0\u3000— naïve 日本語 😀 x\u0301 \x00 \x1c\x85 end  ",
    "a\n\n<|endoftext|> b<|endoftext|><|endoftext|>\n<|endoftext",
    "recent letters a\u0558b \u209d1",
    "x" * 3_000 + " " + "-" * 700 + "\n" * 300,
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id bigint, text string")


def generate_words(rng: random.Random, count: int) -> list[str]:
    syllables = [
        "ka",
        "lo",
        "mi",
        "ne",
        "pu",
        "ra",
        "sé",
        "ti",
        "vo",
        "zu",
        "ban",
        "dor",
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate and output columns."""
    names = "computed key row work score verdict host site count n_tokens token_ids item_id digest"
    return df.withColumns(dict.fromkeys([*names.split(), "odd.name"], F.lit("extra")))


def load_sample_texts(sample_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def assert_job_matches_sql(
    spark: SparkSession, job: str, table: str, data_dir: str
) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(get_job_sql(job)).to_arrow_table()
    assert_same_table(getattr(queries, job)(spark, data_dir).toArrow(), expected)


@contextmanager
def tiny_batches(spark: SparkSession) -> Iterator[None]:
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(conf_key, "7")
    try:
        yield
    finally:
        spark.conf.unset(conf_key)
