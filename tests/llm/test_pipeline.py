"""Tests that each corpus pipeline stage applies only its own filtering or transformation."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starmart.llm.byte_level import resolve_tokenizer_path
from starmart.llm.queries import BYTE_BPE_FILE, read_table
from starmart.sources.scratch import materialize
from tests.comparison import rows
from tests.llm.corpus import generate_words, with_conflicting_columns

SCHEMAS = {
    "documents": dict(
        doc_id="int64", text="str", lang="str", source="str", n_chars="int64"
    ),
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "str"},
}
FOOTER = "\nFollow us for more"
TOXIC = set(range(10))
FOOTER_ONLY = {200}
COPIES = {201, 202}
LEAKS = {203}


def write_tables(output_dir, **tables: list[tuple]) -> str:
    for name, columns in SCHEMAS.items():
        records = [dict(zip(columns, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(records, pa.schema(columns.items()))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    # "Grozzer" is a synthetic toxic term used only for testing.
    rng = random.Random(6)
    texts = {
        n: " ".join(generate_words(rng, 80)) + " grozzer" * (n in TOXIC)
        for n in range(200)
    }
    benchmark_text = " ".join(generate_words(rng, 30))
    texts |= {
        200: "",
        201: texts[50],
        202: f"{texts[51]} and so on",
        203: f"As we know, {benchmark_text}",
    }
    texts = {n: text + FOOTER * (n % 2 == 0) for n, text in texts.items()}
    docs = [(n, text, "xx", "site", len(text)) for n, text in texts.items()]
    docs += [(300, None, None, None, None), (301, "", "xx", "site", 0), docs[60]]
    docs += [
        (None, "no id", None, None, 5),
        (302, "long " * 200_000, "xx", None, 1_000_000),
    ]
    labels = [(n, 1, int(n in TOXIC)) for n in range(2, 150)]
    data_dir = tmp_path_factory.mktemp("planted")
    return write_tables(
        data_dir, documents=docs, labels=labels, benchmark=[(1, benchmark_text)]
    )


def test_each_stage_drops_only_expected_documents(spark, planted_dir):
    docs_df = with_conflicting_columns(read_table(spark, planted_dir, "documents"))
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for (name, stage), expected_dropped_ids in zip(
        filters, [TOXIC, FOOTER_ONLY, COPIES, LEAKS], strict=True
    ):
        filtered_df = materialize(stage(spark, docs_df, planted_dir), name)
        assert filtered_df.dtypes == docs_df.dtypes
        assert {
            n
            for (n,) in set(rows(docs_df, "doc_id")) - set(rows(filtered_df, "doc_id"))
        } == expected_dropped_ids
        docs_df = filtered_df

    texts = rows(docs_df, "doc_id", "text", "n_chars")
    assert len(texts) == len({doc_id for doc_id, _, _ in texts})
    assert all(
        FOOTER not in text and len(text) == n_chars
        for _, text, n_chars in texts
        if text
    )
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(BYTE_BPE_FILE))
    )
    expected = [
        (doc_id, reference_tokenizer.encode(text or "").ids, True)
        for doc_id, text, _ in texts
    ]
    encoded_df = tokenize(spark, docs_df, planted_dir)
    assert rows(encoded_df, "doc_id", "token_ids", "round_trips") == expected


def test_dedup_keeps_one_intact_document_per_large_duplicate_group(spark, tmp_path):
    rng = random.Random(7)
    bodies = [
        f"{' '.join(generate_words(rng, 90))}\n{' '.join(generate_words(rng, 30))}"
        for _ in range(32)
    ]
    *unique_bodies, exact_dup, near_dup = bodies
    variants = [
        f"edit{n} {near_dup}" if n % 2 else f"{near_dup} edit{n}" for n in range(29)
    ]
    texts = [
        text + FOOTER
        for text in [*unique_bodies, exact_dup, near_dup, *[exact_dup] * 29, *variants]
    ]
    docs = [(n, text, "xx", "site", len(text)) for n, text in enumerate(texts)]
    data_dir = write_tables(tmp_path, documents=docs)

    cleaned_df = corpus_pipeline.dedup_lines(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    cleaned_df = materialize(cleaned_df, "cleaned")
    expected = {n: text.removesuffix(FOOTER) for n, text in enumerate(texts)}
    assert dict(rows(cleaned_df, "doc_id", "text")) == expected
    deduped_df = corpus_pipeline.dedup_documents(spark, cleaned_df, data_dir)
    assert dict(rows(deduped_df, "doc_id", "text")) == dict(enumerate(bodies))


def test_dedup_stages_clean_up_intermediate_checkpoints(spark, planted_dir):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    docs_df = read_table(spark, planted_dir, "documents")
    existing_dirs = set(checkpoint_dir.glob("starmart-*"))
    corpus_pipeline.dedup_lines(spark, docs_df, planted_dir)
    corpus_pipeline.dedup_documents(spark, docs_df, planted_dir)
    remaining = {
        path.name.rsplit("-", 1)[0]
        for path in set(checkpoint_dir.glob("starmart-*")) - existing_dirs
    }
    assert remaining == {
        "starmart-boilerplate",
        "starmart-components",
        "starmart-duplicates",
    }


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
