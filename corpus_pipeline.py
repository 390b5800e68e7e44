"""Corpus pipeline: toxicity filtering, deduplication, decontamination and tokenization.

Each stage takes a Spark session, the previous stage's output, and the data directory containing
``labels`` and ``benchmark``. All stages except the last preserve the input columns, including any
extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe
from starmart.llm.boilerplate import remove_boilerplate
from starmart.llm.byte_level import resolve_tokenizer_path
from starmart.llm.decontamination import drop_contaminated
from starmart.llm.jaccard import drop_near_duplicates
from starmart.llm.queries import BYTE_BPE_FILE, read_table
from starmart.llm.toxicity import drop_toxic, fit_toxicity
from starmart.llm.training import sample_labelled_documents
from starmart.operators.frames import repartition_if_small
from starmart.sources.scratch import IterationMaterializer


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``labels``. Null and empty texts are kept."""
    training_dfs = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return drop_toxic(
        repartition_if_small(docs),
        fit_toxicity(sample_labelled_documents(*training_dfs, "toxic")),
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source and update ``n_chars``.

    Documents containing only boilerplate are dropped; those already null or blank are kept.
    Duplicate documents count as one page, so their text survives for the next stage to deduplicate.
    """
    nested_df = docs.select(F.struct("*").alias("row"), "doc_id", "source", "text")
    cleaned_df = remove_boilerplate(nested_df, host="source", drop_emptied=True)
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return cleaned_df.select(updated_row.alias("row")).select("row.*")


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per group of exact or near duplicates. Texts with no words are all kept."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, token_ids, n_tokens`` and whether the ids decode to the original text.

    Null text is treated as empty and produces no tokens.
    """
    return bpe.round_trip(
        docs.select("doc_id", "text"), resolve_tokenizer_path(BYTE_BPE_FILE)
    ).select(
        "doc_id",
        "token_ids",
        F.array_size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trips"),
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", dedup_lines),
    ("near_duplicates", dedup_documents),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    materializer = IterationMaterializer("corpus")
    for _, stage in STAGES:
        docs = materializer.store(stage(spark, docs, sf_dir))
    return docs
