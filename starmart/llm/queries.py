"""Predefined corpus jobs. Each takes a SparkSession and a directory of ``<table>.parquet`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import block_search, bpe, toxicity
from starmart.llm.boilerplate import remove_boilerplate
from starmart.llm.byte_level import resolve_tokenizer_path
from starmart.llm.decontamination import flag_contaminated
from starmart.llm.jaccard import jaccard_components
from starmart.llm.quality import fit_quality, score_quality
from starmart.llm.token_counts import count_tokens, read_word_pieces
from starmart.llm.token_files import read_token_files, write_token_files
from starmart.llm.training import assign_fold, sample_labelled_documents
from starmart.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, select_seed_hosts
from starmart.operators.frames import repartition_if_small
from starmart.sources.scratch import scratch_folder

BYTE_BPE_FILE = "byte_bpe_50k.json"
WORD_PIECES_FILE = "piece_bpe_32k.model"

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def seekable_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each one's offset, length and checksum."""
    output_dir = scratch_folder(spark, "tokens")
    docs_df = read_table(spark, data_dir, "documents")
    write_token_files(
        docs_df, output_dir, resolve_tokenizer_path(BYTE_BPE_FILE), end_id=0
    )
    tokens_df = read_token_files(spark, output_dir, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents, returning digests of the token IDs and the decoded text."""
    ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return bpe.round_trip(
        _documents(spark, data_dir), resolve_tokenizer_path(BYTE_BPE_FILE)
    ).select(
        "doc_id",
        F.array_size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def block_max_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 inner-product neighbours of every 50th embedding, excluding self-matches."""
    vectors_df = block_search.quantize(read_table(spark, data_dir, "embeddings"))
    return block_search.top_k(vectors_df.filter("vec_id % 50 = 0"), vectors_df, k=5)


def benchmark_tiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document and report the item with the highest coverage."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return flag_contaminated(_documents(spark, data_dir), benchmark_df).drop("text")


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, word pieces and unknown words in each document."""
    vocabulary = read_word_pieces(resolve_tokenizer_path(WORD_PIECES_FILE))
    return count_tokens(_documents(spark, data_dir), vocabulary).drop("text")


def link_graph_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by ``URL_RULES``, falling back to its host's trust and distrust scores."""
    pages_df = read_table(spark, data_dir, "pages")
    classified_df = classify_urls(
        pages_df, URL_RULES, select_seed_hosts(pages_df, URL_RULES)
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    is_held_out = assign_fold(3) == 1
    labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out)
    sample = sample_labelled_documents(
        read_table(spark, data_dir, "documents"), labels_df, "quality"
    )
    scored_df = score_quality(_documents(spark, data_dir), fit_quality(sample))
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def toxic_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and find toxic spans, holding out a quarter of the labels."""
    is_held_out = assign_fold(4) == 2
    labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out)
    sample = sample_labelled_documents(
        read_table(spark, data_dir, "documents"), labels_df, "toxic"
    )
    scored_df = toxicity.score_toxicity(
        _documents(spark, data_dir), toxicity.fit_toxicity(sample)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.9 over three-word shingles."""
    return jaccard_components(_documents(spark, data_dir), width=3, threshold=0.9)


def site_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove per-site boilerplate lines from each document, using ``source`` as the site."""
    docs_df = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return remove_boilerplate(repartition_if_small(docs_df), host="source")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


JOBS = {
    job.__name__: job
    for job in (
        seekable_token_files,
        bpe_round_trip,
        block_max_top_k,
        benchmark_tiling,
        word_piece_counts,
        link_graph_url_filter,
        line_quality,
        toxic_spans,
        ngram_jaccard_join,
        site_line_dedup,
    )
}
