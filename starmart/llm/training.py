"""Size-limited sampling of labelled documents for classifier training."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.rows import text_or_empty

MAX_DOCUMENTS = 6000
MAX_BYTES = 12 << 20


class Sample(NamedTuple):
    """Untruncated texts and their boolean labels (true where the label is 1)."""

    texts: pa.Array
    labels: np.ndarray


def assign_fold(n_folds: int) -> Column:
    """Assign each document a fold: the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_documents: int = MAX_DOCUMENTS,
    max_bytes: int = MAX_BYTES,
) -> Sample:
    """Collect a deterministic sample capped at ``max_documents`` and ``max_bytes`` of text.

    ``labels`` contains ``doc_id`` and a 0/1 ``label_col``. Each class gets half of both limits, so
    the minority class stays well represented. Null labels and empty texts carry no signal and are
    dropped. Duplicate ids resolve to their maximum label and text. Only ids are shuffled to select
    the sample.
    """
    sample_key = F.xxhash64("doc_id")
    doc_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    negatives, positives = (
        doc_labels.filter(F.col("label") == value)
        .orderBy(sample_key, "doc_id")
        .limit(max_documents // 2)
        for value in (0, 1)
    )
    n_bytes = F.octet_length("text")
    sampled_docs = (
        docs.select("doc_id", "text")
        .join(F.broadcast(negatives.union(positives)), "doc_id")
        .filter(n_bytes.between(1, max_bytes // 2))
        .groupBy("doc_id", "label")
        .agg(F.max(text_or_empty()).alias("text"))
        .withColumn(
            "filled",
            F.sum(n_bytes).over(
                Window.partitionBy("label").orderBy(sample_key, "doc_id")
            ),
        )
        .filter(F.col("filled") <= max_bytes // 2)
    )
    table = sampled_docs.toArrow().sort_by(
        [("text", "ascending"), ("label", "ascending")]
    )
    return Sample(table["text"].combine_chunks(), table["label"].to_numpy() == 1)
