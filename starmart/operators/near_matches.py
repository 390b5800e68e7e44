"""Fuzzy matching of words at edit distance 1, without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_one_edit_pairs(words: DataFrame) -> DataFrame:
    """Return each pair of words at Levenshtein distance 1 once, as ``word_a, word_b``.

    ``words`` must have a ``word`` column with unique values, and is read several times.

    Each word gets a blocking key for every wildcard position, either on a character or at a
    character boundary. The key consists of the prefix and suffix around the wildcard. Two words
    share a key exactly when they are one edit apart, so the join produces only true matches and
    block size is bounded by the alphabet size. Keys and words are shuffled as hashes; a final
    comparison of the actual words filters out hash collisions.
    """
    word_ids = words.selectExpr("word", "xxhash64(word) AS id")
    blocking_keys = (
        word_ids.selectExpr("*", "explode(sequence(0, 2 * length(word))) AS hole")
        .selectExpr("*", "CAST(hole DIV 2 AS INT) AS cut", "hole & 1 AS width")
        .selectExpr(
            "id", "xxhash64(left(word, cut), substr(word, cut + width + 1)) AS around"
        )
    )
    # Force a sort-merge join: Spark estimates explode's output size from its input, and would
    # otherwise broadcast far more data than it expects.
    candidate_pairs = (
        blocking_keys.withColumnRenamed("id", "id_a")
        .join(blocking_keys.withColumnRenamed("id", "id_b").hint("merge"), "around")
        .filter("id_a < id_b")
        .select("id_a", "id_b")
        .distinct()
    )
    return (
        candidate_pairs.join(word_ids.toDF("word_a", "id_a"), "id_a")
        .join(word_ids.toDF("word_b", "id_b"), "id_b")
        .filter(F.levenshtein("word_a", "word_b", 1) == 1)
        .select("word_a", "word_b")
    )
