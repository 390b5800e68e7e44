"""Detecting narrative themes that the fixed list of issues does not capture.

Consumers describe a problem in a word or two: "overdraft", "late fee". These unigrams and bigrams
are counted in a single pass over the narratives. All later steps use those counts to detect
phrases, filter boilerplate, merge co-occurring terms, exclude terms that the issue list already
covers, and score trends.
"""

from datetime import date, timedelta

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import utc_date
from starmart.functions.measures import sum_columns
from starmart.functions.text import sql_string, trim_to_null
from starmart.sources.scratch import materialize

# Captures a word, or an empty string for a run of punctuation and digits.
_TOKEN_PATTERN = r"([\p{L}\p{M}]++(?:'\p{L}++)?+)|[^\p{L}\p{M}\s\p{Z}-]++"

# Sentinel term added to every narrative, which gives the corpus totals without a second pass.
_ANY_TERM = ""

# Terms with the same MinHash signature occur in nearly the same set of narratives.
_MIN_HASH_COLUMNS = tuple(f"min_hash_{seed}" for seed in range(8))

# AMS sketch (Alon et al., 1996): each occurrence adds 1 or -1 to every counter, by a hash of its
# adjacent words. The counters' mean square estimates how often two occurrences share a context.
_CONTEXT_COUNT_COLUMNS = tuple(f"context_{bit}" for bit in range(16))

LANGUAGES = ("english", "spanish", "french", "german")


def narrative_themes(
    records: DataFrame,
    today: date,
    recent_days: int = 365,
    min_narratives: int = 5,
    min_share: float = 0.001,
    max_share: float = 0.3,
    max_context_similarity: float = 0.6,
    trend_threshold: float = 3.0,
) -> DataFrame:
    """Return one row per theme with its frequency, trend, and most common product and issue.

    A theme must occur in at least ``min_narratives`` and ``min_share`` of all narratives, which
    excludes typos at any corpus size. Terms in more than ``max_share`` of narratives reflect
    writing style rather than topic and are dropped. So is boilerplate in any language: terms for
    which two occurrences share the same adjacent words with probability above
    ``max_context_similarity``. Terms that always co-occur are merged into one theme and listed in
    ``terms``.

    ``trend_score`` is the z-score of the theme's share in the last ``recent_days`` against its
    earlier share. At or above ``trend_threshold`` the theme is ``rising``, or ``new`` if it never
    occurred before; otherwise it is ``recurring``. Undated and future-dated narratives count
    towards a theme's frequency, but not its trend.
    """
    counts = materialize(_count_terms(records, today, recent_days), "terms")
    count_cols = ("narrative_count", "dated_count", "recent_count")
    corpus_totals = (
        counts.filter(F.col("term") == _ANY_TERM)
        .agg(F.struct(*sum_columns(*count_cols)))
        .scalar()
    )
    sum_of_squares = " + ".join(
        f"pow(sum({name}), 2)" for name in _CONTEXT_COUNT_COLUMNS
    )
    terms = (
        counts.filter(F.col("term") != _ANY_TERM)
        .groupBy("term")
        .agg(
            *sum_columns(*count_cols),
            F.min("first_received").alias("first_received"),
            F.xxhash64(*map(F.min, _MIN_HASH_COLUMNS)).alias("signature"),
            F.expr(
                f"({sum_of_squares}) / {len(_CONTEXT_COUNT_COLUMNS)} / pow(sum(uses), 2) AS sameness"
            ),
        )
        .withColumn("overall", corpus_totals)
        .withColumn(
            "share", F.expr("try_divide(narrative_count, overall.narrative_count)")
        )
        .filter(
            (F.col("narrative_count") >= min_narratives) & (F.col("share") >= min_share)
        )
    )
    candidates = _filter_by_cohesion(materialize(terms, "terms")).filter(
        (F.col("share") <= max_share) & (F.col("sameness") <= max_context_similarity)
    )
    themes = _deduplicate_by_signature(_exclude_issue_terms(candidates, counts))
    return _with_trend(themes, trend_threshold).selectExpr(
        "term AS theme",
        "status",
        "narrative_count",
        "share",
        "recent_count",
        "trend_score",
        "first_received",
        "top_product",
        "top_issue",
        "top_issue_share",
        "terms",
    )


def _explode_terms(df: DataFrame, text_col: str) -> DataFrame:
    """Explode a text column into ``term`` rows for its unigrams and bigrams.

    Each distinct term has one row with a null ``context``, plus one per occurrence with a hash of
    the adjacent tokens. Stop words, punctuation and numbers become null, which also drops any
    bigram containing them.
    """
    stop_words = set().union(*map(StopWordsRemover.loadDefaultStopWords, LANGUAGES))
    stop_tokens = ", ".join(map(sql_string, ["", *sorted(stop_words)]))
    tokens = f"regexp_extract_all(replace(lower({text_col}), '’', '\\''), {sql_string(_TOKEN_PATTERN)}, 1)"
    words = f"transform(tokens, token -> if(token IN ({stop_tokens}), NULL, token))"
    occurrences = (
        f"transform(words, (word, at) -> struct({term} AS term,"
        f" xxhash64(get(tokens, at - 1), get(tokens, at + {length})) AS context))"
        for length, term in enumerate(
            ["word", "concat(word, ' ', get(words, at + 1))"], 1
        )
    )
    distinct_terms = f"array_distinct(array_append(uses.term, '{_ANY_TERM}'))"
    null_context_terms = (
        f"transform({distinct_terms}, term -> struct(term, bigint(NULL) AS context))"
    )
    return (
        df.withColumn("tokens", F.expr(tokens))
        .withColumn("words", F.expr(words))
        .withColumn(
            "uses",
            F.expr(
                f"filter(concat({', '.join(occurrences)}), u -> u.term IS NOT NULL)"
            ),
        )
        .selectExpr(*df.columns, f"inline_outer(concat({null_context_terms}, uses))")
    )


def _count_terms(records: DataFrame, today: date, recent_days: int) -> DataFrame:
    received_date = utc_date("date_received")
    narratives = records.filter(trim_to_null("narrative").isNotNull()).select(
        trim_to_null("product").alias("product"),
        trim_to_null("issue").alias("issue"),
        F.when(received_date <= today, received_date).alias("received"),
        F.xxhash64("narrative", "date_received").alias("identity"),
        "narrative",
    )
    is_narrative_row = F.isnull("context")
    is_recent = F.col("received") >= today - timedelta(recent_days)
    return (
        _explode_terms(narratives, "narrative")
        .groupBy("term", "product", "issue")
        .agg(
            F.count_if(is_narrative_row).alias("narrative_count"),
            F.count_if(is_narrative_row & F.isnotnull("received")).alias("dated_count"),
            F.count_if(is_narrative_row & is_recent).alias("recent_count"),
            F.min("received").alias("first_received"),
            F.count("context").alias("uses"),
            *(
                F.expr(f"min(hash({seed}, identity)) AS {name}")
                for seed, name in enumerate(_MIN_HASH_COLUMNS)
            ),
            *(
                F.expr(f"sum(2 * getbit(context, {bit}) - 1) AS {name}")
                for bit, name in enumerate(_CONTEXT_COUNT_COLUMNS)
            ),
        )
    )


def _filter_by_cohesion(terms: DataFrame, min_cohesion: float = 0.2) -> DataFrame:
    """Keep cohesive bigrams, and the unigrams that do not mostly occur within them.

    Cohesion is a bigram's count divided by the geometric mean of its unigram counts.
    """
    words = terms.filter("NOT contains(term, ' ')")
    word_counts = words.select("term", "narrative_count")
    phrases = (
        terms.selectExpr(
            "*", "split_part(term, ' ', 1) AS a", "split_part(term, ' ', 2) AS b"
        )
        .filter("b != ''")
        .join(word_counts.toDF("a", "a_count"), "a")
        .join(word_counts.toDF("b", "b_count"), "b")
        .filter(f"narrative_count >= {min_cohesion} * sqrt(a_count) * sqrt(b_count)")
    )
    redundant_words = (
        phrases.selectExpr("narrative_count", "stack(2, a, a_count, b, b_count)")
        .toDF("narrative_count", "term", "word_count")
        .groupBy("term", "word_count")
        .agg(*sum_columns("narrative_count"))
        .filter("2 * narrative_count > word_count")
    )
    return words.join(redundant_words, "term", "left_anti").unionByName(
        phrases.select(*terms.columns)
    )


def _exclude_issue_terms(terms: DataFrame, counts: DataFrame) -> DataFrame:
    """Drop terms that appear in an issue label, or that mostly occur under a single issue."""
    issues = counts.filter(F.col("term") == _ANY_TERM).select("issue").distinct()
    return (
        terms.join(
            _explode_terms(issues, "issue").select("term").distinct(),
            "term",
            "left_anti",
        )
        .join(_most_frequent_label(counts, "product"), "term", "left")
        .join(_most_frequent_label(counts, "issue"), "term", "left")
        .withColumn(
            "top_issue_share", F.expr("coalesce(top_issue_count, 0) / narrative_count")
        )
        .filter("top_issue_share <= 0.5")
    )


def _most_frequent_label(counts: DataFrame, label_col: str) -> DataFrame:
    return (
        counts.filter(f"{label_col} IS NOT NULL")
        .groupBy("term", label_col)
        .agg(F.sum("narrative_count").alias("n"))
        .groupBy("term")
        .agg(
            F.expr(f"min(struct(-n, {label_col})).{label_col} AS top_{label_col}"),
            F.expr(f"max(n) AS top_{label_col}_count"),
        )
    )


def _deduplicate_by_signature(terms: DataFrame) -> DataFrame:
    """Keep the most frequent term per MinHash signature, and list all terms that share it.

    Terms with the same signature all occur in one narrative, which bounds the size of the list.
    """
    top_term = F.expr(
        "min_by(struct(*), struct(-narrative_count, -length(term), term)) AS best"
    )
    term_list = F.expr("array_join(sort_array(collect_list(term)), ', ') AS terms")
    return terms.groupBy("signature").agg(top_term, term_list).select("best.*", "terms")


def _with_trend(themes: DataFrame, trend_threshold: float) -> DataFrame:
    recent_share = "try_divide(overall.recent_count, overall.dated_count)"
    population_correction = "(1 - try_divide(dated_count, overall.dated_count))"
    stddev = f"sqrt(dated_count * {recent_share} * (1 - {recent_share}) * {population_correction})"
    trend_score = F.expr(
        f"try_divide(recent_count - dated_count * {recent_share}, {stddev})"
    )
    is_rising = F.col("trend_score") >= trend_threshold
    status = (
        F.when(is_rising & F.expr("recent_count = dated_count"), "new")
        .when(is_rising, "rising")
        .otherwise("recurring")
    )
    return themes.withColumn("trend_score", trend_score).withColumn("status", status)
