"""Classify URLs using rules and trust/distrust scores propagated over the host link graph.

Trust propagates forward from trusted hosts, as in TrustRank (Gyöngyi et al., 2004). Distrust
propagates backward from blocked hosts, since linking to a bad host is a stronger signal than being
linked from one (Krishnan and Raj, 2006). Implemented entirely with DataFrame operations.
"""

from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starmart.llm.rows import broadcast_if_small, unique_column_name
from starmart.sources.scratch import (
    IterationMaterializer,
    Materializer,
    temporary_tables,
)

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, adult content, pharmacy or link spam.
SPAM_WORDS = (
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


class Rule(NamedTuple):
    """An allow/block rule for URLs on ``host`` or its subdomains with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame,
    min_distrust: float = 0.01,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Add ``host, path, rule, verdict, trust, distrust`` to pages with ``url`` and ``html``.

    The longest matching rule takes precedence, with ties broken by input order. If none matches, a
    host is blocked when its distrust is at least ``min_distrust`` and exceeds its trust. See
    :func:`compute_host_scores` for the scores and the format of ``seeds``.

    A URL that is null or lacks ``://`` gets an empty host and path, and is allowed. Null or empty
    HTML yields no links. All rows are preserved, and duplicate pages don't increase link weights.
    """
    scores = compute_host_scores(extract_host_links(pages), seeds, damping, tolerance)
    score_col = unique_column_name(pages, "score")
    scores = broadcast_if_small(scores).select(F.struct("*").alias(score_col))
    parsed_pages = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    scored_pages = parsed_pages.join(
        scores, F.col("host") == F.col(f"{score_col}.host"), "left"
    )

    trust, distrust = (
        F.coalesce(f"{score_col}.{name}", F.lit(0.0)) for name in ("trust", "distrust")
    )
    link_verdict = F.when(
        (distrust >= min_distrust) & (distrust > trust), BLOCK
    ).otherwise(ALLOW)
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    conditions = [
        (
            rule,
            _is_in_domain(F.col("host"), rule.host)
            & F.col("path").startswith(rule.path),
        )
        for rule in sorted_rules
    ]
    rule_names = (F.when(cond, rule.host + rule.path) for rule, cond in conditions)
    new_columns = {
        "rule": F.coalesce(*rule_names, F.lit(None).cast("string")),
        "verdict": F.coalesce(
            *(F.when(cond, rule.verdict) for rule, cond in conditions), link_verdict
        ),
        "trust": trust,
        "distrust": distrust,
    }
    return scored_pages.withColumns(new_columns).drop(score_col)


def select_seed_hosts(
    pages: DataFrame, rules: Sequence[Rule], spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Return ``host, trusted`` for the hosts in ``pages`` that can be classified by name alone.

    A host is blocked if any token of its name is a spam word. Otherwise the longest matching
    host-wide rule applies, if there is one.
    """
    host = F.col("host")
    is_spam = F.exists(F.split(host, "[^a-z]+"), lambda part: part.isin(*spam_words))
    host_rules = sorted(
        (r for r in rules if r.path in ("", "/")), key=lambda r: -len(r.host)
    )
    rule_cases = (
        F.when(_is_in_domain(host, rule.host), rule.verdict == ALLOW)
        for rule in host_rules
    )
    hosts = pages.select(url_host("url").alias("host")).distinct()
    return hosts.withColumn(
        "trusted", F.coalesce(F.when(is_spam, False), *rule_cases)
    ).dropna()


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct ``source, target`` host pairs from anchor tags, excluding self-links."""
    targets = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN))
    )
    # Use explode_outer: with explode, Spark evaluates the regex again to filter out empty arrays.
    links = pages.select(
        url_host("url").alias("source"), F.explode_outer(targets).alias("target")
    )
    links = links.withColumn("target", F.translate("target", _UPPER, _LOWER))
    return links.filter("source != '' AND source != target").distinct()


def compute_host_scores(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute ``host, trust, distrust`` for every host reachable from the ``host, trusted`` seeds.

    Both scores are personalized PageRank with one unit of mass per seed, so they don't shrink as
    the graph grows. A host retains ``1 - damping`` of its incoming mass and propagates the rest.
    Iteration stops when each seed's total residual mass is at most ``tolerance``, however it is
    distributed. This takes at most ``log(tolerance) / log(damping)`` iterations for any graph size.
    A seed listed as both trusted and blocked is treated as blocked.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance positive"
        )
    with temporary_tables(links.sparkSession, "host-links") as materialize:
        return _propagate_scores(
            _build_weighted_edges(links, materialize), seeds, damping, tolerance
        )


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return F.translate(
        F.coalesce(F.regexp_extract(url, _URL_PATTERN, 1), F.lit("")), _UPPER, _LOWER
    )


def url_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, 2), F.lit(""))


def _is_in_domain(host: Column, domain: str) -> Column:
    return (host == domain) | host.endswith(f".{domain}")


def _build_weighted_edges(links: DataFrame, materialize: Materializer) -> DataFrame:
    """Build ``trusted, host, next, share`` edges: forward for trust, reversed for distrust.

    Both sides of each join are materialized so Spark can split skewed hosts across tasks.
    """
    edges_expr = (
        "stack(2, true, source, target, false, target, source) AS (trusted, host, next)"
    )
    edges = materialize(links.selectExpr(edges_expr))
    weights = edges.groupBy("host", "trusted").agg((1 / F.count("*")).alias("share"))
    return materialize(edges.join(materialize(weights), ["host", "trusted"]))


def _propagate_scores(
    edges: DataFrame, seeds: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    state = (
        seeds.select("host", "trusted")
        .dropna()
        .groupBy("host")
        .agg(F.bool_and("trusted").alias("trusted"))
        .withColumns({"arrived": F.lit(1.0), "total": F.lit(1.0)})
    )
    materializer = IterationMaterializer("host-scores")
    for iteration in count():
        observation = Observation()
        state = materializer.store(
            state.observe(observation, F.sum("arrived").alias("mass"))
        )
        max_seed_residual = min(observation.get["mass"] or 0, damping**iteration)
        if max_seed_residual * damping <= tolerance:
            break
        contributions = edges.join(
            state.filter("arrived > 0"), ["host", "trusted"]
        ).select(
            F.col("next").alias("host"),
            "trusted",
            (F.col("arrived") * F.col("share") * damping).alias("arrived"),
        )
        state = (
            state.withColumn("arrived", F.lit(0.0))
            .unionByName(contributions.withColumn("total", F.col("arrived")))
            .groupBy("host", "trusted")
            .agg(F.sum("arrived").alias("arrived"), F.sum("total").alias("total"))
        )
    retained_mass = F.col("total") * (1 - damping)
    scores = state.groupBy("host").agg(
        F.sum(F.when(F.col("trusted"), retained_mass).otherwise(0.0)).alias("trust"),
        F.sum(F.when(~F.col("trusted"), retained_mass).otherwise(0.0)).alias(
            "distrust"
        ),
    )
    return materializer.store(scores)
