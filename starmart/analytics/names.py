"""Fuzzy matching and clustering of company names to find candidates for new overrides."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import row_count
from starmart.functions.text import folded
from starmart.models.companies import (
    deduplicate_overrides,
    count_spellings,
    with_company_name,
)
from starmart.operators.graphs import connected_components, resolve_chains
from starmart.operators.joins import join_salted
from starmart.operators.near_matches import find_one_edit_pairs
from starmart.sources.scratch import materialize


def company_variant_pairs(staged: DataFrame, overrides: DataFrame) -> DataFrame:
    """Return pairs of spellings with an edit distance of 0 or 1, ignoring case and punctuation.

    ``already_merged`` indicates whether the overrides already map both to the same name.
    """
    spellings = _normalize_spellings(staged, overrides).filter("word != ''")
    normalized_names = spellings.select("word").distinct()
    name_pairs = find_one_edit_pairs(normalized_names).union(
        normalized_names.select("word", "word")
    )
    name_lookup = spellings.select("word", "company_name_raw", "company_name")
    return (
        name_pairs.join(name_lookup.toDF("word_a", "a", "canonical_a"), "word_a")
        .join(name_lookup.toDF("word_b", "b", "canonical_b"), "word_b")
        .filter("word_a != word_b OR a < b")
        .selectExpr(
            "least(a, b) AS name_a",
            "greatest(a, b) AS name_b",
            "CAST(word_a != word_b AS INT) AS distance",
            "canonical_a = canonical_b AS already_merged",
        )
    )


def company_name_clusters(staged: DataFrame, overrides: DataFrame) -> DataFrame:
    """Assign each spelling to a cluster named after its most frequent member.

    Clusters are connected components, with edges for near matches and shared canonical names.
    Spellings with the same normalized form share a node, and those with the same canonical name
    link only to that name's minimum node, which avoids generating all pairs in either group.
    """
    spellings = _normalize_spellings(staged, overrides).selectExpr(
        "*", "if(word = '', company_name_raw, word) AS node"
    )
    typo_edges = find_one_edit_pairs(
        spellings.select("word").filter("word != ''").distinct()
    )
    hub_nodes = spellings.groupBy("company_name").agg(F.min("node").alias("hub"))
    canonical_edges = spellings.join(hub_nodes, "company_name").select("node", "hub")
    components = connected_components(typo_edges.union(canonical_edges))
    members = spellings.join(components, "node", "left").selectExpr(
        "company_name_raw", "complaint_count", "coalesce(component, node) AS component"
    )
    clusters = members.groupBy("component").agg(
        F.expr(
            "min(struct(-complaint_count, company_name_raw)).company_name_raw AS cluster_name"
        ),
        row_count("cluster_size"),
        F.sum("complaint_count").alias("cluster_complaints"),
    )
    return join_salted(members, clusters, "component").drop("component")


def resolve_override_chains(staged: DataFrame, overrides: DataFrame) -> DataFrame:
    """Resolve each spelling to its final name by applying overrides transitively.

    The warehouse applies only one override, so ``hops`` above 1 indicates a rename that it misses.
    Chains are resolved on the overrides alone, then joined to the spellings once.
    """
    targets = (
        deduplicate_overrides(overrides)
        .selectExpr("canonical_name AS company_name_raw")
        .distinct()
    )
    resolved_chains = resolve_chains(with_company_name(targets, overrides))
    return (
        with_company_name(count_spellings(staged), overrides)
        .join(resolved_chains, F.expr("company_name = node"), "left")
        .selectExpr(
            "company_name_raw",
            "complaint_count",
            "if(node IS NULL, company_name, last) AS final_name",
            "int(company_name != company_name_raw) + int(if(node IS NULL, 0, hops)) AS hops",
            "coalesce(in_loop, false) AS in_loop",
        )
    )


def _normalize_spellings(staged: DataFrame, overrides: DataFrame) -> DataFrame:
    """Normalize and materialize the spellings so downstream joins don't rescan the complaints."""
    spellings = with_company_name(count_spellings(staged), overrides)
    return materialize(
        spellings.withColumn("word", folded("company_name_raw")), "spellings"
    )
