"""Tests for URL rules and link-graph score propagation. All hosts and pages are synthetic."""

import re

import numpy as np
import pytest

from starmart.llm import queries
from starmart.llm.url_filter import (
    extract_host_links,
    compute_host_scores,
    classify_urls,
    select_seed_hosts,
)
from starmart.operators.frames import create_literal_df
from tests.comparison import rows
from tests.llm.corpus import with_conflicting_columns

PAGES = "url string, html string"
SEEDS = "host string, trusted boolean"
LINKS_SCHEMA = "source string, target string"


def make_page(host: str, *targets: str) -> tuple[str, str]:
    return f"https://{host}/", "".join(
        f'<a href="http://{target}/x">x</a>' for target in targets
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "S://WWW.Example.COM/en/A?/#": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.example.com/en/": (
            "a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://net/fr/a://b\nc": ("net", "/fr/a://b\nc", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "http://my-casino.org/": ("my-casino.org", "/", None, "block"),
        "http://my-casino.com/": ("my-casino.com", "/", "com/", "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_conflicting_columns(
        create_literal_df(spark, [(url, None) for url in expected] * 2, PAGES)
    )
    classified_df = classify_urls(
        pages_df, queries.URL_RULES, select_seed_hosts(pages_df, queries.URL_RULES)
    )
    actual = rows(classified_df, "url", "host", "path", "rule", "verdict", "score")
    assert {row[0]: row[1:-1] for row in actual} == expected
    assert [row[-1] for row in actual] == ["extra"] * 2 * len(expected)
    assert (
        rows(
            classify_urls(
                pages_df.limit(0), [], select_seed_hosts(pages_df.limit(0), [])
            )
        )
        == []
    )


def test_extracts_distinct_cross_host_links(spark):
    html = (
        "<A class=x HREF='HTTPS://B.test?q'> <a href=//c.test> <a href=\"http://b.test/2\">"
        '<a href="/local"> <a href="http://a.test/"> <img src="http://d.test/">'
        '<a data-href="http://e.test/">' + "<a x" * 100_000
    )
    pages_df = create_literal_df(
        spark, [("http://a.test/", html)] * 2 + [(None, html)], PAGES
    )
    assert rows(extract_host_links(pages_df)) == [
        ("a.test", "b.test"),
        ("a.test", "c.test"),
    ]


def test_scores_match_forward_and_reverse_personalized_pagerank(spark):
    adjacency = np.random.default_rng(4).random((12, 12)) < 0.2
    links = [(f"{a:02}", f"{b:02}") for a, b in zip(*np.nonzero(adjacency))]
    seeds = [
        ("00", True),
        ("01", True),
        ("02", True),
        ("02", False),
        ("03", None),
        (None, True),
    ]
    links_df = create_literal_df(spark, links, LINKS_SCHEMA)
    inputs = links_df, create_literal_df(spark, seeds, SEEDS)
    scores = np.zeros((2, 12))
    for host, *actual in rows(
        compute_host_scores(*inputs, damping=0.3, tolerance=1e-4)
    ):
        scores[:, int(host)] = actual
    for actual, edges, seed_hosts in zip(
        scores, (adjacency, adjacency.T), ([0, 1], [2])
    ):
        transition_matrix = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(12) - 0.3 * transition_matrix.T, 0.7 * np.isin(range(12), seed_hosts)
        )
        assert actual == pytest.approx(expected, abs=3e-4)


def test_blocks_hosts_linking_to_spam_unless_trust_exceeds_distrust(spark, capsys):
    pages = [
        make_page("library", "news"),
        make_page("news", "spam"),
        make_page("farm", "spam"),
        make_page("feeder", "farm"),
        make_page("spam", "victim"),
        make_page("victim"),
    ]
    seeds_df = create_literal_df(spark, [("library", True), ("spam", False)], SEEDS)
    classified_df = classify_urls(create_literal_df(spark, pages, PAGES), [], seeds_df)
    assert rows(classified_df.filter("verdict = 'block'"), "host") == [
        ("farm",),
        ("feeder",),
        ("spam",),
    ]
    classified_df.explain()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", capsys.readouterr().out)


def test_link_farm_distrust_accumulates_at_owner_host(spark):
    farm_hosts = [f"farm-{n}" for n in range(2000)]
    pages = [
        make_page("owner", *farm_hosts),
        *(make_page(host, "spam") for host in farm_hosts),
    ]
    seeds_df = create_literal_df(spark, [("spam", False)], SEEDS)
    classified_df = classify_urls(create_literal_df(spark, pages, PAGES), [], seeds_df)
    blocked = rows(classified_df.filter("verdict = 'block'"), "host", "distrust")
    assert blocked == [("owner", pytest.approx(0.15 * 0.85**2))]


def test_propagation_depth_is_independent_of_seed_count(spark):
    def compute_cycle_trust(n_extra_seeds: int) -> list[tuple]:
        extra_seeds = [f"fan-{n}" for n in range(n_extra_seeds)]
        links = [("a", "b"), ("b", "a"), ("hub", "twin"), ("twin", "hub")]
        links = create_literal_df(
            spark, links + [(host, "hub") for host in extra_seeds], LINKS_SCHEMA
        )
        seeds_df = create_literal_df(
            spark, [(host, True) for host in ["a", *extra_seeds]], SEEDS
        )
        scores_df = compute_host_scores(links, seeds_df, damping=0.5, tolerance=0.2)
        return rows(scores_df.filter("host IN ('a', 'b')"), "host", "trust")

    assert (
        compute_cycle_trust(0)
        == compute_cycle_trust(100)
        == [("a", 0.625), ("b", 0.25)]
    )


def test_job_classifies_every_page(spark, sample_dir):
    results = rows(queries.link_graph_url_filter(spark, sample_dir))
    urls = rows(queries.read_table(spark, sample_dir, "pages"), "page_id", "url")
    assert len(urls) == len(results)
    for (page_id, url), (result_id, host, path, rule, verdict, *_) in zip(
        urls, results
    ):
        assert (result_id, f"{host}{path}") == (page_id, re.split("://|[?#]", url)[1])
        matching_rules = {
            r.host + r.path: r.verdict
            for r in queries.URL_RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        }
        assert rule == max(matching_rules, key=len, default=None)
        assert verdict == matching_rules.get(rule, verdict)
