"""Removing boilerplate lines that a site repeats across many of its pages."""

from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm import ragged
from starmart.llm.batches import Columns, map_batches
from starmart.llm.jaccard import compute_component_ids
from starmart.llm.rows import broadcast_if_small, row_key, unique_column_name
from starmart.llm.words import count_whitespace_words
from starmart.sources.scratch import Materializer, materialize, temporary_tables

MAX_RATIO = 0.01
MIN_PAGES = 3

_WHITESPACE_CHARS = " \t\r\f\v "


def remove_boilerplate(
    docs: DataFrame,
    host: Column | str,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    drop_emptied: bool = False,
    inline_lines: int = 2000,
) -> DataFrame:
    """Remove boilerplate lines from ``text``, and add ``n_lines`` and ``n_removed``.

    A line is boilerplate for a host if it is on more than ``max_ratio`` of the host's pages, and on
    at least ``min_pages`` of them, which protects small sites. Lines are split on line feeds and
    compared after trimming whitespace. All other lines, including blank ones, are unchanged.

    Duplicated documents are not treated as boilerplate. Exact duplicates, and near duplicates as
    grouped by ``drop_near_duplicates``, count as one page in both line counts and host totals. To
    protect less similar duplicates, a line is also kept if most of its pages would lose most of
    their words, unless its remaining pages alone qualify it as boilerplate.

    A page containing only boilerplate is left blank, or dropped if ``drop_emptied`` is set. Null
    text stays null, and like empty text has zero lines. Rows with a null host are treated as one
    separate site.

    Only line hashes are counted. Up to ``inline_lines`` boilerplate hashes are inlined in the query
    plan, so no text is shuffled. Above that limit, each page is joined once with the positions of
    its boilerplate lines. Both strategies give the same result.
    """
    site = F.xxhash64(host)
    lines = F.split("text", "\n")
    line_keys = F.transform(lines, lambda line: _line_key(site, line))
    with temporary_tables(docs.sparkSession, "line-counts") as materializer:
        frequent_lines = _find_frequent_lines(
            _explode_page_lines(docs, site, materializer),
            max_ratio,
            min_pages,
            materializer,
        )
        boilerplate = materialize(frequent_lines, "boilerplate")

    temp_col = unique_column_name(docs, "work")
    if (
        len(inline_keys := [row["key"] for row in boilerplate.take(inline_lines + 1)])
        <= inline_lines
    ):
        docs = _with_column_evaluated_once(
            docs, temp_col, F.struct(lines.alias("lines"))
        )
        content_lines = F.filter(
            f"{temp_col}.lines", lambda line: ~_line_key(site, line).isin(inline_keys)
        )
    else:
        page_key = F.struct(site.alias("site"), row_key().alias("row"))
        boilerplate_positions = (
            docs.select(
                page_key.alias("page"),
                F.posexplode_outer(line_keys).alias("place", "key"),
            )
            .withColumn("site", F.col("page.site"))
            .join(boilerplate, ["site", "key"], "semi")
            .groupBy("page")
            .agg(F.collect_set("place").alias("places"))
            .select(F.struct("*").alias(temp_col))
        )
        docs = docs.join(
            boilerplate_positions, page_key == F.col(f"{temp_col}.page"), "left"
        )
        docs = _with_column_evaluated_once(
            docs, temp_col, F.struct(lines.alias("lines"), f"{temp_col}.places")
        )
        all_positions = F.sequence(F.lit(0), F.array_size(f"{temp_col}.lines") - 1)
        content_positions = F.array_except(
            all_positions, F.coalesce(f"{temp_col}.places", F.array())
        )
        content_lines = F.transform(
            content_positions, lambda pos: F.col(f"{temp_col}.lines")[pos]
        )

    n_lines = F.array_size(f"{temp_col}.lines").alias("n_lines")
    docs = _with_column_evaluated_once(
        docs, temp_col, F.struct(n_lines, content_lines.alias("kept"))
    )
    n_lines = F.col(f"{temp_col}.n_lines")
    content_lines = F.col(f"{temp_col}.kept")
    n_removed = F.coalesce(n_lines - F.array_size(content_lines), F.lit(0))
    if drop_emptied:
        docs = docs.filter(
            (n_removed == 0)
            | F.exists(content_lines, lambda line: _trim_line(line) != "")
        )
    output_cols = {
        "text": F.array_join(content_lines, "\n"),
        "n_lines": F.when(F.col("text") != "", n_lines).otherwise(0),
        "n_removed": n_removed,
    }
    return docs.withColumns(output_cols).drop(temp_col)


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column via a generator, so Spark doesn't inline it at every reference."""
    return df.withColumn(name, F.explode_outer(F.array(value)))


def _trim_line(line: Column) -> Column:
    """Trim whitespace, checking both ends first because ``btrim`` scans the whole line."""
    whitespace_checks = (
        check(char)
        for check in (line.startswith, line.endswith)
        for char in _WHITESPACE_CHARS
    )
    return F.when(
        reduce(or_, whitespace_checks), F.btrim(line, F.lit(_WHITESPACE_CHARS))
    ).otherwise(line)


def _line_key(site: Column, line: Column) -> Column:
    return F.xxhash64(site, _trim_line(line))


def _explode_page_lines(
    docs: DataFrame, site: Column, materializer: Materializer
) -> DataFrame:
    """Return ``site, page, page_words, place, key, words`` and near-duplicate ``group`` per line.

    Identical texts share a ``page``. Null text yields one row, so that it counts in the site total.
    """
    page_hash = F.xxhash64("text")
    duplicate_groups = compute_component_ids(
        docs.select(page_hash.alias("doc_id"), "text"), materializer
    ).toDF("page", "group")
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), _trim_line)
    pages = _with_column_evaluated_once(
        docs.select(site.alias("site"), page_hash.alias("page"), "text"), "lines", lines
    )
    line_keys = F.transform("lines", lambda line: F.xxhash64("site", line))
    line_stats = materializer(
        map_batches(
            pages.select("site", "page", "lines", line_keys.alias("keys")),
            _compute_line_stats,
            "site bigint, page bigint, page_words int, place int, key bigint, words int",
        )
    )
    with_groups = line_stats.join(broadcast_if_small(duplicate_groups), "page", "left")
    return with_groups.withColumn("group", F.coalesce("group", "page"))


def _compute_line_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for pages in batches:
        line_keys, offsets = ragged.from_lists(pages["keys"])
        word_counts = count_whitespace_words(pages["lines"].flatten())
        page_word_counts = np.diff(ragged.lengths_to_offsets(word_counts)[offsets])
        page_indices = np.repeat(np.arange(len(pages)), np.diff(offsets))
        positions = np.arange(len(line_keys)) - offsets[page_indices]
        site, page = (pages[name].take(page_indices) for name in ("site", "page"))
        yield [
            site,
            page,
            page_word_counts[page_indices],
            positions,
            line_keys,
            word_counts,
        ]


def _find_frequent_lines(
    lines: DataFrame, max_ratio: float, min_pages: int, materializer: Materializer
) -> DataFrame:
    """Return ``site, key`` for each boilerplate line.

    All counts use map-side partial aggregation, which limits skew from a dominant site or line.
    """

    def is_frequent(count_col: str) -> Column:
        return (F.col(count_col) >= min_pages) & (
            F.col(count_col) / F.col("total") > max_ratio
        )

    site_totals = lines.groupBy("site").agg(F.count_distinct("group").alias("total"))
    candidates = materializer(
        lines.filter("words > 0")
        .groupBy("site", "key")
        .agg(F.count_distinct("group").alias("pages"))
        .join(site_totals, "site")
        .filter(is_frequent("pages"))
    )
    candidate_word_count = F.sum("words").over(Window.partitionBy("site", "page"))
    return (
        lines.join(broadcast_if_small(candidates), ["site", "key"])
        .distinct()
        .withColumn(
            "own_group",
            F.when(2 * candidate_word_count <= F.col("page_words"), F.col("group")),
        )
        .groupBy("site", "key", "pages", "total")
        .agg(F.count_distinct("own_group").alias("own_pages"))
        .filter((2 * F.col("own_pages") >= F.col("pages")) | is_frequent("own_pages"))
        .select("site", "key")
    )
