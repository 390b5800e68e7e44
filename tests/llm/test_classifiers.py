"""Test CRF inference against brute force, and the quality and toxicity models on held-out data."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import crf, quality, queries, ragged, toxicity
from starmart.llm.training import Sample, sample_labelled_documents
from starmart.operators.frames import create_literal_df
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)


def make_labeled_sample(positives: list[str], negatives: list[str]) -> Sample:
    return Sample(
        pa.array(positives + negatives, pa.string()),
        np.arange(len(positives + negatives)) < len(positives),
    )


def generate_sentence(rng: random.Random) -> str:
    return " ".join(generate_words(rng, rng.randint(8, 20))).capitalize() + "."


def test_crf_inference_matches_brute_force():
    lengths, switch_cost = [0, 1, 7, 0, 2, 5, 0], 1.3
    scores = np.random.default_rng(3).normal(0, 2, sum(lengths))
    offsets = ragged.lengths_to_offsets(lengths)
    marginals = []
    log_partition = 0.0
    expected_switches = 0.0
    for sequence_scores in filter(len, np.split(scores, offsets)):
        labellings = np.array(
            list(itertools.product([0, 1], repeat=len(sequence_scores)))
        )
        switch_counts = np.abs(np.diff(labellings)).sum(axis=1)
        weights = np.exp(labellings @ sequence_scores - switch_cost * switch_counts)
        marginals.extend(weights @ labellings / weights.sum())
        log_partition += np.log(weights.sum())
        expected_switches += weights @ switch_counts / weights.sum()
    posterior = crf.Posterior(scores, offsets, switch_cost)
    assert posterior.marginals == pytest.approx(marginals)
    assert posterior.log_partition == pytest.approx(log_partition)
    assert posterior.expected_switches == pytest.approx(expected_switches)


def test_crf_is_numerically_stable_on_long_sequences_with_extreme_scores():
    scores = np.repeat([-500.0, 500.0, -3.0], 100_000)
    marginals = crf.Posterior(scores, np.array([0, len(scores)]), 8.0).marginals
    assert marginals[[5, 100_005, 299_999]] == pytest.approx([0, 1, 0], abs=1e-3)


def test_quality_score_is_weighted_average_of_line_scores(spark):
    rng = random.Random(1)

    def generate_spam() -> str:
        return " ".join(f"{word.upper()}!!" for word in generate_words(rng, 12))

    high_quality = [
        "\n".join(generate_sentence(rng) for _ in range(4)) for _ in range(60)
    ]
    low_quality = [
        "\n".join([generate_spam(), generate_spam(), generate_spam(), generate_spam()])
        for _ in range(40)
    ]
    model = quality.fit_quality(
        make_labeled_sample(
            high_quality, [*low_quality, f"{generate_sentence(rng)}\n{low_quality[0]}"]
        )
    )

    lines = [
        generate_sentence(rng),
        generate_sentence(rng),
        generate_spam(),
        generate_spam(),
        generate_spam(),
    ]
    long_text = "\n".join(generate_sentence(rng) for _ in range(10_000))
    texts = [*EDGE_CASE_TEXTS, long_text, long_text, "\n\n".join(lines)]
    docs = with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    scored = quality.score_quality(docs, model).collect()
    assert [(row.score, row.line_scores) for row in scored[:3]] == [(0.0, [])] * 3
    assert all(0 <= row.score <= 1 for row in scored)
    assert (
        scored[-2].score == pytest.approx(scored[-3].score) and scored[-2].score > 0.9
    )
    assert [round(score) for score in scored[-1].line_scores] == [1, 1, 0, 0, 0]
    sizes = [len(line.replace(" ", "").encode()) for line in lines]
    assert scored[-1].score == pytest.approx(
        np.average(scored[-1].line_scores, weights=sizes)
    )
    assert quality.score_quality(docs.limit(0), model).collect() == []


def test_detects_toxic_spans_in_unseen_word_forms_and_handles_edge_cases(spark):
    # "Grozz" with any suffix is a fictional insult used only for this test.
    rng = random.Random(2)
    insults = [f"grozz{suffix}" for suffix in ("er", "ing", "ed", "y", "le", "ak")]
    toxic = [
        f"{generate_sentence(rng)} {rng.choice(insults)} {generate_sentence(rng)}"
        for _ in range(40)
    ]
    clean = [f"{generate_sentence(rng)} {generate_sentence(rng)}" for _ in range(300)]
    model = toxicity.fit_toxicity(make_labeled_sample([*toxic, *toxic[:1] * 30], clean))

    long_text = " ".join(generate_words(rng, 200_000))
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} grozzer",
        "😀 İé GROZZISH, grozzy! kalo grozzed",
    ]
    docs = with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    *clean_rows, long_toxic_row, short_toxic_row = toxicity.score_toxicity(
        docs, model
    ).collect()
    assert clean_rows[0].score == clean_rows[1].score == 0
    assert all(row.score < toxicity.THRESHOLD and not row.spans for row in clean_rows)
    assert long_toxic_row.spans == [(len(long_text) + 1, len(long_text) + 8)]
    assert [
        short_toxic_row.text[start:end] for start, end in short_toxic_row.spans
    ] == ["GROZZISH, grozzy", "grozzed"]
    assert toxicity.drop_toxic(docs, model).collect() == docs.collect()[:-2]
    assert toxicity.drop_toxic(docs.limit(0), model).collect() == []


@pytest.mark.parametrize(
    "ones, zeros", [([], []), (["a b c"] * 5, []), ([], ["a b c"]), (["!"], [" "])]
)
def test_models_fit_on_degenerate_training_data(ones, zeros):
    for fit in (quality.fit_quality, toxicity.fit_toxicity):
        for texts in (["a b c", ""], [""]):
            scores, _ = fit(make_labeled_sample(ones, zeros))(pa.array(texts))
            assert ((0 <= scores) & (scores <= 1)).all()


def test_training_sample_respects_limits_and_skips_invalid_and_duplicate_rows(spark):
    texts = [(n, f"text {n:03}") for n in range(100)]
    docs = documents(spark, [*texts, (100, None), texts[0]])
    label_rows = [(n, int(n < 3)) for n in range(90)]
    label_rows += [(0, 0), (90, None), (100, 1), (500, 1), (None, 1)]
    labels = create_literal_df(spark, label_rows, "doc_id bigint, toxic int")
    assert np.bincount(
        sample_labelled_documents(docs, labels, "toxic").labels
    ).tolist() == [87, 3]
    assert np.bincount(
        sample_labelled_documents(docs, labels, "toxic", 20).labels
    ).tolist() == [10, 3]
    assert np.bincount(
        sample_labelled_documents(docs, labels, "toxic", 20, 40).labels
    ).tolist() == [2, 2]


@pytest.mark.parametrize(
    "job, label, least",
    [(queries.line_quality, "quality", 0.97), (queries.toxic_spans, "toxic", 0.9)],
)
def test_held_out_recall_meets_threshold_for_both_classes(
    spark, large_sample_dir, job, label, least
):
    scored = job(spark, large_sample_dir).filter("held_out")
    labeled_df = scored.join(
        queries.read_table(spark, large_sample_dir, "labels"), "doc_id"
    )
    y_true, y_pred = np.array(rows(labeled_df, label, "predicted")).T
    assert min((y_pred[y_true == value] == value).mean() for value in (0, 1)) >= least
