"""Evaluate fitted models on held-out data or against a brute-force search."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest

from starmart.functions.dates import month_range
from starmart.learning import forecast, relief, routing, segments, smoothing, themes
from starmart.models.star import Star
from starmart.operators.frames import create_literal_df
from starmart.queries import learning
from starmart.queries.common import SETTINGS, TODAY, load_star
from starmart.sources.tables import COMPANY_SCORECARD
from tests.builders import (
    CLOSED_WITH_EXPLANATION,
    MONETARY_RELIEF,
    IN_PROGRESS,
    make_complaint,
    make_df,
    instant,
    make_sources,
)
from tests.comparison import rows


def build_company_facts(spark, complaints):
    return Star(make_sources(spark, complaints), SETTINGS).company_facts


def assert_prior_maximizes_likelihood(
    counts: list[tuple[int, int]], alpha: float, beta: float
) -> None:
    frequencies = Counter(counts)

    def log_likelihood(a: float, b: float) -> float:
        def log_rising_factorial(shape: float, steps: int) -> float:
            return math.lgamma(shape + steps) - math.lgamma(shape)

        return math.fsum(
            frequency
            * (
                log_rising_factorial(a, k)
                + log_rising_factorial(b, n - k)
                - log_rising_factorial(a + b, n)
            )
            for (n, k), frequency in frequencies.items()
        )

    grid = [10 ** (power / 4) for power in range(-8, 17)]
    scale_factors = (0.9, 0.999, 0.99999, 1, 1.00001, 1.001, 1.1)
    candidates = [(a, b) for a in grid for b in grid]
    candidates += [(alpha * x, beta * y) for x in scale_factors for y in scale_factors]
    best = max(
        log_likelihood(*pair)
        for pair in candidates
        if 0.01 <= min(pair) and max(pair) <= 10_000
    )
    assert 0.01 <= min(alpha, beta) and max(alpha, beta) <= 10_000
    assert log_likelihood(alpha, beta) >= best - 1e-7


def assert_segments_converged(segments_df) -> float:
    """Assert convergence and return the ratio of within-cluster to total sum of squares."""
    members = defaultdict(list)
    for _, _, timely_rate, relief_rate, segment, *centroid in rows(segments_df):
        members[segment, tuple(centroid)].append((timely_rate, relief_rate))
    points = [point for group in members.values() for point in group]
    segment_ids, centroids = zip(*sorted(members))
    assert segment_ids == tuple(range(1, min(4, len(set(points))) + 1))
    assert list(centroids) == sorted(centroids, key=lambda centroid: centroid[::-1])
    inertia = 0.0
    for (_, centroid), group in members.items():
        assert centroid == pytest.approx(tuple(map(statistics.fmean, zip(*group))))
        for point in group:
            assert (
                math.dist(point, centroid)
                <= min(math.dist(point, c) for c in centroids) + 0.01
            )
            inertia += math.dist(point, centroid) ** 2
    mean = tuple(map(statistics.fmean, zip(*points)))
    return inertia / (sum(math.dist(point, mean) ** 2 for point in points) or 1)


def test_smoothed_rates_lie_between_observed_rate_and_prior_mean(spark, sample_dir):
    companies = rows(learning.smoothed_relief_rates(spark, sample_dir))
    ((alpha, beta),) = {company[3:5] for company in companies}
    assert_prior_maximizes_likelihood(
        [company[1:3] for company in companies], alpha, beta
    )
    for _, count, relief_count, _, _, rate in companies:
        low, high = sorted([relief_count / count, alpha / (alpha + beta)])
        assert low <= rate <= high


@pytest.mark.parametrize(
    "counts",
    [
        [(5, 0), (9, 0)],
        [(3, 3)],
        [(100, 30)] * 4,
        [(6, 0), (6, 6)],
        [(1, 0), (1, 1), (1, 1)],
        [],
    ],
    ids=["never", "always", "alike", "opposite", "single_complaints", "no_companies"],
)
def test_beta_prior_fit_handles_optimum_at_parameter_bounds(spark, counts):
    prior = smoothing.fit_beta_prior(
        create_literal_df(spark, counts, "n long, k long"), "k", "n"
    )
    assert_prior_maximizes_likelihood(counts, *prior)


def test_relief_model_outperforms_base_rate(spark, sample_dir):
    scored = rows(
        learning.relief_prediction(spark, sample_dir), "relief_probability", "label"
    )
    facts_df = load_star(spark, sample_dir).company_facts
    assert len(scored) == facts_df.filter("received_date >= '2026-01-01'").count()
    positives, negatives = (
        [p for p, label in scored if label is target] for target in (True, False)
    )
    u_statistic = (
        sum(bisect_left(negatives, p) + bisect_right(negatives, p) for p in positives)
        / 2
    )
    assert u_statistic / (len(positives) * len(negatives)) >= 0.70

    closed_df = facts_df.filter("response_bucket NOT IN ('in_progress', 'no_response')")
    (base_rate,) = (
        closed_df.filter("year(received_date) < 2026")
        .selectExpr("avg(int(got_relief))")
        .first()
    )
    log_likelihood = sum(map(math.log, positives)) + sum(
        math.log(1 - p) for p in negatives
    )
    assert log_likelihood > len(positives) * math.log(base_rate) + len(
        negatives
    ) * math.log(1 - base_rate)


def test_relief_model_generalizes_to_unseen_feature_combination(spark, tmp_path):
    relief_percentages = {
        ("Kind", "Card"): 80,
        ("Strict", "Card"): 50,
        ("Kind", "Wire"): 50,
    }
    training = [
        make_complaint(
            n,
            outcome=MONETARY_RELIEF if n < relief_pct else CLOSED_WITH_EXPLANATION,
            company=name,
            product=product,
        )
        for (name, product), relief_pct in relief_percentages.items()
        for n in range(100)
    ]
    unlabeled = [
        make_complaint(0, outcome=outcome, company="Kind")
        for outcome in (IN_PROGRESS, None)
    ]
    model_path = str(tmp_path / "model")
    model = relief.fit_relief_model(
        build_company_facts(spark, training * 10 + unlabeled * 500), model_path
    )
    *_, previous_loss, final_loss = model.summary.objectiveHistory
    assert (
        model.summary.totalIterations < model.getMaxIter() // 1000
        and previous_loss - final_loss < 1e-6
    )
    held_out = [
        make_complaint(1, company=" Kind "),
        make_complaint(2, company="Strict", product="Wire"),
    ]
    probabilities = [
        row[3]
        for row in rows(
            relief.score_relief(build_company_facts(spark, held_out), model_path)
        )
    ]
    assert probabilities == pytest.approx([0.8, 0.2], abs=0.04)


@pytest.mark.parametrize(
    "outcome", [MONETARY_RELIEF, IN_PROGRESS], ids=["one_outcome", "nothing_closed"]
)
def test_relief_is_scored_for_unseen_and_missing_values(spark, tmp_path, outcome):
    model_path = str(tmp_path / "model")
    relief.fit_relief_model(
        build_company_facts(spark, [make_complaint(1, outcome=outcome)] * 3), model_path
    )
    null_features = dict.fromkeys(["company", "product", "state", "submitted_via"])
    held_out = [
        make_complaint(2, company="New"),
        make_complaint(3, outcome=MONETARY_RELIEF, company="New"),
    ]
    held_out.append(make_complaint(4, outcome=IN_PROGRESS, **null_features))
    scored = rows(relief.score_relief(build_company_facts(spark, held_out), model_path))
    assert [row[2] for row in scored] == [False, True, None]
    assert scored[0][3] == scored[1][3]
    assert all(0 < row[3] < 1 for row in scored)


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_dir):
    forecasts = rows(learning.volume_forecast(spark, sample_dir))
    observed = [row[2:] for row in forecasts if row[2] is not None]
    assert (
        len(forecasts) == 2 * len(observed) == 12 * len({row[1] for row in forecasts})
    )
    naive_error = sum(abs(actual - last_year) for actual, last_year, _ in observed)
    assert (
        sum(abs(actual - predicted) for actual, _, predicted in observed)
        <= 0.8 * naive_error
    )


def test_forecast_extrapolates_growth_without_data_leakage(spark):
    history = [("Cards", date(2022, 3, 9))] * 10 + [("Cards", date(2023, 3, 31))] * 20
    future = [("Cards", date(2024, 1, 1))] * 7
    future += [("New", date(2024, 2, 1)), (None, date(2023, 1, 1))]
    facts_df = create_literal_df(
        spark, history + future, "product_group string, received_date date"
    )
    forecasts = rows(
        forecast.forecast_volume(facts_df, date(2024, 1, 1), today=date(2024, 3, 15))
    )
    assert len(forecasts) == 24
    assert [row for row in forecasts if any(row[2:])] == [
        (date(2024, 1, 1), "Cards", 7, 0, 0.0),
        (date(2024, 2, 1), "New", 1, 0, 0.0),
        (date(2024, 3, 1), "Cards", None, 20, 40.0),
    ]


def test_oldest_month_affects_forecast(spark):
    def get_forecasts(*extra_dates: date) -> list[float]:
        days = [*month_range(date(2020, 1, 1), date(2026, 1, 1)), *extra_dates]
        schema = "product_group string, received_date date"
        facts_df = create_literal_df(spark, [("Cards", day) for day in days], schema)
        return [
            row[-1]
            for row in rows(forecast.forecast_volume(facts_df, date(2026, 2, 1), TODAY))
        ]

    assert get_forecasts() == pytest.approx([1] * 12, rel=0.1)
    assert get_forecasts(*[date(2020, 1, 9)] * 10)[-1] > 1.2


def test_segments_explain_most_of_the_variance(spark, sample_dir):
    assert (
        assert_segments_converged(learning.company_segments(spark, sample_dir)) <= 0.5
    )


@pytest.mark.parametrize(
    "points",
    [
        [(0.1, 0.1)] * 3,
        [(1.0, 0.0), (0.5, 0.0)],
        [(0.0, 1.0), *((1.0, n / 1e7) for n in range(3))],
    ],
    ids=["one_point", "two_points", "four_points_close_together"],
)
def test_few_distinct_points_each_get_a_segment(spark, points):
    companies = [(None, str(n), 5, *point, None) for n, point in enumerate(points)]
    scorecard_df = make_df(
        spark, COMPANY_SCORECARD, [*companies, (None, "small", 4, 0.3, 0.3, None)]
    )
    segments_df = segments.company_segments(scorecard_df)
    assert segments_df.count() == len(points)
    assert_segments_converged(segments_df)


def test_narrative_routing_meets_accuracy_threshold(spark, sample_dir):
    predictions = rows(learning.narrative_product_routing(spark, sample_dir))
    assert all(predicted for *_, predicted in predictions)
    assert (
        statistics.fmean(
            group == predicted for *_, group, predicted in predictions if group
        )
        >= 0.65
    )


@pytest.mark.parametrize(
    "products", [["Card"], ["Card", "Wire"]], ids=["one_group", "two_groups"]
)
def test_edge_case_narratives_are_routed_to_a_known_group(spark, tmp_path, products):
    # The narratives are synthetic test data.
    narratives = {"Card": "My CARD limit", "Wire": "envío perdido"}
    schema = "file_id long, complaint_id long, date_received timestamp, product string, narrative string"
    samples = [(f" {product}", narratives[product]) for product in products]
    samples += [
        (None, "123 !?"),
        (None, None),
        ("Novelty", "never seen " * 9_000 + "card limit"),
    ]
    records = [
        (1, n, instant("2024-01-01"), *sample) for n, sample in enumerate(samples)
    ]
    examples_df = routing.build_narrative_examples(
        create_literal_df(spark, records, schema), make_sources(spark).product_groups
    )
    model_path = str(tmp_path / "model")
    assert not routing.fit_routing_model(examples_df.limit(0), model_path)
    assert routing.fit_routing_model(examples_df, model_path)
    *labeled, no_tokens, long_text = (
        row[2:] for row in rows(routing.predict_product_group(examples_df, model_path))
    )
    assert all(group == predicted for group, predicted in labeled)
    assert no_tokens[1] in dict(labeled)
    assert long_text == (None, "Cards")


def test_themes_exclude_boilerplate_and_existing_issue_categories(spark):
    # The narratives are synthetic test data.
    def make_narratives(
        count: int, year: int, phrase: str, issue: str | None = None
    ) -> list[tuple]:
        template = "Dear sirs, it’s about {0} " + phrase + "."
        texts = [template.format(word) for word in ("the", "my", "a", "your")]
        received = instant(f"{year}-06-01")
        return [
            (received, "Card", issue or f"Issue {n % 4}", texts[n % 4])
            for n in range(count)
        ]

    records = [
        *make_narratives(60, 2022, "Lost Letter and the lost letter"),
        *make_narratives(8, 2024, "lost letter"),
        *make_narratives(2, 2022, "frozen app"),
        *make_narratives(20, 2024, "frozen app"),
        *make_narratives(12, 2024, "of " * 20_000 + "{0} crypto kiosk"),
        *make_narratives(40, 2022, "late fee"),
        *make_narratives(40, 2022, "rude clerk", issue="A late fee"),
        *make_narratives(6, 2022, "statute; {0} hereby demand validation {0}"),
        *make_narratives(200, 2022, "17"),
        *make_narratives(2, 2022, "rare remark"),
        *make_narratives(9, 2062, "misdated story"),
        *[(None, "Card", None, "This crypto kiosk!")] * 2,
        *((None, "Card", None, f"Niemand hilft seit {n} Wochen") for n in range(30)),
        (instant("2024-06-01"), None, None, None),
    ]
    schema = "date_received timestamp, product string, issue string, narrative string"
    themes_df = themes.narrative_themes(
        create_literal_df(spark, records, schema), date(2024, 12, 31)
    )
    assert rows(
        themes_df, "theme", "status", "narrative_count", "recent_count", "terms"
    ) == [
        ("crypto kiosk", "new", 14, 12, "crypto kiosk"),
        (
            "demand validation",
            "recurring",
            6,
            0,
            "demand validation, hereby demand, statute",
        ),
        ("frozen app", "rising", 22, 20, "frozen app"),
        ("lost letter", "recurring", 68, 8, "lost letter"),
        ("misdated story", "recurring", 9, 0, "misdated story"),
    ]


def test_large_sample_themes_exclude_boilerplate_fragments(spark, large_sample_dir):
    themes_df = learning.narrative_themes(spark, large_sample_dir)
    statuses = dict(rows(themes_df, "theme", "status"))
    assert (
        not {"anyone wants", "contestó en", "contestó", "weeks", "late"}
        & statuses.keys()
    )
    assert statuses["checkout plan"] == "rising"


def test_recent_topic_is_flagged_as_new_theme(spark, sample_dir):
    themes_df = learning.emerging_story_themes(spark, sample_dir)
    assert ("cloned voice", "new") in rows(themes_df, "theme", "status")
