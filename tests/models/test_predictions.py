"""Tests of the predictive models: holdout accuracy, label leakage and sparse input."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import avg, col

from ringback.models.forecast import (
    FORECAST_START,
    call_volume_forecast,
    forecast_calls,
)
from ringback.models.fuel import impute_fuels, label_sales, primary_fuel_imputation
from ringback.models.outcome import (
    evaluate_scores,
    score_sales,
    verification_outcome_model,
)
from ringback.models.segments import (
    HABIT_QUESTIONS,
    extract_household_habits,
    household_segments,
    segment_households,
)
from ringback.sources.catalog import Sources
from tests.support.frames import (
    parse_timestamp,
    call,
    contact,
    make_response,
    collect_sorted,
    sale,
    make_sources,
    write_sources,
)

EARLY = parse_timestamp("2025-05-01")
LATE = parse_timestamp("2025-10-01")


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def test_outcome_model_meets_holdout_auc_and_calibration_targets(spark, large_dir):
    metrics = evaluate_scores(verification_outcome_model(spark, large_dir))
    assert metrics.labelled >= 1000
    assert metrics.area_under_roc >= 0.70
    assert metrics.mean_probability == pytest.approx(metrics.verified_share, abs=0.05)


def test_holdout_labels_do_not_leak_into_scores(spark, tmp_path):
    rng = random.Random(4)
    training_cases = [
        sale(
            n,
            f"+{n}",
            created_at=EARLY,
            activator_id=seller,
            is_verified=rng.random() < rate,
        )
        for n, (seller, rate) in enumerate([("good", 0.9), ("poor", 0.2)] * 100)
    ]

    def score_holdout(outcome):
        holdout_cases = [
            sale(1000 + n, created_at=LATE, activator_id=seller, is_verified=outcome)
            for n, seller in enumerate(["good", "unseen", None, "poor"])
        ]
        sales = make_sources(
            spark,
            tmp_path / str(outcome),
            cases=[*training_cases, *holdout_cases, sale(-1)],
        ).sales()
        return [probability for _, probability, _ in collect_sorted(score_sales(sales))]

    good, unseen, null_seller, poor = verified_scores = score_holdout(True)
    assert 1 > good > unseen == null_seller > poor > 0
    assert score_holdout(False) == pytest.approx(verified_scores)


def test_probability_defaults_to_half_without_training_data(spark, tmp_path):
    sales = make_sources(spark, tmp_path, cases=[sale(1, created_at=LATE)]).sales()
    assert collect_sorted(score_sales(sales)) == [(1, 0.5, None)]


def test_fuel_imputation_beats_majority_class_baseline_by_ten_points(spark, large_dir):
    sources = Sources.from_folder(spark, large_dir)
    labelled = label_sales(sources.sales(), sources.contacts, sources.responses)
    training = labelled.filter("known_fuel IS NOT NULL AND created_at < '2025-10-01'")
    fuel_counts = Counter(fuel for (fuel,) in training.select("known_fuel").collect())
    ((majority_fuel, _),) = fuel_counts.most_common(1)

    rows = primary_fuel_imputation(spark, large_dir).collect()
    assert len(rows) == sources.sales().count() - fuel_counts.total()
    assert all(
        row.predicted_fuel in fuel_counts and 0 < row.confidence <= 1 for row in rows
    )
    holdout = [row for row in rows if row.known_fuel]
    accuracy = sum(row.predicted_fuel == row.known_fuel for row in holdout) / len(
        holdout
    )
    assert (
        accuracy
        >= sum(row.known_fuel == majority_fuel for row in holdout) / len(holdout) + 0.10
    )
    assert sum(row.confidence for row in holdout) / len(holdout) == pytest.approx(
        accuracy, abs=0.07
    )


@pytest.mark.parametrize(("sold", "predicted"), [(EARLY, "WOOD"), (None, None)])
def test_only_fuels_seen_in_training_are_predicted(spark, tmp_path, sold, predicted):
    source_dir = write_sources(
        tmp_path,
        cases=[sale(1, "+1", created_at=sold), sale(2, "+2", created_at=LATE), sale(3)],
        contacts=[contact(1, "1"), contact(2, "2"), contact(3, "n/a")],
        responses=[
            make_response(1, 59, 1, "['wood']"),
            make_response(2, 70, 2, "Gas"),
            make_response(3, 59, 3, "X"),
        ],
    )
    rows = collect_sorted(primary_fuel_imputation(spark, source_dir).drop("confidence"))
    assert rows[-2:] == [(2, "GAS", predicted), (3, None, predicted)]


def test_rare_fuel_is_predicted_in_village_where_it_dominates(spark, tmp_path):
    villages = [f"V{i}" for i in range(17) for _ in range(200 - i // 16)]
    cases = [
        sale(n, residence_level3=name, created_at=EARLY)
        for n, name in enumerate(villages)
    ]
    cases.append(sale(-1, residence_level3="V16", created_at=LATE))
    sales = make_sources(spark, tmp_path, cases=cases).sales()
    predictions = impute_fuels(sales.withColumn("known_fuel", col("residence_level3")))
    smoothed_probability = (199 + 30 * 199 / len(villages)) / (199 + 30)
    assert collect_sorted(predictions) == [
        (-1, "V16", "V16", pytest.approx(smoothed_probability))
    ]


def test_segmentation_keeps_rare_answers_at_high_cardinality(spark, tmp_path):
    # The last four households are distinguished by only five answers, each rarer than 1,100 others.
    responses = [make_response(n, 59, n, f"fuel {n % 1100}") for n in range(5500)]
    responses += [
        make_response(10_000 + 100 * n + question_id, question_id, n, "rare")
        for n in range(5500, 5504)
        for question_id in HABIT_QUESTIONS
    ]
    rows = segment_households(
        make_sources(spark, tmp_path, responses=responses).responses
    ).collect()
    (segment,) = {row.segment for row in rows if row.contact_id >= 5500}
    segment_size = sum(row.segment == segment for row in rows)
    assert segment_size == 4


def test_forecast_gives_oldest_weeks_nonzero_weight(spark, tmp_path):
    nine_am = FORECAST_START + timedelta(hours=9)
    times = [nine_am - timedelta(weeks=lag) for lag in range(1, 54)]
    times.append(nine_am - timedelta(weeks=52, hours=1))
    calls = [call(n, "+1", time.isoformat()) for n, time in enumerate(times)]
    rows = collect_sorted(
        forecast_calls(make_sources(spark, tmp_path, calls=calls).calls, weeks=1)
    )
    assert 0 == rows[7][2] < rows[8][2] < rows[9][2] / 53


def test_segments_explain_habit_variance_and_report_exact_distances(spark, large_dir):
    habits = dict(
        extract_household_habits(
            Sources.from_folder(spark, large_dir).responses
        ).collect()
    )
    rows = household_segments(spark, large_dir).collect()

    def compute_squared_distances(contact_ids):
        habit_counts = Counter(
            habit for contact_id in contact_ids for habit in habits[contact_id]
        )
        centroid = {
            habit: count / len(contact_ids) for habit, count in habit_counts.items()
        }
        return {
            c: sum(((h in habits[c]) - m) ** 2 for h, m in centroid.items())
            for c in contact_ids
        }

    members = defaultdict(list)
    for row in rows:
        members[row.segment].append(row.contact_id)
    expected = {
        c: d
        for ids in members.values()
        for c, d in compute_squared_distances(ids).items()
    }
    assert set(members) == set(range(5))
    assert {row.contact_id: row.squared_distance for row in rows} == pytest.approx(
        expected
    )
    assert sum(expected.values()) <= 0.7 * sum(
        compute_squared_distances(list(habits)).values()
    )


@pytest.mark.parametrize("other_answer", ["['Gas']", "Wood"])
def test_distances_are_zero_with_fewer_distinct_households_than_segments(
    spark, tmp_path, other_answer
):
    responses = [
        make_response(1, 59, 1, "gas "),
        make_response(2, 59, 2, other_answer),
        make_response(3, 59, 3, "Gas"),
        make_response(4, 59, 3, "blank"),
        make_response(5, 59, None, "Gas"),
    ]
    segments = segment_households(
        make_sources(spark, tmp_path, responses=responses).responses
    )
    assert collect_sorted(
        segments, "contact_id", "answer_count", "squared_distance"
    ) == [
        (1, 1, 0.0),
        (2, 1, 0.0),
    ]


def test_forecast_halves_error_of_mean_baseline(spark, large_dir):
    calls = Sources.from_folder(spark, large_dir).calls
    prior_period = forecast_calls(calls, FORECAST_START - timedelta(weeks=4))
    (baseline,) = prior_period.agg(avg("actual_calls")).first()
    rows = call_volume_forecast(spark, large_dir).collect()
    error = sum(abs(row.actual_calls - row.forecast_calls) for row in rows)
    assert len(rows) == 672
    assert error <= 0.5 * sum(abs(row.actual_calls - baseline) for row in rows)


def test_forecast_extrapolates_trend_without_leaking_actuals(spark, tmp_path):
    nine_am = FORECAST_START + timedelta(hours=9)
    times = [
        nine_am - timedelta(weeks=lag) for lag in range(1, 11) for _ in range(11 - lag)
    ]
    times += [nine_am, FORECAST_START]
    calls = [call(n, "+1", time.isoformat()) for n, time in enumerate(times)]
    sources = make_sources(
        spark, tmp_path, calls=[*calls, *calls, call(-1, "+1", None)]
    )
    rows = [
        row
        for row in collect_sorted(forecast_calls(sources.calls, weeks=2))
        if row[1] or row[2]
    ]
    assert rows == [
        (FORECAST_START, 1, 0.0),
        (nine_am, 1, pytest.approx(11)),
        (nine_am + timedelta(weeks=1), 0, pytest.approx(12)),
    ]
