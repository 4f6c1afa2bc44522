"""Evaluate models on holdout users, against exact solutions, or on a known synthetic effect."""

import random
from collections import Counter
from datetime import timedelta
from itertools import zip_longest
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from seekerlens.functions.times import timestamp_literal
from seekerlens.models import activation, churn, clusters, lifetime_value, linear_system
from seekerlens.models.odds import ghosting_churn_odds
from seekerlens.models.reach import invite_reach_probability
from seekerlens.models.uplift import ghosting_reply_uplift
from seekerlens.operators.users import user_summary
from seekerlens.queries import estimates, inputs
from seekerlens.queries.catalog import all_queries
from tests.support import (
    assert_frames_equal,
    run_reference_sql,
    make_event,
    offset_timestamp,
    collect_single_record,
    rows,
    create_staged_events_df,
)

ESTIMATE_QUERIES = [
    query for query in all_queries().values() if query.__module__ == estimates.__name__
]


@pytest.fixture
def events(spark, large_sample_dir):
    return inputs.events(spark, large_sample_dir)


@pytest.fixture
def model_path(tmp_path):
    return str(tmp_path / "model")


def compute_holdout_loss_ratio(scored_df, label_col, probability_col):
    """Return holdout log loss relative to a baseline that predicts the mean training label."""
    users_pdf = scored_df.toPandas()
    holdout_pdf = users_pdf[users_pdf.is_holdout]
    assert users_pdf[probability_col].between(0, 1, inclusive="neither").all()

    def compute_log_loss(probability):
        return -np.log(
            np.where(holdout_pdf[label_col] == 1, probability, 1 - probability)
        ).mean()

    return compute_log_loss(holdout_pdf[probability_col]) / compute_log_loss(
        users_pdf[~users_pdf.is_holdout][label_col].mean()
    )


def get_cutoff_time(events_df, days):
    return collect_single_record(events_df.agg(F.max("created_at").alias("end")))[
        "end"
    ] - timedelta(days)


def drop_last_days(events_df, days):
    return events_df.where(
        F.col("created_at") <= timestamp_literal(get_cutoff_time(events_df, days))
    )


def assert_same_predictions(training_scores_df, truncated_scores_df, prediction_col):
    """Assert that the saved model reproduces its training predictions on a truncated log."""
    rescored_df = truncated_scores_df.select(
        "user_id", F.col(prediction_col).alias("again")
    )
    prediction_pairs = rows(
        training_scores_df.join(rescored_df, "user_id"), prediction_col, "again"
    )
    assert len(prediction_pairs) > 300
    assert np.allclose(*zip(*prediction_pairs))


def test_churn_prediction(events, large_sample_dir, model_path):
    scored_df = churn.train_churn_model(events, model_path)
    assert_frames_equal(
        scored_df.drop("churn_probability"),
        run_reference_sql(large_sample_dir, "silence_labels"),
    )
    assert (
        compute_holdout_loss_ratio(scored_df, "went_silent", "churn_probability") <= 0.9
    )
    cutoff = get_cutoff_time(events, 30)
    truncated_scores_df = churn.score_churn(
        drop_last_days(events, 30), model_path, cutoff
    )
    assert_same_predictions(scored_df, truncated_scores_df, "churn_probability")


def test_churn_risk_list_predicts_inactivity(events, large_sample_dir):
    history_df = drop_last_days(events, 30)
    risk_pdf = (
        churn.churn_risk_list(history_df, user_summary(history_df))
        .toPandas()
        .sort_values("priority")
    )
    assert list(risk_pdf.priority) == list(range(1, len(risk_pdf) + 1))
    assert risk_pdf.value_at_risk.is_monotonic_decreasing
    expected = risk_pdf.churn_probability * risk_pdf.estimated_ltv_usd
    assert np.allclose(risk_pdf.value_at_risk, expected, atol=0.005)
    outcomes_pdf = risk_pdf.merge(
        run_reference_sql(large_sample_dir, "silence_labels").to_pandas()
    )
    churn_rates = outcomes_pdf.groupby(
        outcomes_pdf.churn_probability > 0.5
    ).went_silent.mean()
    assert churn_rates[True] > 2 * churn_rates[False]


def test_activation_propensity(events, large_sample_dir, model_path):
    scored_df = activation.train_activation_model(events, model_path)
    labels_df = scored_df.drop("activation_probability")
    assert_frames_equal(
        labels_df, run_reference_sql(large_sample_dir, "activation_labels")
    )
    assert (
        compute_holdout_loss_ratio(
            scored_df, "activated_later", "activation_probability"
        )
        <= 0.97
    )
    truncated_scores_df = activation.score_activation(
        drop_last_days(events, 40), model_path
    )
    assert_same_predictions(scored_df, truncated_scores_df, "activation_probability")


def test_ltv_forecast(events, large_sample_dir, model_path):
    scored_df = lifetime_value.train_value_model(events, model_path)
    assert_frames_equal(
        scored_df.drop("predicted_ltv"),
        run_reference_sql(large_sample_dir, "value_labels"),
    )
    users_pdf = scored_df.toPandas()
    assert (users_pdf.predicted_ltv >= users_pdf.ltv_7d).all() and np.isfinite(
        users_pdf.predicted_ltv
    ).all()
    log_ltv_pdf = np.log1p(
        users_pdf[users_pdf.is_holdout][["ltv_7d", "ltv_84d", "predicted_ltv"]]
    )
    msle = (log_ltv_pdf.sub(log_ltv_pdf.ltv_84d, axis=0) ** 2).mean()
    assert msle.predicted_ltv <= 0.95 * msle.ltv_7d
    truncated_scores_df = lifetime_value.score_value(
        drop_last_days(events, 80), model_path
    )
    assert_same_predictions(scored_df, truncated_scores_df, "predicted_ltv")


@pytest.mark.parametrize(
    ("query", "labels"),
    [
        (estimates.churn_prediction, "silence_labels"),
        (estimates.activation_propensity, "activation_labels"),
        (estimates.ltv_forecast, "value_labels"),
        (estimates.behavior_clusters, "activity_counts"),
    ],
)
def test_labels_match_reference_sql_at_boundaries(spark, awkward_dir, query, labels):
    scored_df = query(spark, awkward_dir)
    assert_frames_equal(
        scored_df.dropna().drop(scored_df.columns[-1]),
        run_reference_sql(awkward_dir, labels),
    )


def test_holdout_users_do_not_leak_into_training(spark, awkward_dir, model_path):
    events_df = inputs.events(spark, awkward_dir)
    expected_df = churn.train_churn_model(events_df, model_path).where("NOT is_holdout")
    train_events_df = events_df.where("user_id NOT RLIKE '[05]$'")
    assert_frames_equal(
        churn.train_churn_model(train_events_df, f"{model_path}-2"), expected_df
    )


def test_clusters_converge_with_lower_inertia_than_engagement_segments(
    events, large_sample_dir, model_path
):
    assignments_df = clusters.train_clusters(events, model_path)
    segments_pdf = run_reference_sql(
        large_sample_dir, "engagement_segments"
    ).to_pandas()
    users_pdf = assignments_df.toPandas().merge(
        segments_pdf[["user_id", "engagement_segment"]]
    )
    features_pdf = np.log1p(users_pdf[list(clusters.COUNTED_TYPES)])

    def compute_inertia(groups):
        return (
            ((features_pdf - features_pdf.groupby(groups).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids_pdf = features_pdf.groupby(users_pdf.cluster_id).mean()
    distances = np.linalg.norm(
        features_pdf.to_numpy()[:, None] - centroids_pdf.to_numpy(), axis=2
    )
    assert list(centroids_pdf.index) == [1, 2, 3]
    assert (distances.argmin(axis=1) + 1 == users_pdf.cluster_id).mean() >= 0.99
    assert compute_inertia(users_pdf.cluster_id) <= 0.85 * compute_inertia(
        users_pdf.engagement_segment
    )
    assert_frames_equal(clusters.assign_clusters(events, model_path), assignments_df)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_odds_ratios_maximise_penalised_likelihood(spark, request, data):
    data_dir = request.getfixturevalue(data)
    users_pdf = run_reference_sql(data_dir, "tenured_applicants").to_pandas()
    odds_pdf = estimates.ghosting_churn_odds(spark, data_dir).toPandas()
    design_matrix = users_pdf.assign(
        intercept=1,
        paid_source=users_pdf.source == "paid_ad",
        tenure=users_pdf.days_since_signup / 100,
    )[odds_pdf.term].to_numpy(float)
    weights = np.log(odds_pdf.odds_ratio.to_numpy())
    residuals = users_pdf.is_churned.to_numpy() - 1 / (
        1 + np.exp(-design_matrix @ weights)
    )
    gradient = design_matrix.T @ residuals - weights * (odds_pdf.term != "intercept")
    assert list(odds_pdf.users) == [len(users_pdf)] * 5
    assert np.abs(gradient).max() < 1e-8


def test_odds_ratios_are_empty_for_single_class_input(spark, awkward_dir):
    churned_df = inputs.users(spark, awkward_dir, ["source"]).where("is_churned = 1")
    assert ghosting_churn_odds(churned_df).isEmpty()


def assert_solved(events_df, journeys):
    transition_counts = Counter()
    for journey in journeys:
        if "interview_invite" in journey:
            journey = journey[: journey.index("interview_invite") + 1]
        transition_counts.update(zip_longest(journey, journey[1:]))
    solution = rows(invite_reach_probability(events_df))
    probabilities = {
        None: 0,
        **{event_type: probability for event_type, _, probability in solution},
    }
    successor_probabilities = {from_type: [] for from_type, _ in transition_counts}
    for from_type, to_type in transition_counts.elements():
        successor_probabilities[from_type].append(probabilities[to_type])
    assert len(solution) == len(successor_probabilities) > 12
    for event_type, occurrences, probability in solution:
        assert occurrences == len(successor_probabilities[event_type])
        expected = (
            1
            if event_type == "interview_invite"
            else np.mean(successor_probabilities[event_type])
        )
        assert probability == pytest.approx(expected, 1e-9)
    return probabilities


def create_journey_events_df(spark, journeys):
    return create_staged_events_df(
        spark,
        (
            make_event(
                str(user),
                event_type,
                offset_timestamp("2024-01-01", hours=9 * position),
            )
            for user, event_types in enumerate(journeys)
            for position, event_type in enumerate(event_types)
        ),
    )


def test_reach_probabilities_satisfy_markov_chain_equations(spark, sample_dir):
    journeys = [
        journey
        for (journey,) in rows(run_reference_sql(sample_dir, "journeys"), "journey")
    ]
    assert_solved(inputs.events(spark, sample_dir), journeys)


def test_solver_converges_quickly_with_many_event_types_and_rare_cycles(
    spark, monkeypatch
):
    rng = random.Random(4)
    event_types = [f"type{i}" for i in range(1100)]
    journeys = [
        [*rng.choices(event_types, k=30), *["interview_invite"][: n % 2]]
        for n in range(300)
    ]
    journeys.append(["type1", *["rare loop"] * 50, "type2"])
    journeys.append(["type3", *["tick", "tack", "tock"] * 40, "interview_invite"])
    journeys.append(["type4", *["dead", "end"] * 20])
    materialize_spy = Mock(wraps=linear_system.materialize)
    monkeypatch.setattr(linear_system, "materialize", materialize_spy)
    probabilities = assert_solved(create_journey_events_df(spark, journeys), journeys)
    assert (
        len(probabilities) > 1000 and probabilities["dead"] == probabilities["end"] == 0
    )
    assert materialize_spy.call_count < 60


def test_unsolvable_system_raises_not_converged_error(spark):
    matrix_df = spark.sql("SELECT 'a' AS row, 'a' AS column, 1D AS value")
    with pytest.raises(linear_system.NotConvergedError):
        linear_system.solve_fixed_point(
            matrix_df, matrix_df.drop("column"), max_cycles=1
        )


def test_reach_probability_is_zero_when_invite_is_unreachable(spark):
    events_df = create_journey_events_df(
        spark, [["a", "a", "interview_invite", "z"], ["a", "b", "c", "b", "c"]]
    )
    assert rows(invite_reach_probability(events_df)) == [
        ("a", 3, pytest.approx(0.5)),
        ("b", 2, 0),
        ("c", 2, 0),
        ("interview_invite", 1, 1),
    ]


def test_uplift_recovers_known_treatment_effect_despite_confounding(spark):
    # Synthetic applicants: a reply lowers churn by 15 percentage points. A resume lowers it by 40
    # and makes a reply four times as likely, so the unadjusted group difference is about 39.
    rng, event_records = random.Random(11), []
    for user in map(str, range(6000)):
        has_resume = rng.random() < 0.5
        has_reply = rng.random() < (0.8 if has_resume else 0.2)
        is_retained = rng.random() > 0.8 - 0.4 * has_resume - 0.15 * has_reply
        event_specs = {"resume_upload": (has_resume, 0), "job_apply": (True, 1)}
        event_specs.update(
            {"interview_invite": (has_reply, 3), "job_view": (is_retained, 120)}
        )
        event_records += [
            make_event(user, event_type, offset_timestamp("2024-01-01", days=day))
            for event_type, (occurred, day) in event_specs.items()
            if occurred
        ]
    events_df = create_staged_events_df(spark, event_records)
    users_df = user_summary(events_df)
    uplift_df = ghosting_reply_uplift(events_df)
    assert rows(uplift_df, "user_id") == rows(
        users_df.where("is_ghosted = 1"), "user_id"
    )
    assert collect_single_record(uplift_df.agg(F.avg("uplift").alias("mean")))[
        "mean"
    ] == pytest.approx(0.15, abs=0.04)


@pytest.mark.parametrize("query", ESTIMATE_QUERIES)
def test_empty_log_produces_no_estimates(spark, empty_dir, query):
    assert all(row[-1] == 0 for row in rows(query(spark, empty_dir)))


@pytest.mark.parametrize("user_id", ["trains", "held out 5"])
@pytest.mark.parametrize(
    "train",
    [
        churn.train_churn_model,
        activation.train_activation_model,
        lifetime_value.train_value_model,
        clusters.train_clusters,
    ],
)
def test_single_user_is_scored(spark, model_path, train, user_id):
    event_records = [
        make_event(user_id, "job_apply", offset_timestamp("2024-01-01", days=day))
        for day in (0, 60, 100)
    ]
    (scored_row,) = rows(
        train(create_staged_events_df(spark, event_records), model_path)
    )
    assert 0 < scored_row[-1] < 1000
