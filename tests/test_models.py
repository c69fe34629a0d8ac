"""Tests for models: holdout performance, agreement with exact solutions and target leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from lanewright import Tables
from lanewright.models import carrier_effects, queries
from lanewright.models.carrier_effects import compute_adjusted_rates
from lanewright.models.segments import segment_reps
from lanewright.operators import reuse
from lanewright.operators.scoring import COUNTERS
from lanewright.session import concurrently
from tests.builders import (
    CUTOFF,
    DAY,
    HOUR,
    NOON,
    callin,
    compact,
    make_delivery,
    make_reassignment,
    rep,
    stop,
)
from tests.helpers import (
    assert_same_rows,
    sort_rows,
    parametrize_result,
    collect_rows,
    fetch_sql_rows,
)

AFTER_CUTOFF_FILTER = "arrival > '2024-01-17 12:00'"


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(collect_rows(df), columns=df.columns)


def compute_auc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    concordant_pairs = (
        scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    )
    return concordant_pairs / (num_positives * (~labels).sum())


@pytest.mark.parametrize("data", ["large"])
@pytest.mark.parametrize(
    ("name", "flag", "bias"),
    [
        ("late_delivery_model", "on_time", 0.03),
        ("tracking_loss_model", "tracked", 0.04),
    ],
)
def test_risk_models_meet_auc_and_bias_thresholds_on_holdout(
    result, data_dir, flag, bias
):
    predictions = pd.DataFrame(result.rows, columns=["load", "truth", "chance"])
    expected_labels = fetch_sql_rows(
        data_dir,
        "outcomes",
        f"SELECT movement_id, NOT {flag} FROM outcomes WHERE {AFTER_CUTOFF_FILTER}",
    )
    assert sort_rows(
        zip(predictions.load, predictions.truth, strict=True)
    ) == sort_rows(expected_labels)
    assert predictions.chance.between(0, 1).all()
    assert compute_auc(predictions.truth, predictions.chance) >= 0.66
    assert predictions.chance.mean() == pytest.approx(
        predictions.truth.mean(), abs=bias
    )


@parametrize_result("arrival_delay_model", "large")
def test_delay_model_beats_mean_baseline(result, data_dir):
    predictions = result.table
    multi_stop_sql = "deliveries WHERE movement_id IN (SELECT id FROM movements WHERE len(stops) >= 2)"
    summary_sql = f"SELECT avg(delay_seconds) FILTER (NOT {AFTER_CUTOFF_FILTER}), count_if({AFTER_CUTOFF_FILTER}) FROM {multi_stop_sql}"
    ((train_mean, holdout_count),) = fetch_sql_rows(data_dir, "deliveries", summary_sql)
    assert (
        len(predictions) == holdout_count
        and np.isfinite(predictions.predicted_seconds).all()
    )
    l2_error = np.linalg.norm(predictions.delay_seconds - predictions.predicted_seconds)
    assert l2_error <= 0.95 * np.linalg.norm(predictions.delay_seconds - train_mean)


@parametrize_result("qualification_forecast", "large")
def test_qualification_forecast_meets_auc_threshold(result, data_dir):
    predictions = result.table
    expected_labels = fetch_sql_rows(
        data_dir, "scorecard", "SELECT user_id, qualified FROM scorecard"
    )
    assert sort_rows(
        zip(predictions.user_id, predictions.qualified, strict=True)
    ) == sort_rows(expected_labels)
    assert compute_auc(predictions.qualified, predictions.qualify_probability) >= 0.6


@parametrize_result("queue_volume_forecast", "large")
def test_volume_forecast_beats_mean_baseline(result, data_dir):
    predictions = result.table
    hourly_sql = (
        "SELECT date_trunc('hour', changed_at), count(*) FROM dispatched GROUP BY 1"
    )
    hourly_counts = dict(fetch_sql_rows(data_dir, "dispatched", hourly_sql))
    holdout_hours = pd.date_range("2024-01-24", periods=168, freq="h")
    assert list(predictions.hour_start) == list(holdout_hours)
    assert list(predictions.dispatches) == [
        hourly_counts.get(hour, 0) for hour in holdout_hours
    ]
    train_mean = sum(
        count for hour, count in hourly_counts.items() if hour < holdout_hours[0]
    ) / (37 * 24)
    mae = (predictions.dispatches - predictions.forecast).abs().mean()
    assert mae <= 0.6 * (predictions.dispatches - train_mean).abs().mean()


def make_history(good_holdout: bool) -> dict[str, list[dict]]:
    """Build input rows with fixed training data and holdout targets that vary with the flag."""
    loads, callins = [], []
    for i in range(80):
        due_at = CUTOFF + (i - 60) * 8 * HOUR + 4 * HOUR
        good_outcome = good_holdout if due_at > CUTOFF else i % 5 > 0
        arrived_at = due_at if good_outcome else due_at + 2 * HOUR
        stops = [
            stop(1, late="TBD"),
            stop(2, late=compact(due_at), arrival=compact(arrived_at)),
        ]
        carrier_id = None if i % 7 == 0 else f"carrier{i // 30}"
        loads.append(
            make_delivery(str(i), f"rep{i % 5}", stops=stops, carrier_id=carrier_id)
        )
        callins += [callin(str(i))] * good_outcome
    reassignments = [make_reassignment(1, NOON - 10 * DAY, "1")]
    reassignments += [make_reassignment(2, NOON - DAY, "2")] * good_holdout
    reps = [rep(f"rep{i}") for i in range(6)]
    return {
        "reps": reps,
        "movements": loads,
        "callins": callins,
        "reassignments": reassignments,
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.late_delivery_model,
        queries.tracking_loss_model,
        queries.arrival_delay_model,
        queries.qualification_forecast,
        queries.queue_volume_forecast,
    ],
)
def test_predictions_have_no_target_leakage(spark, tables_of, query):
    def make_predict_task(good_holdout):
        input_dir = tables_of(**make_history(good_holdout)).folder
        return lambda: to_pandas(query(spark, input_dir).toDF("key", "truth", "guess"))

    good_result, bad_result = concurrently(
        spark, make_predict_task(True), make_predict_task(False)
    )
    assert list(good_result.truth) != list(bad_result.truth)
    assert np.isfinite(good_result.guess).all()
    assert list(good_result.guess) == pytest.approx(
        list(bad_result.guess), rel=1e-6, abs=1e-9
    )


@parametrize_result("rep_segments", "large")
def test_segments_are_compact_and_deterministic(spark, result):
    segments = result.table
    features = segments[["tracked_share", "ontime_share"]].assign(
        volume=np.log(segments.load_counter)
    )
    scaled = (features - features.mean()) / features.std()
    centroid_offsets = scaled - scaled.groupby(segments.segment_no).transform("mean")
    assert set(segments.segment_no) == {1, 2, 3, 4}
    assert (centroid_offsets**2).to_numpy().sum() <= 0.6 * (scaled**2).to_numpy().sum()
    scores = [
        (
            user_id,
            load_count,
            round(load_count * tracked_share),
            round(load_count * ontime_share),
        )
        for user_id, load_count, tracked_share, ontime_share, _ in reversed(result.rows)
    ]
    rerun_df = segment_reps(spark.createDataFrame(scores, ["user_id", *COUNTERS]))
    assert collect_rows(rerun_df) == result.rows


@pytest.mark.parametrize("kinds", [1, 2])
def test_reps_with_identical_features_share_a_segment(spark, kinds):
    rows = [(f"rep{i}", 5 + i % kinds, 5, 0) for i in range(6)]
    segments_df = segment_reps(spark.createDataFrame(rows, ["user_id", *COUNTERS]))
    assert set(collect_rows(segments_df, "load_counter", "segment_no")) == {
        (5 + n, 1 + n) for n in range(kinds)
    }


def compute_expected_adjusted_rates(data_dir, penalty):
    loads_sql = """
        SELECT user_id, carrier_id, on_time::INT FROM deliveries
        WHERE carrier_id IS NOT NULL AND user_id IN (SELECT user_id FROM reps)
    """
    loads = pd.DataFrame(
        fetch_sql_rows(data_dir, "deliveries", loads_sql),
        columns=["rep", "carrier", "y"],
    )
    design_matrix = pd.get_dummies(loads[["rep", "carrier"]], dtype=float)
    normal_matrix = design_matrix.T @ design_matrix + penalty * np.eye(
        design_matrix.shape[1]
    )
    effects = np.linalg.solve(
        normal_matrix, design_matrix.T @ (loads.y - loads.y.mean())
    )
    rates = dict(zip(design_matrix.columns, loads.y.mean() + effects, strict=True))
    return [
        (user_id, len(group), group.y.sum(), rates[f"rep_{user_id}"])
        for user_id, group in loads.groupby("rep")
    ]


@parametrize_result("carrier_adjusted_ontime", "sample", "awkward")
def test_adjusted_rates_match_closed_form_ridge_solution(result, data_dir):
    assert_same_rows(result.rows, compute_expected_adjusted_rates(data_dir, penalty=10))


def test_adjusted_rates_are_unchanged_without_broadcast(
    spark, awkward_dir, many_tasks, monkeypatch
):
    monkeypatch.setattr(reuse, "BROADCAST_ROWS", 0)
    tables = Tables(spark, awkward_dir)
    rates_df = compute_adjusted_rates(tables.reps, tables.movements)
    assert_same_rows(
        rates_df.collect(), compute_expected_adjusted_rates(awkward_dir, penalty=10)
    )


def test_solver_raises_when_convergence_stalls(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(carrier_effects, "TOLERANCE", -1)
    monkeypatch.setattr(carrier_effects, "PATIENCE", 2)
    tables = Tables(spark, awkward_dir)
    with pytest.raises(ArithmeticError, match="short of their minimum"):
        compute_adjusted_rates(
            tables.reps, tables.movements.withColumn("carrier_id", lit("one"))
        )
