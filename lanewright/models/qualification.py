"""Forecast which reps will qualify one look-back period ahead."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, log1p

from lanewright.functions.times import timestamp_literal
from lanewright.models.linear import BINOMIAL, fit_linear, log_odds, predict_linear
from lanewright.operators.scoring import count_outcomes, get_latest_per_rep, score_reps
from lanewright.policy import STANDARD, Policy

# Each rep's miss rate is smoothed with a prior of PRIOR_MISSES misses in PRIOR_LOADS loads.
PRIOR_LOADS = 20
PRIOR_MISSES = 2


def _aggregate_delivery_history(
    reps: DataFrame, outcomes: DataFrame, as_of: datetime, policy: Policy
) -> DataFrame:
    """Join ``reps`` with counts over all of their deliveries that had arrived by ``as_of``."""
    recent_loads = count_if(
        col("arrival") > timestamp_literal(policy.cutoff(as_of))
    ).alias("recent_loads")
    arrived_df = outcomes.filter(col("arrival") <= timestamp_literal(as_of))
    counts = count_outcomes(("loads", "tracked_loads", "ontime_loads"))
    return reps.join(
        arrived_df.groupBy("user_id").agg(*counts, recent_loads), "user_id", "left"
    ).fillna(0)


def _build_feature_columns() -> list[Column]:
    loads = col("loads")
    recent_loads = col("recent_loads")
    miss_log_odds = (
        log_odds((loads - col(success_col) + PRIOR_MISSES) / (loads + PRIOR_LOADS))
        - log_odds(lit(PRIOR_MISSES / PRIOR_LOADS))
        for success_col in ("tracked_loads", "ontime_loads")
    )
    return [*miss_log_odds, log1p(recent_loads), recent_loads == 0]


def fit_forecast(
    reps: DataFrame,
    outcomes: DataFrame,
    as_of: datetime,
    path: str,
    policy: Policy = STANDARD,
) -> None:
    """Fit and save a model of qualification at ``as_of`` given delivery history one period earlier."""
    period_start = policy.cutoff(as_of)
    arrival = col("arrival")
    period_df = outcomes.filter(
        (arrival > timestamp_literal(period_start))
        & (arrival <= timestamp_literal(as_of))
    )
    scores_df = score_reps(
        reps.select("user_id"), get_latest_per_rep(period_df, policy), policy
    )
    labels_df = scores_df.select("user_id", col("qualified").alias("label"))
    fit_linear(
        _aggregate_delivery_history(labels_df, outcomes, period_start, policy),
        _build_feature_columns(),
        BINOMIAL,
        path,
    )


def forecast(
    reps: DataFrame,
    outcomes: DataFrame,
    as_of: datetime,
    path: str,
    policy: Policy = STANDARD,
) -> DataFrame:
    """Predict each rep's ``qualify_probability`` one period ahead, from deliveries up to ``as_of``."""
    history_df = _aggregate_delivery_history(
        reps.select("user_id"), outcomes, as_of, policy
    )
    predictions_df = predict_linear(history_df, _build_feature_columns(), path)
    return predictions_df.select(
        "user_id", col("prediction").alias("qualify_probability")
    )
