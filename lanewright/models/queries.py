"""Model queries, each taking ``(spark, data_dir)``.

The predictive queries train on the earlier part of the data, save the model, and return the
saved model's predictions for the holdout period alongside the actual outcomes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from lanewright.defaults import FORECAST_FROM, RUN_AT, TRAINED_UNTIL
from lanewright.functions.times import timestamp_literal
from lanewright.models.carrier_effects import compute_adjusted_rates
from lanewright.models.load_risk import (
    ARRIVAL_DELAY_MODEL,
    LATE_DELIVERY_MODEL,
    TRACKING_LOSS_MODEL,
    LoadModel,
    build_load_facts,
)
from lanewright.models.qualification import fit_forecast, forecast
from lanewright.models.segments import segment_reps
from lanewright.models.volume import forecast_hourly_volume
from lanewright.operators.reuse import written_out
from lanewright.operators.scoring import (
    get_latest_per_rep,
    outcomes,
    score_reps,
    scorecard,
)
from lanewright.operators.tracking import get_last_positions, with_tracking
from lanewright.policy import STANDARD
from lanewright.sources.folders import new_folder_path
from lanewright.sources.tables import Tables


def _backtest(model: LoadModel, facts: DataFrame) -> DataFrame:
    facts, model_path = written_out(facts), new_folder_path(facts.sparkSession, "model")
    is_training = col("arrival") <= timestamp_literal(TRAINED_UNTIL)
    model.fit(facts.filter(is_training), model_path)
    return model.predict(facts.filter(~is_training), model_path)


def late_delivery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout delivery's probability of being late from pre-pickup features."""
    predictions = _backtest(
        LATE_DELIVERY_MODEL, build_load_facts(Tables(spark, data_dir).movements)
    )
    return predictions.selectExpr(
        "movement_id", "NOT on_time AS is_late", "prediction AS late_probability"
    )


def tracking_loss_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout delivery's probability of ending untracked, without its call-ins."""
    tables = Tables(spark, data_dir)
    facts = build_load_facts(tables.movements)
    labeled = with_tracking(facts, get_last_positions(tables.callins)).select(
        *facts.columns, "tracked"
    )
    return _backtest(TRACKING_LOSS_MODEL, labeled).selectExpr(
        "movement_id", "NOT tracked AS untracked", "prediction AS untracked_probability"
    )


def arrival_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout delivery's delay as of the truck's arrival at its first stop."""
    facts = build_load_facts(
        Tables(spark, data_dir).movements.filter(array_size("stops") >= 2)
    )
    return _backtest(ARRIVAL_DELAY_MODEL, facts).selectExpr(
        "movement_id", "delay_seconds", "prediction AS predicted_seconds"
    )


def qualification_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rep's current qualification and the probability forecast two weeks earlier."""
    tables = Tables(spark, data_dir)
    model_path = new_folder_path(spark, "model")
    load_outcomes = outcomes(tables.movements, tables.callins)
    facts = written_out(
        load_outcomes.select("movement_id", "user_id", "arrival", "tracked", "on_time")
    )
    fit_forecast(tables.reps, facts, TRAINED_UNTIL, model_path)
    counted_loads = get_latest_per_rep(
        facts.filter(col("arrival") > timestamp_literal(STANDARD.cutoff(RUN_AT)))
    )
    actuals = score_reps(tables.reps, counted_loads).select("user_id", "qualified")
    return actuals.join(
        forecast(tables.reps, facts, TRAINED_UNTIL, model_path), "user_id"
    )


def rep_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reps into four segments by volume, tracking and punctuality."""
    tables = Tables(spark, data_dir)
    return segment_reps(
        scorecard(tables.reps, tables.movements, tables.callins, RUN_AT)
    )


def carrier_adjusted_ontime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rep's on-time rate, adjusted for the carriers they used."""
    tables = Tables(spark, data_dir)
    return compute_adjusted_rates(tables.reps, tables.movements)


def queue_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly dispatch volume for one week."""
    return forecast_hourly_volume(Tables(spark, data_dir).reassignments, FORECAST_FROM)
