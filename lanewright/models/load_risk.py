"""Predict load outcomes: late delivery, tracking loss and arrival delay.

Reps, carriers and locations have too high a cardinality to one-hot encode, so they are target
encoded. Their effects are averaged over past loads, stored as a table and joined in. A small linear
model then combines those effects with the load's numeric features.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    col,
    count,
    expr,
    greatest,
    lit,
    log1p,
    pmod,
    signum,
    when,
    xxhash64,
    zeroifnull,
)

from lanewright.functions.stops import (
    appointment_of,
    get_delay_seconds,
    get_first_stop,
    stop_count,
)
from lanewright.functions.times import seconds_between
from lanewright.models.linear import (
    GAUSSIAN,
    BINOMIAL,
    fit_linear,
    log_odds,
    predict_linear,
)
from lanewright.operators.loads import deliveries
from lanewright.operators.reuse import CountedFrame
from lanewright.operators.skew import lookup_join
from lanewright.policy import STANDARD, Policy

# Smoothing: each effect is shrunk toward the overall mean by this many average pseudo-loads.
PRIOR_LOADS = 25

# Training uses out-of-fold effects so that a load's own label never leaks into its features.
NUM_FOLDS = 5

# Delays are scaled almost linearly up to this many hours, and logarithmically beyond.
MAX_PLAUSIBLE_HOURS = 24


def build_load_facts(loads: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return ``deliveries`` with all of the input columns available to the models."""
    pickup = get_first_stop(col("stops"))
    return deliveries(
        loads,
        policy,
        "carrier_id",
        "distance_miles",
        col("final_stop.location_id").alias("destination_id"),
        stop_count("stops").alias("stop_count"),
        seconds_between(appointment_of(pickup), "appointment").alias("planned_seconds"),
        get_delay_seconds(pickup).alias("pickup_delay_seconds"),
    )


def _seconds_to_hours(seconds_col: str) -> Column:
    return zeroifnull(seconds_col) / 3600


def _signed_log(value: Column) -> Column:
    """Scale almost linearly near zero and logarithmically far from it, to dampen erroneous outliers."""
    return signum(value) * asinh(F.abs(value))


def planned_features() -> list[Column]:
    """Return the features available before pickup."""
    return [
        log1p(greatest("distance_miles", lit(0))),
        zeroifnull("distance_miles") <= 0,
        _signed_log(_seconds_to_hours("planned_seconds")),
        zeroifnull("planned_seconds") <= 0,
        log1p("stop_count"),
    ]


def under_way_features() -> list[Column]:
    """Return the features available on arrival at the first stop. Pickup delays tend to persist."""
    delay_hours = _seconds_to_hours("pickup_delay_seconds")
    damped_delay = MAX_PLAUSIBLE_HOURS * _signed_log(delay_hours / MAX_PLAUSIBLE_HOURS)
    return [
        *planned_features(),
        damped_delay,
        F.abs(damped_delay),
        _signed_log(delay_hours),
        delay_hours > 1,
    ]


@dataclass(frozen=True)
class LoadModel:
    """A model specification for one load outcome.

    Attributes:
        target: A SQL expression for the label.
        family: ``BINOMIAL`` for a boolean target, ``GAUSSIAN`` for a numeric one.
        factors: Categorical string columns to target encode. Unseen levels have no effect.
        features: A function that returns the numeric feature columns.
    """

    target: str
    family: str
    factors: tuple[str, ...]
    features: Callable[[], list[Column]]

    def fit(self, facts: DataFrame, model_dir: str) -> None:
        """Fit the model on historical loads and save it to a new ``model_dir``."""
        examples = facts.withColumns(
            {
                "label": expr(self.target).cast("double"),
                "fold": pmod(xxhash64("movement_id"), lit(NUM_FOLDS)),
            }
        )
        self._level_effects(examples).write.parquet(f"{model_dir}/effects")
        out_of_fold_effects = [
            col(f"{factor}_effects")[col("fold")] for factor in self.factors
        ]
        encoded_df = self._with_effects(examples, model_dir)
        fit_linear(
            encoded_df,
            [*out_of_fold_effects, *self.features()],
            self.family,
            f"{model_dir}/weights",
        )

    def predict(self, facts: DataFrame, model_dir: str) -> DataFrame:
        """Add a non-null ``prediction`` column using the model saved in ``model_dir``."""
        overall_effects = [
            col(f"{factor}_effects")[NUM_FOLDS] for factor in self.factors
        ]
        encoded_df = self._with_effects(facts, model_dir)
        predictions_df = predict_linear(
            encoded_df, [*overall_effects, *self.features()], f"{model_dir}/weights"
        )
        return predictions_df.select(*facts.columns, "prediction")

    def _level_effects(self, examples: DataFrame) -> DataFrame:
        """Compute each factor level's effect with each fold held out in turn, then on all folds."""
        label_sum, row_count = examples.agg(
            zeroifnull(F.sum("label")), count("*")
        ).first()
        global_mean = lit((label_sum + 0.5) / (row_count + 1))

        def compute_out_of_fold_effect(fold: int) -> Column:
            label = when(col("fold") != fold, col("label"))
            level_mean = (F.sum(label) + PRIOR_LOADS * global_mean) / (
                count(label) + PRIOR_LOADS
            )
            return (
                log_odds(level_mean) - log_odds(global_mean)
                if self.family == BINOMIAL
                else level_mean - global_mean
            )

        effects = array(*map(compute_out_of_fold_effect, range(NUM_FOLDS + 1))).alias(
            "effects"
        )
        levels_df = examples.unpivot(
            ["label", "fold"], list(self.factors), "factor", "level"
        )
        return levels_df.groupBy("factor", "level").agg(effects)

    def _with_effects(self, facts: DataFrame, model_dir: str) -> DataFrame:
        schema = "factor string, level string, effects array<double>"
        effects_df = facts.sparkSession.read.schema(schema).parquet(
            f"{model_dir}/effects"
        )
        row_count = effects_df.count()
        for factor in self.factors:
            levels_df = effects_df.filter(col("factor") == factor).select(
                "level", "effects"
            )
            effects_lookup = CountedFrame(
                levels_df.toDF(factor, f"{factor}_effects"), row_count
            )
            facts = lookup_join(facts, effects_lookup, [factor], ["movement_id"])
        return facts


LATE_DELIVERY_MODEL = LoadModel(
    "NOT on_time",
    BINOMIAL,
    ("user_id", "carrier_id", "destination_id"),
    planned_features,
)
TRACKING_LOSS_MODEL = LoadModel(
    "NOT tracked", BINOMIAL, ("user_id", "carrier_id"), planned_features
)
ARRIVAL_DELAY_MODEL = LoadModel(
    "delay_seconds",
    GAUSSIAN,
    ("user_id", "carrier_id", "destination_id"),
    under_way_features,
)
