"""Separate each rep's effect on the on-time rate from the effects of the carriers they used.

A delivery's on-time probability is modelled as the overall rate plus a rep effect and a carrier
effect, fitted by ridge regression. Given the carrier effects, each rep effect has a closed form
that depends only on that rep's loads, so only the carrier effects are solved for iteratively.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, zeroifnull

from lanewright.operators.loads import deliveries
from lanewright.operators.reuse import CountedFrame, written_out
from lanewright.operators.scoring import filter_to_roster
from lanewright.operators.skew import lookup_join
from lanewright.policy import STANDARD, Policy

# The solver has converged when no preconditioned residual exceeds this in absolute value.
TOLERANCE = 1e-10

# The solver fails after this many consecutive iterations without improvement.
PATIENCE = 50


def compute_adjusted_rates(
    reps: DataFrame, loads: DataFrame, policy: Policy = STANDARD, *, penalty: float = 10
) -> DataFrame:
    """Return each rep's delivery counts and on-time rate adjusted to an average carrier.

    Only deliveries with a carrier are included.

    Raises:
        ArithmeticError: If rounding errors prevent the solver from converging to ``TOLERANCE``.
    """
    deliveries_df = deliveries(
        loads.filter("carrier_id IS NOT NULL"), policy, "carrier_id"
    )
    counts_df = deliveries_df.groupBy("user_id", "carrier_id").agg(
        count("*").alias("loads"), count_if("on_time").alias("ontime_loads")
    )
    pairs = written_out(filter_to_roster(counts_df, reps))
    overall_rate, rep_count, carrier_count = pairs.agg(
        zeroifnull(F.sum("ontime_loads") / F.sum("loads")),
        count_distinct("user_id"),
        count_distinct("carrier_id"),
    ).first()
    system = _CarrierLinearSystem(pairs, rep_count, carrier_count, penalty)
    excess_ontime = col("ontime_loads") - overall_rate * col("loads")
    pairs_with_effects = system.with_carriers(
        system.solve(excess_ontime).select("carrier_id", "effect")
    )
    rep_effect = system.best_effect(excess_ontime - col("loads") * col("effect"))
    return pairs_with_effects.groupBy("user_id").agg(
        F.sum("loads").alias("loads"),
        F.sum("ontime_loads").alias("ontime_loads"),
        (overall_rate + rep_effect).alias("adjusted_rate"),
    )


class _CarrierLinearSystem:
    """The linear system for the carrier effects. Vectors are columns of a per-carrier DataFrame."""

    def __init__(
        self, pairs: DataFrame, reps: int, carriers: int, penalty: float
    ) -> None:
        self.pairs = pairs
        self.reps = reps
        self.carriers = carriers
        self.penalty = penalty

    def with_carriers(self, vectors_df: DataFrame) -> DataFrame:
        """Join the per-carrier values onto the (rep, carrier) pairs."""
        return lookup_join(
            self.pairs,
            CountedFrame(vectors_df, self.carriers),
            ["carrier_id"],
            ["user_id"],
        )

    def best_effect(self, target: Column) -> Column:
        """Return the aggregate expression for the ridge estimate of a group's effect on ``target``."""
        return F.sum(target) / (F.sum("loads") + self.penalty)

    def unabsorbed(self, pairs: DataFrame, target: Column) -> DataFrame:
        """Add ``left``, the residual of ``target`` after removing each rep's fitted effect."""
        rep_effects = pairs.groupBy("user_id").agg(
            self.best_effect(target).alias("share")
        )
        joined_df = lookup_join(
            pairs, CountedFrame(rep_effects, self.reps), ["user_id"], ["carrier_id"]
        )
        return joined_df.withColumn("left", target - col("loads") * col("share"))

    def solve(self, target: Column) -> DataFrame:
        """Solve for each carrier's ``effect`` by conjugate gradients, collecting only aggregates.

        Each iteration materializes one table. It includes ``response``, the product of the system
        matrix and the search direction, so one aggregation gives both the step size and the next
        direction.
        """
        effect, residual, direction, response, diagonal = map(
            col, ("effect", "residual", "direction", "response", "diagonal")
        )
        state_df = written_out(
            self.unabsorbed(self.pairs, target)
            .groupBy("carrier_id")
            .agg(
                (F.sum("loads") + self.penalty).alias("diagonal"),
                F.sum("left").alias("residual"),
            )
            .withColumns({"effect": lit(0.0), "direction": residual / diagonal})
        )
        best_error, stalled_iterations = math.inf, 0
        while stalled_iterations < PATIENCE:
            residualized_df = self.unabsorbed(
                self.with_carriers(state_df), col("loads") * direction
            )
            matvec = F.sum("left") + self.penalty * direction
            state_df = written_out(
                residualized_df.groupBy(*state_df.columns).agg(matvec.alias("response"))
            )
            error, residual_norm_sq, curvature, cross_term, response_norm_sq = (
                state_df.agg(
                    zeroifnull(F.max(F.abs(residual / diagonal))),
                    F.sum(residual * residual / diagonal),
                    F.sum(direction * response),
                    F.sum(residual * response / diagonal),
                    F.sum(response * response / diagonal),
                ).first()
            )
            if error <= TOLERANCE:
                return state_df
            if not (residual_norm_sq > 0 and curvature > 0):
                break
            best_error, stalled_iterations = min(best_error, error), (
                0 if error < best_error else stalled_iterations + 1
            )
            alpha = residual_norm_sq / curvature
            beta = (
                residual_norm_sq - 2 * alpha * cross_term + alpha**2 * response_norm_sq
            ) / residual_norm_sq
            updates = {
                "effect": effect + alpha * direction,
                "residual": residual - alpha * response,
            }
            next_direction = residual / diagonal + beta * direction
            state_df = (
                state_df.withColumns(updates)
                .withColumn("direction", next_direction)
                .drop("response")
            )
        raise ArithmeticError(
            f"the carriers' effects stopped {best_error:.1e} short of their minimum"
        )
