"""Scorecard logic: select the loads that count for each rep and determine who qualifies."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    sort_array,
    struct,
    zeroifnull,
)

from lanewright.operators.loads import deliveries
from lanewright.operators.ordering import top_n_per_key
from lanewright.operators.tracking import get_last_positions, with_tracking
from lanewright.policy import STANDARD, Policy

COUNTERS = ("load_counter", "track_counter", "ontime_counter")


def meets_threshold(count: Column, total: Column, min_pct: Column | int) -> Column:
    """Return whether ``count`` is at least ``min_pct`` percent of ``total``, without rounding."""
    return count * 100 >= total * min_pct


def qualifies(
    policy: Policy = STANDARD, counter_cols: Sequence[str] = COUNTERS
) -> Column:
    """Return whether the total, tracked and on-time counts meet the policy; false with no loads."""
    total, tracked, on_time = map(col, counter_cols)
    return (
        (total > 0)
        & meets_threshold(tracked, total, policy.min_tracked_pct)
        & meets_threshold(on_time, total, policy.min_ontime_pct)
    )


def count_outcomes(aliases: Sequence[str] = COUNTERS) -> list[Column]:
    """Return aggregates that count total, tracked and on-time loads under the given aliases."""
    counts = (F.count("*"), count_if("tracked"), count_if("on_time"))
    return [count.alias(name) for count, name in zip(counts, aliases, strict=True)]


def newest_first() -> list[Column]:
    """Return the sort order for a rep's loads: latest arrival first, ties broken by smaller id."""
    return [desc("arrival"), asc("movement_id")]


def get_latest_per_rep(
    delivered_df: DataFrame, policy: Policy = STANDARD, *extra_keys: str
) -> DataFrame:
    """Return each rep's latest deliveries, up to ``policy.max_loads``, with ``recency_rank``."""
    partition_cols = ["user_id", *extra_keys]
    return top_n_per_key(
        delivered_df, partition_cols, newest_first(), policy.max_loads, "recency_rank"
    )


def outcomes(
    loads: DataFrame,
    callins: DataFrame,
    policy: Policy = STANDARD,
    *extra_cols: Column | str,
    after: datetime | None = None,
) -> DataFrame:
    """Return ``deliveries`` joined with their last position and ``tracked`` flag.

    Both sides are already aggregated by load id, so the join needs no additional shuffle.
    """
    return with_tracking(
        deliveries(loads, policy, *extra_cols, after=after), get_last_positions(callins)
    )


def get_counted_loads(
    loads: DataFrame,
    callins: DataFrame,
    run_at: datetime,
    policy: Policy = STANDARD,
    *extra_cols: Column | str,
) -> DataFrame:
    """Return the outcomes that count toward each dispatcher's score for the run at ``run_at``.

    There is no upper bound: an arrival recorded after the run time also counts.
    """
    recent_df = outcomes(
        loads, callins, policy, *extra_cols, after=policy.cutoff(run_at)
    )
    return get_latest_per_rep(recent_df, policy)


def filter_to_roster(df: DataFrame, reps: DataFrame) -> DataFrame:
    """Keep rows whose ``user_id`` is on the roster. Best applied after reducing rows per user."""
    return df.join(reps.select("user_id"), "user_id", "left_semi")


def score_reps(
    reps: DataFrame, counted_loads: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Recompute the scores for every row of ``reps``; reps without counted loads get zeros.

    Sets the three ``COUNTERS``, ``movements`` (the counted ids, newest first), a boolean
    ``qualified`` and ``oldest_arrival``. Without new data, the scores next change when
    ``oldest_arrival`` leaves the lookback window.
    """
    ranked_ids = sort_array(collect_list(struct("recency_rank", "movement_id")))
    rep_stats = counted_loads.groupBy("user_id").agg(
        *count_outcomes(),
        ranked_ids["movement_id"].alias("movements"),
        F.min("arrival").alias("oldest_arrival"),
    )
    zero_filled_counters = {name: zeroifnull(name) for name in COUNTERS}
    return (
        reps.drop(*COUNTERS, "movements")
        .join(rep_stats, "user_id", "left")
        .withColumns(
            {**zero_filled_counters, "movements": coalesce("movements", array())}
        )
        .withColumn("qualified", qualifies(policy))
    )


def scorecard(
    reps: DataFrame,
    loads: DataFrame,
    callins: DataFrame,
    run_at: datetime,
    policy: Policy = STANDARD,
) -> DataFrame:
    """Score every rep from scratch for the run at ``run_at``; see ``score_reps``."""
    return score_reps(reps, get_counted_loads(loads, callins, run_at, policy), policy)
