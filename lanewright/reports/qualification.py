"""Qualification reports: status changes, margins and sensitivity to policy settings."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from math import lgamma

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    date_sub,
    desc,
    exp,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    min_by,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lanewright.functions.documents import array_literal
from lanewright.functions.numbers import ceil_div, floor_div
from lanewright.functions.times import (
    build_daily_run_grid,
    day_index_to_date,
    timestamp_literal,
)
from lanewright.operators.loads import deliveries
from lanewright.operators.ordering import top_n_per_key
from lanewright.operators.reuse import checkpoint_eagerly, prepare_lookup_table, sized
from lanewright.operators.rolling import last_run_in_window
from lanewright.operators.roster import is_qualified
from lanewright.operators.scoring import (
    COUNTERS,
    count_outcomes,
    get_counted_loads,
    get_latest_per_rep,
    filter_to_roster,
    qualifies,
    meets_threshold,
    score_reps,
)
from lanewright.policy import STANDARD, Policy

# SQL predicates that classify counted loads by their tracking and on-time results.
LOAD_CATEGORIES = {
    "flawless": "tracked AND on_time",
    "late": "tracked AND NOT on_time",
    "untracked": "NOT tracked AND on_time",
    "both": "NOT tracked AND NOT on_time",
}


def find_qualification_changes(
    reps: DataFrame, counted_loads: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Return reps whose recomputed qualification status differs from the stored one.

    Each row includes the cause of a lost qualification and the number of loads added and dropped.
    """
    stored_status = reps.select(
        "user_id",
        is_qualified().alias("was_qualified"),
        coalesce(array_compact("movements"), array()).alias("listed"),
    )
    load_count, tracked_count, on_time_count = map(col, COUNTERS)
    cause = (
        when(col("qualified"), None)
        .when(load_count == 0, "no_loads")
        .when(
            meets_threshold(on_time_count, load_count, policy.min_ontime_pct),
            "tracking",
        )
        .when(
            meets_threshold(tracked_count, load_count, policy.min_tracked_pct),
            "punctuality",
        )
        .otherwise("both")
    )
    return (
        score_reps(stored_status, counted_loads, policy)
        .filter("qualified != was_qualified")
        .select(
            "user_id",
            when(col("qualified"), "gained").otherwise("lost").alias("direction"),
            cause.alias("cause"),
            size(array_except("movements", "listed"))
            .cast("bigint")
            .alias("loads_added"),
            size(array_except("listed", "movements"))
            .cast("bigint")
            .alias("loads_dropped"),
        )
    )


def compute_streaks(history: DataFrame) -> DataFrame:
    """Group consecutive dates with the same qualification status into streaks (gaps and islands).

    ``history`` must have one row per rep and date.
    """
    status_window = Window.partitionBy("user_id", "qualified").orderBy("run_date")
    return (
        history.withColumn(
            "final_date", F.max("run_date").over(Window.partitionBy("user_id"))
        )
        .withColumn("streak", date_sub("run_date", row_number().over(status_window)))
        .groupBy("user_id", "qualified", "streak")
        .agg(
            F.min("run_date").alias("first_date"),
            F.max("run_date").alias("last_date"),
            F.count("*").cast("int").alias("run_count"),
            F.min("load_counter").alias("min_loads"),
            bool_or(col("run_date") == col("final_date")).alias("ongoing"),
        )
        .select(
            "user_id",
            "first_date",
            "last_date",
            "run_count",
            "qualified",
            "min_loads",
            "ongoing",
        )
    )


def compute_shortfall(
    reps: DataFrame, counted_loads: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Compute how many more tracked, on-time deliveries each unqualified rep needs to qualify.

    For each of the two rules, new loads lower the failure rate. If a rep has more failures than
    a scorecard of ``policy.max_loads`` allows, new loads must instead evict the most recent
    failure that exceeds the allowance.
    """
    max_loads = policy.max_loads
    rules = {
        "untracked_loads": (~col("tracked"), 100 - policy.min_tracked_pct),
        "late_loads": (~col("on_time"), 100 - policy.min_ontime_pct),
    }
    rep_stats = counted_loads.groupBy("user_id").agg(
        F.count("*").alias("load_counter"),
        *(
            sort_array(collect_list(when(is_failure, col("recency_rank")))).alias(name)
            for name, (is_failure, _) in rules.items()
        ),
    )
    load_count = zeroifnull("load_counter")
    failure_counts = {
        name: zeroifnull(array_size(name)).cast("bigint") for name in rules
    }
    needed_per_rule = [
        coalesce(
            max_loads + 1 - get(name, max_failure_pct * max_loads // 100),
            ceil_div(failure_counts[name] * 100, max(max_failure_pct, 1)) - load_count,
        )
        for name, (_, max_failure_pct) in rules.items()
    ]
    return (
        reps.select("user_id")
        .join(rep_stats, "user_id", "left")
        .select(
            "user_id",
            load_count.alias("load_counter"),
            *(count.alias(name) for name, count in failure_counts.items()),
            greatest(*needed_per_rule, 1 - load_count).alias("loads_needed"),
        )
        .filter("loads_needed > 0")
    )


def compute_lapse_dates(
    reps: DataFrame,
    counted_loads: DataFrame,
    run_at: datetime,
    policy: Policy = STANDARD,
) -> DataFrame:
    """Compute the first run date on which each qualified rep would fail with no new deliveries.

    Status can only change when a load leaves the lookback window, so only those runs are evaluated.
    """
    run_grid = build_daily_run_grid(run_at)
    by_expiry = counted_loads.groupBy(
        "user_id", last_run_in_window(run_grid, policy).alias("last_run")
    )
    newest_first = Window.partitionBy("user_id").orderBy(desc("last_run"))
    unexpired_window = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    remaining_counts = {
        f"{name}_left": zeroifnull(F.sum(name).over(unexpired_window))
        for name in COUNTERS
    }
    lapse_run = when(~qualifies(policy, list(remaining_counts)), col("last_run") + 1)
    lapses = (
        by_expiry.agg(*count_outcomes())
        .withColumns(remaining_counts)
        .groupBy("user_id")
        .agg(
            *(F.sum(name).alias(name) for name in COUNTERS),
            day_index_to_date(F.min(lapse_run)).alias("lapse_date"),
            min_by("load_counter_left", lapse_run).alias("loads_left"),
        )
    )
    return filter_to_roster(lapses.filter(qualifies(policy)), reps).select(
        "user_id", "load_counter", "lapse_date", "loads_left"
    )


@dataclass(frozen=True)
class PolicyGrid:
    """Parameter grid for a policy sweep; each combination of values defines one policy."""

    lookback_days: Sequence[int] = (7, 14, 28)
    grace_minutes: Sequence[int] = (0, 30, 60, 120)
    min_tracked_pct: Sequence[int] = (70, 80, 90)
    min_ontime_pct: Sequence[int] = (85, 90, 95)


def sweep_policies(
    reps: DataFrame,
    loads: DataFrame,
    callins: DataFrame,
    run_at: datetime,
    grid: PolicyGrid,
    baseline: Policy = STANDARD,
) -> DataFrame:
    """Count qualified reps under each policy in ``grid``, with gains and losses against ``baseline``.

    A shorter lookback window holds the most recent loads of a longer one, so loads are ranked only
    once. Counts are pre-aggregated to one row per rep before the policies are evaluated.
    """
    lookbacks = sorted({*grid.lookback_days, baseline.lookback_days})
    grace_periods = sorted({*grid.grace_minutes, baseline.grace_minutes})
    counted_loads = get_counted_loads(
        loads, callins, run_at, replace(baseline, lookback_days=lookbacks[-1])
    )

    def count_within_lookback(days: int) -> Column:
        in_window = col("arrival") > timestamp_literal(
            replace(baseline, lookback_days=days).cutoff(run_at)
        )
        on_time_counts = [
            count_if(in_window & (col("delay_seconds") <= grace * 60))
            for grace in grace_periods
        ]
        return struct(
            count_if(in_window).alias("loads"),
            count_if(in_window & col("tracked")).alias("tracked"),
            map_from_arrays(lit(grace_periods), array(*on_time_counts)).alias(
                "on_time"
            ),
        )

    def qualifies_under(
        days: Column, grace: Column, tracked_pct: Column, ontime_pct: Column
    ) -> Column:
        counts = col("counts")[days]
        return (
            (counts["loads"] > 0)
            & meets_threshold(counts["tracked"], counts["loads"], tracked_pct)
            & meets_threshold(counts["on_time"][grace], counts["loads"], ontime_pct)
        )

    counts_by_lookback = map_from_arrays(
        lit(lookbacks), array(*map(count_within_lookback, lookbacks))
    )
    rep_counts = filter_to_roster(
        counted_loads.groupBy("user_id").agg(counts_by_lookback.alias("counts")), reps
    )
    grid_params = vars(grid)
    # Add a placeholder row with null counts so every policy appears even when no rep has a load.
    scenarios = rep_counts.unionByName(
        reps.sparkSession.range(0, 1, 1, 1), allowMissingColumns=True
    )
    scenarios = scenarios.withColumn(
        "now",
        qualifies_under(*(lit(getattr(baseline, param)) for param in grid_params)),
    )
    for param, values in grid_params.items():
        scenarios = scenarios.withColumn(param, explode(lit(sorted(set(values)))))
    passes_candidate = col("then")
    passes_baseline = col("now")
    return (
        scenarios.withColumn("then", qualifies_under(*map(col, grid_params)))
        .groupBy(*grid_params)
        .agg(
            count_if(passes_candidate).alias("qualified_reps"),
            count_if(passes_candidate & ~passes_baseline).alias("gained"),
            count_if(passes_baseline & ~passes_candidate).alias("lost"),
        )
    )


def compute_central_cutoff_impact(
    reps: DataFrame,
    counted_loads: DataFrame,
    run_at: datetime,
    policy: Policy = STANDARD,
) -> DataFrame:
    """Compare each rep's load count and status with the cutoff interpreted as UTC and US Central.

    The Central cutoff is later, so its loads are the most recent subset of ``counted_loads``.
    """
    central_cutoff = replace(policy, cutoff_zone="America/Chicago").cutoff(run_at)
    zone_filters = {
        "utc": lit(True),
        "central": col("arrival") > timestamp_literal(central_cutoff),
    }
    flags = {"loads": lit(True), "tracked": col("tracked"), "on_time": col("on_time")}
    rep_counts = counted_loads.groupBy("user_id").agg(
        *(
            count_if(in_window & flag).alias(f"{name}_{zone}")
            for zone, in_window in zone_filters.items()
            for name, flag in flags.items()
        )
    )
    qualified_cols = (
        qualifies(policy, [f"{name}_{zone}" for name in flags]).alias(
            f"qualified_{zone}"
        )
        for zone in zone_filters
    )
    return (
        reps.select("user_id")
        .join(rep_counts, "user_id", "left")
        .fillna(0)
        .select("user_id", "loads_utc", "loads_central", *qualified_cols)
        .withColumn("flipped", col("qualified_utc") != col("qualified_central"))
    )


def compute_pass_probabilities(
    reps: DataFrame, counted_loads: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Compute the probability that each rep qualifies on a bootstrap resample of their counted loads.

    The result is exact rather than simulated. A resample is multinomial over the four load
    categories, so the probabilities of all passing outcomes are summed, once per distinct
    combination of category counts.
    """
    category_counts = (
        count_if(expr(predicate)).alias(category)
        for category, predicate in LOAD_CATEGORIES.items()
    )
    rep_counts = checkpoint_eagerly(
        filter_to_roster(
            counted_loads.groupBy("user_id").agg(*count_outcomes(), *category_counts),
            reps,
        )
    )
    count_cols = ["load_counter", *LOAD_CATEGORIES]
    # The distinct counts are small but CPU-heavy, so repartition to avoid coalescing into one task.
    num_partitions = reps.sparkSession.sparkContext.defaultParallelism
    probabilities = (
        _enumerate_passing_draws(
            rep_counts.select(*count_cols)
            .distinct()
            .repartition(num_partitions, *count_cols),
            policy,
        )
        .groupBy(*count_cols)
        .agg(
            F.round(zeroifnull(F.sum(_draw_probability(policy))), 9).alias(
                "pass_probability"
            )
        )
    )
    return rep_counts.join(
        prepare_lookup_table(sized(probabilities)), count_cols
    ).select(
        "user_id",
        "load_counter",
        qualifies(policy).alias("qualified"),
        "pass_probability",
    )


def _enumerate_passing_draws(category_counts: DataFrame, policy: Policy) -> DataFrame:
    """Return one row per passing resample outcome, with a ``drawn_*`` count for each category."""

    def explode_draw_counts(category: str, max_count: Column) -> Column:
        return explode(
            sequence(lit(0), when(col(category) > 0, max_count).otherwise(0))
        )

    load_count = col("load_counter")
    drawn_both = col("drawn_both")
    max_late = floor_div(load_count * (100 - policy.min_ontime_pct), 100)
    max_untracked = floor_div(load_count * (100 - policy.min_tracked_pct), 100)
    return (
        category_counts.withColumn(
            "drawn_both", explode_draw_counts("both", least(max_late, max_untracked))
        )
        .withColumn("drawn_late", explode_draw_counts("late", max_late - drawn_both))
        .withColumn(
            "drawn_untracked",
            explode_draw_counts("untracked", max_untracked - drawn_both),
        )
        .withColumn(
            "drawn_flawless",
            load_count - drawn_both - col("drawn_late") - col("drawn_untracked"),
        )
        .filter("drawn_flawless >= 0")
    )


def _draw_probability(policy: Policy) -> Column:
    """Return a draw's multinomial probability, or null if it includes a category the rep lacks."""
    log_factorial = array_literal(
        [lgamma(n + 1) for n in range(policy.max_loads + 1)], "double"
    )
    load_count = col("load_counter")
    log_prob = log_factorial[load_count]
    for category in LOAD_CATEGORIES:
        drawn_count = col(f"drawn_{category}")
        term = (
            drawn_count * log(col(category) / load_count) - log_factorial[drawn_count]
        )
        log_prob += when(drawn_count == 0, 0.0).otherwise(term)
    return exp(log_prob)


def sample_loads_for_audit(
    reps: DataFrame,
    loads: DataFrame,
    run_at: datetime,
    policy: Policy = STANDARD,
    *,
    draws: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``draws`` counted loads per rep, each with its sampling weight.

    Loads are selected in hash order, so the sample is deterministic for a given seed.
    """
    counted_loads = get_latest_per_rep(
        deliveries(loads, policy, after=policy.cutoff(run_at)), policy
    )
    population = counted_loads.withColumn(
        "pool", F.count("*").over(Window.partitionBy("user_id"))
    )
    sort_hash = xxhash64(lit(seed), "user_id", "movement_id")
    sampled_loads = top_n_per_key(
        population, ["user_id"], [sort_hash, "movement_id"], draws, "draw_no"
    )
    weight = col("pool") / least("pool", lit(draws))
    return filter_to_roster(sampled_loads, reps).select(
        "user_id", "draw_no", "movement_id", "on_time", weight.alias("weight")
    )
