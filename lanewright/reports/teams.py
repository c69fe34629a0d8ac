"""Rep reports by team, reporting hierarchy, week and handover group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    grouping,
    lag,
    struct,
    when,
    zeroifnull,
)

from lanewright.functions.numbers import truncated_percent
from lanewright.functions.times import week_start
from lanewright.operators.graphs import find_component_roots
from lanewright.operators.hierarchy import roll_up_totals
from lanewright.operators.quantiles import compute_cumulative_counts
from lanewright.operators.rejects import is_accepted
from lanewright.operators.reuse import checkpoint_eagerly, written_out
from lanewright.operators.roster import is_present
from lanewright.operators.scoring import count_outcomes, filter_to_roster
from lanewright.policy import STANDARD, Policy


def compute_team_totals(scores: DataFrame) -> DataFrame:
    """Aggregate a scorecard by manager, with an additional grand total row."""
    metrics = {
        "rep_count": col("user_id").isNotNull(),
        "qualified_reps": col("qualified"),
        "available_reps": col("qualified") & is_present(),
        "loads": col("load_counter"),
        "tracked_loads": col("track_counter"),
        "ontime_loads": col("ontime_counter"),
    }
    # A rollup of empty input has no grand total, so add an all-null row in case the roster is empty.
    padded = scores.unionByName(scores.sparkSession.range(0, 1, 1, 1).drop("id"), True)
    totals = padded.rollup("manager_email").agg(
        when(grouping("manager_email") == 1, "all").otherwise("team").alias("grain"),
        *(
            zeroifnull(F.sum(value.cast("bigint"))).alias(name)
            for name, value in metrics.items()
        ),
    )
    return totals.filter("grain = 'all' OR rep_count > 0").select(
        "grain",
        "manager_email",
        *metrics,
        truncated_percent("tracked_loads", "loads").alias("tracking"),
        truncated_percent("ontime_loads", "loads").alias("ontime"),
    )


def compute_hierarchy_totals(reps: DataFrame, scores: DataFrame) -> DataFrame:
    """Aggregate a scorecard over the direct and indirect reports of each manager email.

    Each rep is counted once per manager, at the shortest distance, even with cycles or shared
    emails. The traversal runs on team-level aggregates, so leaf reps never cause join fan-out.
    """
    managed_reps = reps.filter("manager_email IS NOT NULL")
    team_scores = scores.withColumnRenamed("manager_email", "node").filter(
        "node IS NOT NULL"
    )
    teams = written_out(
        team_scores.groupBy("node").agg(
            count("*").alias("all_reps"),
            count_if("qualified").alias("qualified_reps"),
            F.sum("load_counter").alias("loads"),
        )
    )
    edges = managed_reps.selectExpr("email AS node", "manager_email AS parent")
    return (
        roll_up_totals(teams, edges.join(teams, "node", "left_semi"))
        .join(teams.selectExpr("node", "all_reps AS direct_reps"), "node")
        .selectExpr(
            "node AS manager_email",
            "direct_reps",
            "all_reps",
            "height + 1 AS max_distance",
            "qualified_reps",
            "loads",
        )
    )


def compute_weekly_ranks(reps: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute each rep's percentages, rank and week-over-week on-time change per arrival week.

    Ranks come from cumulative counts of distinct scores, to avoid sorting a week in a single task.
    """
    counts = outcomes.groupBy("user_id", week_start("arrival").alias("week_start")).agg(
        *count_outcomes(("loads", "tracked_loads", "ontime_loads"))
    )
    rep_window = Window.partitionBy("user_id").orderBy("week_start")
    is_consecutive = lag("week_start").over(rep_window) == date_sub("week_start", 7)
    weekly_scores = checkpoint_eagerly(
        filter_to_roster(counts, reps)
        .withColumn("tracking", truncated_percent("tracked_loads", "loads"))
        .withColumn("ontime", truncated_percent("ontime_loads", "loads"))
        .select(
            "user_id",
            "week_start",
            struct("ontime", "tracking", "loads").alias("score"),
            when(is_consecutive, col("ontime") - lag("ontime").over(rep_window)).alias(
                "change"
            ),
        )
    )
    cumulative_counts = compute_cumulative_counts(
        weekly_scores, ["week_start"], "score"
    )
    return weekly_scores.join(cumulative_counts, ["week_start", "score"]).select(
        "user_id",
        "week_start",
        "score.loads",
        "score.tracking",
        "score.ontime",
        (col("total") - col("up_to") + 1).alias("week_rank"),
        col("change").alias("ontime_change"),
    )


def find_handover_components(
    reps: DataFrame, reassignments: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Assign each rep to a connected component of the graph of accepted handovers."""
    rep_ids = reps.select("user_id")
    non_queue_ids = rep_ids.filter(col("user_id") != policy.queue_user)
    edges = written_out(
        reassignments.filter(is_accepted() & (col("from_user_id") != col("to_user_id")))
        .groupBy(col("from_user_id").alias("source"), col("to_user_id").alias("target"))
        .agg(count_distinct("change_id").alias("handovers"))
        .join(non_queue_ids.toDF("source"), "source")
        .join(non_queue_ids.toDF("target"), "target")
    )
    roots = find_component_roots(edges).withColumnRenamed("node", "user_id")
    outgoing = edges.groupBy(col("source").alias("user_id")).agg(
        F.sum("handovers").alias("given")
    )
    members = written_out(
        rep_ids.join(roots, "user_id", "left")
        .join(outgoing, "user_id", "left")
        .select("user_id", coalesce("root", "user_id").alias("group_id"), "given")
    )
    group_totals = members.groupBy("group_id").agg(
        count("*").alias("group_size"),
        zeroifnull(F.sum("given")).alias("group_handovers"),
    )
    return members.join(written_out(group_totals), "group_id").select(
        "user_id", "group_id", "group_size", "group_handovers"
    )
