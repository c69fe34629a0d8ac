"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from lanewright.models.queries import late_delivery_model
from lanewright.operators import queries as steps
from lanewright.operators import reuse, skew
from lanewright.plans.queries import rep_report
from lanewright.reports import queries as reports
from lanewright.sources.queries import read_movements
from tests.builders import (
    CUTOFF,
    DAY,
    HOUR,
    NOON,
    compact,
    make_delivery,
    make_reassignment,
    rep,
    stop,
)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plan_for(spark, awkward_dir, plan_of, many_tasks, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda query: plan_of(query(spark, awkward_dir))


def test_scorecard_prunes_columns_and_pushes_down_filter_and_group_limit(plan_for):
    plan = plan_for(steps.rep_scorecard)
    assert "EqualTo(status,D)" in plan
    assert not re.search("remark|carrier_id|called_at|email", plan)
    assert re.search(
        r"Exchange hashpartitioning\(user_id.*\n.*WindowGroupLimit.*300, Partial", plan
    )
    assert plan.count("Exchange") == 4


def test_each_timestamp_is_parsed_once(plan_for):
    assert plan_for(steps.rep_scorecard).count("gettimestamp") == 2


def test_each_body_is_validated_once_and_parsed_once(plan_for):
    assert plan_for(read_movements).count("from_json") == 2


def test_restatements_scan_callins_once_and_aggregate_before_shuffle(plan_for):
    plan = plan_for(reports.late_callin_restatements)
    plan_above_scan, _ = plan.split("callins.parquet")
    assert "partial_bit_or" in plan_above_scan.rpartition("Exchange")[2]


def test_rep_report_has_no_shuffle(plan_for):
    assert "Exchange" not in plan_for(rep_report)


@pytest.mark.parametrize(
    "query",
    [
        steps.assignment_outbox,
        reports.assignment_fairness,
        reports.carrier_scorecard,
        reports.lane_punctuality,
        reports.office_sessions,
        reports.policy_sweep,
        reports.position_jumps,
        reports.qualification_streaks,
        reports.rep_peak_workload,
        reports.team_rollup,
        reports.tracking_gaps,
        reports.weekly_rep_ranking,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(plan_for, query):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|Pandas", plan_for(query)
    )


def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, plan_of, many_tasks, configure, monkeypatch
):
    monkeypatch.setattr(reuse, "BROADCAST_ROWS", 10)
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).withColumn(
        "key", expr("if(id % 3 = 0, 0, id)")
    )
    joined_df = skewed_df.join(
        reuse.prepare_lookup_table(reuse.sized(skewed_df.groupBy("key").count())),
        "key",
        "left",
    )
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(
    "query",
    [late_delivery_model, reports.overdue_loads, reports.assignment_eligibility_audit],
)
def test_skewed_rep_is_spread_across_partitions(
    tables_of, many_tasks, monkeypatch, query
):
    monkeypatch.setattr(reuse, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "SMALLEST_PART", 10)
    user_by_load = {str(i): "hot" if i % 2 else f"r{i % 200}" for i in range(2000)}
    stops = [stop(1, late=compact(NOON - DAY))]
    tables = tables_of(
        reps=[rep(user_id) for user_id in set(user_by_load.values())],
        movements=[
            *(
                make_delivery(f"d{load_id}", user_id, carrier_id=user_id)
                for load_id, user_id in user_by_load.items()
            ),
            *(
                make_delivery(load_id, user_id, status="P", stops=stops)
                for load_id, user_id in user_by_load.items()
            ),
            *(
                make_delivery(f"old{hours}", "hot", CUTOFF, hours * HOUR)
                for hours in range(4)
            ),
        ],
        reassignments=[
            make_reassignment(int(load_id), NOON, load_id, taker=user_id)
            for load_id, user_id in user_by_load.items()
        ],
    )
    rows = (
        query(tables.spark, tables.folder)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert len(rows) == 2000
    assert max(Counter(row.task for row in rows).values()) < 600
