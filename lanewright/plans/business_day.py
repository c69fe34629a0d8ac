"""End-to-end job for one business day: scoring, toggles, dispatch and reporting."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lanewright.functions.times import timestamp_literal
from lanewright.plans.dispatch import run_dispatch_cycle
from lanewright.plans.roster import merge_toggles, write_report
from lanewright.plans.scorecard import run_daily_scorecard
from lanewright.policy import STANDARD, Policy
from lanewright.sources.commits import run_label
from lanewright.sources.store import Store


def run_business_day(
    store: Store, score_at: datetime, dispatch_at: datetime, policy: Policy = STANDARD
) -> DataFrame:
    """Score reps, merge the toggles sent since scoring, dispatch loads and return the report.

    Each stage reads the roster written by the previous stage. A rerun with the same timestamps
    skips committed writes and resumes from the first incomplete one.
    """
    run_daily_scorecard(store, score_at, policy)
    in_toggle_window = (col("ts") > timestamp_literal(score_at)) & (
        col("ts") <= timestamp_literal(dispatch_at)
    )
    merge_toggles(
        store,
        store.inputs.toggles.filter(in_toggle_window),
        run_label("toggles", dispatch_at),
    )
    run_dispatch_cycle(store, dispatch_at, policy)
    return write_report(store, run_label("report", dispatch_at), policy)
