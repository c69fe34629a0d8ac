"""Keep each rep's availability up to date."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lanewright.plans.roster import merge_toggles
from lanewright.sources.store import Store
from lanewright.streaming.feeds import MicroBatch, start_job


def start_toggles(
    store: Store, toggles: DataFrame, interval: timedelta | None = None
) -> StreamingQuery:
    """Merge each batch of toggles into the roster. Older toggles never overwrite newer ones."""

    def process_batch(batch: MicroBatch) -> None:
        merge_toggles(store, batch.rows, batch.label)

    return start_job(store, "toggles", toggles, process_batch, interval)
