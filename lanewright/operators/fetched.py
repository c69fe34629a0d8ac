"""Score loads from load service responses instead of the load table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws

from lanewright.operators.loads import (
    SCORED_FIELDS,
    drop_derived_columns,
    evaluate_punctuality,
    filter_recent_or_invalid,
)
from lanewright.operators.rejects import build_rejects
from lanewright.operators.scoring import get_latest_per_rep
from lanewright.policy import STANDARD, Policy
from lanewright.sources.responses import get_latest_valid_responses, searched_loads


def searches(validated_responses: DataFrame) -> DataFrame:
    """Return the latest valid search response for each ``user_id``."""
    return get_latest_valid_responses(validated_responses, "search").withColumnRenamed(
        "request_key", "user_id"
    )


def validate_searched_loads(
    search_responses: DataFrame, run_at: datetime, policy: Policy = STANDARD
) -> DataFrame:
    """Extract the loads from the output of ``searches`` and apply ``filter_recent_or_invalid``.

    Each load is attributed to the rep who was searched for, regardless of the item's dispatcher.
    """
    loads = searched_loads(search_responses).withColumn(
        "dispatcher_user_id", col("user_id")
    )
    projected_loads = loads.select("response_id", "item_no", *SCORED_FIELDS)
    return filter_recent_or_invalid(projected_loads, policy.cutoff(run_at), policy)


def get_counted_search_loads(
    validated_loads: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Return the deliveries from ``validate_searched_loads`` that count toward a rep's score."""
    return get_latest_per_rep(evaluate_punctuality(validated_loads, policy), policy)


def get_search_rejects(validated_loads: DataFrame) -> DataFrame:
    """Return reject records for the invalid loads from ``validate_searched_loads``."""
    return build_rejects(
        drop_derived_columns(validated_loads),
        "payloads",
        concat_ws(":", "response_id", "item_no"),
    )
