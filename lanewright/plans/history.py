"""Change history: the versions of every roster row and a change feed for loads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from lanewright.functions.documents import LOSSLESS_JSON_OPTIONS
from lanewright.functions.times import seconds_between
from lanewright.operators.loads import UPDATE_ORDER, is_delivered, with_final_stop
from lanewright.operators.rejects import is_accepted, get_valid_records
from lanewright.operators.roster import (
    validate_toggles,
    parse_puts,
    is_qualified,
    get_rejected_puts,
    get_rejected_toggles,
)
from lanewright.operators.running import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from lanewright.policy import STANDARD, Policy
from lanewright.session import concurrently
from lanewright.sources.schemas import LOAD_SCHEMA
from lanewright.sources.store import Store

# Large load fields that are compared by hash to avoid shuffling their values.
LONG_FIELDS = ("stops", "remarks")


def build_roster_versions(
    reps: DataFrame, puts: DataFrame, toggles: DataFrame
) -> DataFrame:
    """Return each rep's stored row as version 0, plus one version per valid put or toggle.

    On equal timestamps, puts sort before toggles. A put that follows a toggle and changes the
    office status records that toggle in ``undone_event_id``.
    """
    fields = struct("email", "manager_email", is_qualified().alias("qualified")).alias(
        "fields"
    )

    def select_writes(df: DataFrame, write_kind: str, *columns: Column) -> DataFrame:
        return df.select(
            "user_id", lit(write_kind).alias("write_kind"), "in_office", *columns
        )

    def version_columns(time_col: str, id_col: str) -> tuple[Column, Column]:
        return col(time_col).alias("valid_from"), col(id_col).alias("write_id")

    valid_toggles = get_valid_records(validate_toggles(toggles)).withColumnRenamed(
        "toggle", "in_office"
    )
    timeline = (
        select_writes(
            parse_puts(puts), "put", fields, *version_columns("put_at", "put_id")
        )
        .unionByName(
            select_writes(valid_toggles, "toggle", *version_columns("ts", "event_id")),
            True,
        )
        .unionByName(select_writes(reps, "stored", fields), True)
        .distinct()
    )
    order = ["valid_from", "write_kind", "write_id"]
    write_kind = col("write_kind")
    is_write = (write_kind != "stored").cast("bigint")
    versions = with_running_aggregates(
        timeline,
        "user_id",
        order,
        earlier=sum_before(is_write),
        previous=max_before(struct(*order, "in_office")),
        whole=max_before(when(write_kind != "toggle", struct(*order, "fields"))),
        valid_to=min_after(col("valid_from")),
    )
    filled_fields = coalesce("fields", "whole.fields")
    is_put_after_toggle = (write_kind == "put") & (
        col("previous.write_kind") == "toggle"
    )
    status_changed = ~col("in_office").eqNullSafe(col("previous.in_office"))
    return versions.select(
        "user_id",
        (col("earlier") + is_write).alias("version_no"),
        "write_kind",
        "write_id",
        "valid_from",
        "valid_to",
        filled_fields["email"].alias("email"),
        filled_fields["manager_email"].alias("manager_email"),
        "in_office",
        coalesce(filled_fields["qualified"], lit(False)).alias("qualified"),
        when(is_put_after_toggle & status_changed, col("previous.write_id")).alias(
            "undone_event_id"
        ),
    )


def write_roster_history(store: Store, label: str) -> DataFrame:
    """Write and return the roster version history, quarantining invalid puts and toggles."""
    inputs = store.inputs
    table = store.keyed("roster_history", ["user_id"])
    puts, toggles = inputs.roster_puts, inputs.toggles
    concurrently(
        store.spark,
        lambda: table.replace(build_roster_versions(inputs.reps, puts, toggles), label),
        lambda: store.rejects.upsert(
            get_rejected_puts(puts).union(get_rejected_toggles(toggles)), label
        ),
    )
    return table.read()


def load_changes(
    loads: DataFrame, updates: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Diff each accepted update against the prior version: an earlier update or the stored load."""
    field_names = StructType.fromDDL(LOAD_SCHEMA).names
    hashed_columns = (
        sha2(to_json(struct(name), LOSSLESS_JSON_OPTIONS), 256).alias(name)
        for name in LONG_FIELDS
    )
    compared_columns = [
        *hashed_columns,
        *(name for name in field_names if name not in LONG_FIELDS),
    ]
    delay = when(is_delivered(policy), seconds_between("appointment", "arrival"))
    outcome = (
        when(delay <= policy.grace_seconds, "on_time")
        .when(delay > policy.grace_seconds, "late")
        .otherwise("not_delivered")
    )
    version = struct(*compared_columns, "arrival", outcome.alias("outcome")).alias(
        "new"
    )
    accepted_updates = updates.filter(is_accepted())
    stored_loads = loads.join(accepted_updates.select("id"), "id", "left_semi")
    timeline = (
        with_final_stop(accepted_updates)
        .select("id", *UPDATE_ORDER, version)
        .unionByName(
            with_final_stop(stored_loads).select("id", version),
            allowMissingColumns=True,
        )
        .distinct()
    )
    previous = max_before(struct(*UPDATE_ORDER, "new"))
    old, new = col("previous.new"), col("new")
    changed_fields = (
        when(~old[name].eqNullSafe(new[name]), name) for name in field_names
    )
    return (
        with_running_aggregates(timeline, "id", UPDATE_ORDER, previous=previous)
        .filter("update_id IS NOT NULL")
        .select(
            "update_id",
            col("id").alias("movement_id"),
            when(old.isNotNull(), concat_ws(",", *changed_fields)).alias(
                "changed_fields"
            ),
            old["dispatcher_user_id"].alias("old_user_id"),
            new["dispatcher_user_id"].alias("new_user_id"),
            old["outcome"].alias("old_outcome"),
            new["outcome"].alias("new_outcome"),
            seconds_between(old["arrival"], new["arrival"]).alias(
                "arrival_shift_seconds"
            ),
        )
    )


def write_load_changes(
    store: Store, label: str, policy: Policy = STANDARD
) -> DataFrame:
    """Write the ``load_changes`` computed from the inputs and return the table."""
    inputs = store.inputs
    table = store.keyed("load_changes", ["update_id"])
    table.replace(
        load_changes(inputs.movements, inputs.movement_updates, policy), label
    )
    return table.read()
