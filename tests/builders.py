"""Builders for test input rows. All names, addresses and texts are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanewright.sources.schemas import TABLE_SCHEMAS

# Naive datetimes are UTC. The run date is a Wednesday.
NOON = datetime(2024, 1, 31, 12)
CUTOFF = datetime(2024, 1, 17, 12)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

TEMPLATES = [
    {
        "kind": "digest",
        "subject": "Cleared reps",
        "body": "<p>{{user-list}}</p>{{ other }}",
        "to_addresses": ["desk@example.com", None, "floor@example.com"],
    },
    {
        "kind": "notice",
        "subject": "New load {{ order_id }}",
        "body": "{{ order_id }} for $1 {{order_id}} {{ order_id }}",
    },
]


def compact(timestamp: datetime) -> str:
    return f"{timestamp:%Y%m%d%H%M%S}-0000"


def rep(user_id: str, **fields) -> dict:
    """Build a row for an eligible rep with no previous assignments."""
    return {
        "user_id": user_id,
        "email": f"{user_id}@example.com",
        "manager_email": "lead@example.com",
        "work_days": ["Wednesday"],
        "in_office": "yes",
        "qualified": "true",
        **fields,
    }


def stop(sequence, early=None, late=None, arrival=None, location=None) -> dict:
    return {
        "movement_sequence": sequence,
        "sched_arrive_early": early,
        "sched_arrive_late": late,
        "actual_arrival": arrival,
        "location_id": location,
    }


def make_delivery(
    load_id, user_id, arrival=NOON - DAY, delay=0 * SECOND, **fields
) -> dict:
    stops = [stop(1, late=compact(arrival - delay), arrival=compact(arrival))]
    return {
        "id": load_id,
        "dispatcher_user_id": user_id,
        "status": "D",
        "stops": stops,
        **fields,
    }


def waiting(load_id: str, **fields) -> dict:
    return {"id": load_id, "dispatcher_user_id": "unassigned", "status": "A", **fields}


def update(update_id: int, at: datetime, load: dict, status_code=200) -> dict:
    return {
        "update_id": update_id,
        "updated_at": at,
        "status_code": status_code,
        **load,
    }


def callin(
    load_id, sequence=1, latitude=32.0, longitude=-96.0, at=NOON - 2 * DAY, **fields
):
    return {
        "movement_id": load_id,
        "callin_seq": sequence,
        "latitude": latitude,
        "longitude": longitude,
        "called_at": at,
        "received_at": at,
        **fields,
    }


def toggle(event_id: int, at: datetime, user_id, value) -> dict:
    return {"event_id": event_id, "ts": at, "user_id": user_id, "toggle": value}


def make_reassignment(
    change_id, at, load_id, from_user="unassigned", taker="ann", status_code=200
) -> dict:
    return {
        "change_id": change_id,
        "changed_at": at,
        "movement_id": load_id,
        "from_user_id": from_user,
        "to_user_id": taker,
        "status_code": status_code,
    }


def notice(mail_id: int, at: datetime, load_id: str) -> dict:
    return {"mail_id": mail_id, "sent_at": at, "subject": f"New load {load_id}"}


def response(
    response_id, endpoint, request_key, body, status_code=200, at=NOON
) -> dict:
    """Build a raw response row. A list or dict ``body`` is serialized to JSON; text is unchanged."""
    return {
        "response_id": response_id,
        "fetched_at": at,
        "endpoint": endpoint,
        "request_key": request_key,
        "status_code": status_code,
        "body": json.dumps(body) if isinstance(body, list | dict) else body,
    }


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write all input tables. Omitted tables are empty, except for the default mail templates."""
    rows_by_table.setdefault("mail_templates", TEMPLATES)
    for table in TABLE_SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(folder)
