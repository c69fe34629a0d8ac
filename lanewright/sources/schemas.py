"""DDL schemas for the input tables, shared outputs and raw response items."""

STOP_SCHEMA = (
    "movement_sequence int, sched_arrive_early string, sched_arrive_late string, "
    "actual_arrival string, location_id string"
)

LOAD_SCHEMA = (
    f"id string, dispatcher_user_id string, status string, stops array<struct<{STOP_SCHEMA}>>, "
    "booked_at timestamp, carrier_id string, distance_miles double, remarks string"
)

TABLE_SCHEMAS = {
    "reps": (
        "user_id string, email string, manager_email string, work_days array<string>, "
        "in_office string, qualified string, load_counter bigint, track_counter bigint, "
        "ontime_counter bigint, movements array<string>, last_used string"
    ),
    "roster_puts": "put_id bigint, put_at timestamp, item string",
    "toggles": "event_id bigint, ts timestamp, user_id string, toggle string",
    "movements": LOAD_SCHEMA,
    "movement_updates": f"update_id bigint, updated_at timestamp, status_code int, {LOAD_SCHEMA}",
    "callins": (
        "movement_id string, callin_seq bigint, latitude double, longitude double, "
        "called_at timestamp, received_at timestamp, channel string, remark string"
    ),
    "payloads": (
        "response_id bigint, fetched_at timestamp, endpoint string, request_key string, "
        "status_code int, body string"
    ),
    "reassignments": (
        "change_id bigint, changed_at timestamp, movement_id string, from_user_id string, "
        "to_user_id string, status_code int"
    ),
    "mail_log": (
        "mail_id bigint, sent_at timestamp, to_addresses array<string>, "
        "cc_addresses array<string>, subject string"
    ),
    "mail_templates": "kind string, subject string, body string, to_addresses array<string>",
}

REJECT_SCHEMA = "source_table string, record_key string, reason string, record string"

# Notices populate movement_id and user_id; digests populate rep_count.
MESSAGE_SCHEMA = (
    "message_id string, kind string, to_addresses array<string>, cc_addresses array<string>, "
    "subject string, body string, created_at timestamp, movement_id string, user_id string, "
    "rep_count bigint"
)

# Coordinates may arrive as numbers, numeric strings or malformed text.
CALLIN_ITEM_SCHEMA = (
    "latitude variant, longitude variant, called_at string, channel string"
)

# A roster put. Days may be an array or a single string, and other types are not coerced to strings.
ROSTER_ITEM_SCHEMA = (
    "user_id variant, email variant, manager_email variant, days variant, inOffice variant, "
    "qualified variant, load_counter variant, track_counter variant, ontime_counter variant, "
    "movements variant, last_used variant"
)
