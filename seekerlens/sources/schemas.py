"""Schemas for the input tables and staged events."""

# Columns of a raw event.
EVENT_COLUMNS = (
    "event_id",
    "user_id",
    "event_type",
    "created_at",
    "device",
    "city",
    "source",
)

RAW_EVENTS_SCHEMA = ", ".join(f"{name} string" for name in EVENT_COLUMNS)
STAGED_EVENTS_SCHEMA = (
    "event_id string, user_id string, event_type string, created_at timestamp, device string, "
    "city string, source string, event_date date, event_week string, event_month string"
)

_ENVELOPE_SCHEMA = "delivery_id bigint, received_at timestamp"
DELIVERIES_SCHEMA = f"{_ENVELOPE_SCHEMA}, {RAW_EVENTS_SCHEMA}"
STAGED_DELIVERIES_SCHEMA = f"{_ENVELOPE_SCHEMA}, {STAGED_EVENTS_SCHEMA}"

RUN_LOG_SCHEMA = (
    "run_id bigint, run_at string, events_generated bigint, events_loaded bigint, "
    "duration_seconds double, status string"
)
