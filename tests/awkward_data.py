"""Small input tables with many ties, boundary values, nulls and duplicates.

All data, including the corrupted timestamps and IDs, is synthetic.
"""

import csv
import io
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from seekerlens.functions.times import DAY, HOUR
from seekerlens.sources.schemas import EVENT_COLUMNS
from seekerlens.vocabulary import FUNNEL_STEPS, KNOWN_EVENT_TYPES

TEXT, NUMBER = pa.string(), pa.int64()
EVENT_FIELDS = dict.fromkeys(EVENT_COLUMNS, TEXT)
SCHEMAS = {
    "raw_events": pa.schema(EVENT_FIELDS),
    "event_deliveries": pa.schema(
        {
            "delivery_id": NUMBER,
            "received_at": pa.timestamp("us", "UTC"),
            **EVENT_FIELDS,
        }
    ),
    "export_lines": pa.schema(
        {"file_id": NUMBER, "line_no": NUMBER, "line_text": TEXT}
    ),
    "audience_members": pa.schema({"audience": TEXT, "user_id": TEXT}),
    "funnel_steps": pa.schema(
        {"funnel_name": TEXT, "step_num": pa.int32(), "event_type": TEXT}
    ),
    "event_jobs": pa.schema({"event_id": TEXT, "job_id": NUMBER}),
    "job_postings": pa.schema(
        {
            "job_id": NUMBER,
            "recruiter_id": NUMBER,
            "category": TEXT,
            "posted_at": pa.timestamp("us", "UTC"),
            "closes_at": pa.timestamp("us", "UTC"),
        }
    ),
    "run_log": pa.schema(
        {
            "run_id": NUMBER,
            "run_at": TEXT,
            "events_generated": NUMBER,
            "events_loaded": NUMBER,
            "duration_seconds": pa.float64(),
            "status": TEXT,
        }
    ),
}

START = datetime(2024, 10, 28)
END = datetime(2025, 4, 2, 12)
TYPES = (
    *KNOWN_EVENT_TYPES,
    "job_apply",
    "job_search",
    " Job_View ",
    "job_apply\t",
    "",
    "Été",
)
DEVICES = ("mobile", "mobile", "desktop", " MOBILE ", "", None, "ÉCRAN")
SOURCES = ("paid_ad", "paid_ad", "referral", "email", "Organic", "", None, "All")
CITIES = ("Oslo", " Oslo", "", None, 'A "B", C', "back\\", "東京")
INVALID_TIMESTAMPS = (
    "",
    "junk",
    "2025-02-30 10:00:00",
    "2025-1-1",
    "01/02/2025 10:00",
    "2025-01-01 24:00",
)

# Gaps between a user's events, covering ties, rounding midpoints and both sides of each threshold.
EVENT_GAP_SECONDS = (
    0,
    0,
    1,
    3,
    9,
    60,
    600,
    1800,
    1801,
    5 * HOUR,
    DAY,
    72 * HOUR,
    7 * DAY,
    14 * DAY,
    31 * DAY,
)


def write_tables(output_dir, users, seed):
    rng = random.Random(seed)
    event_log = _generate_event_log(rng, users)
    return _write(
        output_dir,
        raw_events=event_log,
        event_deliveries=_generate_deliveries(
            rng, event_log, _generate_event_log(rng, users // 3, first_user=users - 20)
        ),
        export_lines=_generate_export_lines(rng, event_log),
        audience_members=_generate_audiences(rng, event_log),
        funnel_steps=_generate_funnels(rng),
        run_log=[{"run_id": run_id, "run_at": str(END)} for run_id in (3, 4, 9)],
        event_jobs=_generate_job_links(rng, event_log),
        job_postings=_generate_postings(rng),
    )


def write_empty_tables(output_dir):
    return _write(output_dir)


def _write(output_dir, **tables):
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _generate_event_log(rng, users, first_user=0):
    journeys = {
        f"U{first_user + n}": _generate_journey(rng, rng.randrange(25))
        for n in range(users)
    }
    journeys["busy"] = _generate_journey(rng, 4 * users, EVENT_GAP_SECONDS[:11])
    journeys[""] = _generate_journey(rng, 5)
    journeys["timeless"] = [(None, event_type) for event_type in FUNNEL_STEPS]
    journeys["early"] = [(START - timedelta(weeks=4), "job_view")]
    journeys.update(
        (f"edge{n}", journey) for n, journey in enumerate(_generate_boundary_journeys())
    )
    journeys["last"] = [(END - timedelta(hours=72), "job_apply"), (END, "job_view")]

    event_log = []
    for user_id, journey in journeys.items():
        device = rng.choice(DEVICES)
        source = rng.choice(SOURCES)
        for event_time, event_type in journey:
            record = {
                "event_id": f"e{rng.randrange(40 * users)}",
                "user_id": user_id,
                "event_type": event_type,
                "created_at": _format_timestamp_randomly(rng, event_time),
                "device": rng.choice((device,) * 60 + DEVICES),
                "city": rng.choice(CITIES),
                "source": rng.choice((source,) * 60 + SOURCES),
            }
            event_log += [record, *_generate_corrupted_copies(rng, record)]
    rng.shuffle(event_log)
    return event_log


def _generate_journey(rng, length, gap_seconds=EVENT_GAP_SECONDS):
    event_time = START + timedelta(
        days=rng.randrange(156), minutes=rng.choice((0, 600, 1439))
    )
    event_types = [*FUNNEL_STEPS[: rng.randrange(9)], *rng.choices(TYPES, k=length)]
    journey = []
    for event_type in event_types:
        if event_time <= END:
            journey.append((event_time, event_type))
        event_time += timedelta(seconds=rng.choice(gap_seconds))
    return journey


def _generate_boundary_journeys():
    """Yield journeys exactly at each day threshold and one second on either side of it."""
    for offset in (timedelta(seconds=seconds) for seconds in (-1, 0, 1)):
        now = END + offset
        yield [
            (now - timedelta(89.95), "job_apply"),
            (now - timedelta(30.05), "job_view"),
        ]
        for days_ago in (6.95, 28, 30, 60, 84):
            yield [(now - timedelta(days_ago), "job_view")]
        for days_later in (1, 7, 28, 84):
            applied_at = START + timedelta(days_later) + offset
            yield [(START, "profile_complete"), (applied_at, "job_apply")]


def _format_timestamp_randomly(rng, timestamp):
    if timestamp is None:
        return rng.choice(INVALID_TIMESTAMPS)
    return rng.choice(
        (
            str(timestamp),
            f"{timestamp.isoformat()}.999Z",
            f"{timestamp + timedelta(hours=14, minutes=59)}+14:59",
            f"{timestamp - timedelta(hours=3, minutes=30)}-03:30",
        )
    )


def _generate_corrupted_copies(rng, record):
    overrides = (
        {},
        {rng.choice(EVENT_COLUMNS): None},
        {"created_at": _format_timestamp_randomly(rng, None)},
    )
    return [{**record, **override} for override in overrides if rng.random() < 0.06]


def _generate_deliveries(rng, event_log, new_events):
    redelivered_events = [
        {**record, "city": rng.choice(CITIES)}
        for record in rng.choices(event_log[:60], k=120)
    ]
    later_events = [
        {
            **record,
            "created_at": str(
                END + timedelta(seconds=rng.choice(EVENT_GAP_SECONDS[:13]))
            ),
        }
        for record in rng.choices(new_events, k=300)
    ]
    events = [*new_events, *redelivered_events, *later_events]
    delays = (*EVENT_GAP_SECONDS[:14], 0.5, HOUR, HOUR + 0.5, 7 * DAY + 0.5)
    arrival_times = [END + timedelta(seconds=delay) for delay in delays]
    return [
        {"delivery_id": delivery_id, "received_at": rng.choice(arrival_times), **record}
        for delivery_id, record in zip(rng.sample(range(10**6), len(events)), events)
    ]


def _generate_export_lines(rng, event_log):
    headers = (
        EVENT_COLUMNS,
        sorted(EVENT_COLUMNS),
        ("city", "version", *EVENT_COLUMNS),
        ("event_id", "uid", *EVENT_COLUMNS[2:]),
    )
    lines = [{"file_id": 99, "line_no": 2, "line_text": ",".join(EVENT_COLUMNS)}]
    for file_id, header in enumerate(headers):
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, quoting=csv.QUOTE_ALL if file_id == 1 else csv.QUOTE_MINIMAL
        )
        writer.writerow(header)
        for record in event_log[file_id :: len(headers)]:
            fields = [*(record.get(name) for name in header), "surplus"]
            writer.writerow(fields[: rng.choice((0, 2, 5, *[len(header)] * 12, None))])
        lines += [
            {"file_id": file_id, "line_no": line_no, "line_text": line}
            for line_no, line in enumerate(buffer.getvalue().splitlines(), start=1)
        ]
    return lines


def _generate_audiences(rng, event_log):
    members = [
        {"audience": rng.choice(("a", "A", "")), "user_id": record["user_id"]}
        for record in rng.choices(event_log, k=150)
    ]
    return [*members, {"audience": "nulls"}, {"audience": "strangers", "user_id": "u1"}]


def _generate_job_links(rng, event_log):
    """Link each user's events to only a few jobs, so that invites often match an application."""
    job_id_by_user = {record["user_id"]: rng.randrange(30) for record in event_log}
    return [
        {
            "event_id": record["event_id"],
            "job_id": rng.choice((job_id, job_id, job_id, job_id + 1, None)),
        }
        for record in event_log
        for job_id in [job_id_by_user[record["user_id"]]] * rng.choice((0, 1, 1, 1, 2))
        if record["event_id"] is not None
    ]


def _generate_postings(rng):
    cutoff = END - timedelta(weeks=4)
    return [
        {
            "job_id": job_id,
            "recruiter_id": rng.choice((1, 1, 2, 3, None, job_id)),
            "category": rng.choice(("retail", "Retail", "care", "All", None)),
            "posted_at": rng.choice((START, START, START, cutoff, END, None)),
            "closes_at": rng.choice((END, END, None, cutoff)),
        }
        for job_id in range(3, 40)
    ]


def _generate_funnels(rng):
    funnels = {
        "standard": FUNNEL_STEPS,
        "single": ["job_view"],
        "again and again": ["job_apply"] * 3,
        "it's `odd`": ["", "job_apply\t", "never logged", "job_view"],
        "random": rng.choices(KNOWN_EVENT_TYPES, k=5),
    }
    return [
        {"funnel_name": name, "step_num": 10 * index - 10, "event_type": event_type}
        for name, event_types in funnels.items()
        for index, event_type in enumerate(event_types)
    ]
