"""Test the shared column expressions against Python's standard library."""

import csv
import io
import random
import re
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
from pyspark.sql import functions as F
from seekerlens.functions.labels import bucketize, clean_label
from seekerlens.functions.rounding import difference, mean_of_rounded, pct, ratio
from seekerlens.functions.times import (
    week_start_date,
    month_label,
    parse_timestamp,
    utc_date,
    week_label,
)
from tests.support import collect_single_record, records, rows

VALID_TIMESTAMPS = {
    "2024-01-01": "2024-01-01 00:00:00",
    "2024-02-29 23:59": "2024-02-29 23:59:00",
    "2024-01-01T10:00Z": "2024-01-01 10:00:00",
    "2024-01-01T10:00:00.9": "2024-01-01 10:00:00",
    "2024-01-01 10:00:59.99999999999Z": "2024-01-01 10:00:59",
    "2024-01-01 10:00:00+02:00": "2024-01-01 08:00:00",
    "2024-01-01 10:00+14:59": "2023-12-31 19:01:00",
    "2024-12-31 23:00:00.5-03:30": "2025-01-01 02:30:00",
    "2024-03-10 02:30:00": "2024-03-10 02:30:00",
    "1969-12-31 23:59:59.5": "1969-12-31 23:59:59",
}

# Synthetic malformed timestamps.
INVALID_TIMESTAMPS = (
    "",
    "now",
    "2024",
    "2024-1-1",
    "2023-02-29",
    "0000-01-01",
    "2024-13-01 10:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01 10:60",
    "2024-01-01 10:00:60",
    "2024-01-01 10",
    "2024-01-01Z",
    "2024-01-01T",
    "2024-01-01t10:00",
    "2024-01-01 10:00.5",
    "2024-01-01 10:00:00.",
    "2024-01-01 10:00:00+15:00",
    "2024-01-01 10:00:00+0200",
    " 2024-01-01 10:00:00",
    "2024-01-01 10:00:00\n",
    "２０２４-01-01",
)


def evaluate_expression(spark, values, expression):
    df = spark.createDataFrame(pa.table({"x": list(values)}))
    return [record["y"] for record in records(df.select(expression.alias("y")))]


def test_valid_timestamps_parse_to_utc_truncated_to_seconds(spark):
    expected = [datetime.fromisoformat(text) for text in VALID_TIMESTAMPS.values()]
    assert (
        evaluate_expression(spark, VALID_TIMESTAMPS, parse_timestamp("x")) == expected
    )
    assert evaluate_expression(
        spark, VALID_TIMESTAMPS, utc_date(parse_timestamp("x"))
    ) == [t.date() for t in expected]


def test_invalid_timestamps_parse_to_null(spark):
    assert evaluate_expression(spark, INVALID_TIMESTAMPS, parse_timestamp("x")) == [
        None
    ] * len(INVALID_TIMESTAMPS)


def parse_timestamp_reference(text):
    """Parse a timestamp in pure Python, returning None if its format or value is invalid."""
    pattern = re.sub("[0-9]", "9", text)
    if not re.fullmatch(r"9999-99-99([ T]99:99(:99(\.9+)?)?(Z|[+-]99:99)?)?", pattern):
        return None
    offset = timedelta()
    if pattern[-6:] in ("+99:99", "-99:99"):
        text, sign, hours, minutes = (
            text[:-6],
            text[-6],
            int(text[-5:-3]),
            int(text[-2:]),
        )
        if hours > 14 or minutes > 59:
            return None
        offset = int(f"{sign}1") * timedelta(hours=hours, minutes=minutes)
    try:
        return datetime(*map(int, re.findall("[0-9]+", text)[:6])) - offset
    except ValueError:
        return None


def test_parse_timestamp_matches_reference_on_fuzzed_input(spark):
    rng, texts = random.Random(2), []
    for text in rng.choices(list(VALID_TIMESTAMPS), k=30_000):
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            typo = rng.choice(("", *"01234569", *"01234569 T:.-+Z\t"))
            text = text[:position] + typo + text[position + rng.choice((0, 1, 1, 3)) :]
        texts.append(text)
    expected = [parse_timestamp_reference(text) for text in texts]
    assert 1000 < expected.count(None) < 29_000
    assert evaluate_expression(spark, texts, parse_timestamp("x")) == expected


def test_calendar_labels_over_four_decades(spark):
    date_col = F.date_add(F.lit(date(2000, 1, 1)), F.col("id").cast("int"))
    labels_df = spark.range(15_000).select(
        date_col, week_label(date_col), month_label(date_col), week_start_date(date_col)
    )
    for day, week, month, week_start in rows(labels_df):
        assert (week, month) == (f"{day:%Y-%W}", f"{day:%Y-%m}")
        assert (week_start.weekday(), (day - week_start).days) == (0, day.weekday())


def test_five_digit_year_is_not_truncated(spark):
    date_col = utc_date(parse_timestamp(F.lit("9999-12-31 23:00:00-05:00")))
    labels_df = spark.range(1).select(month_label(date_col), week_label(date_col))
    assert rows(labels_df) == [("10000-01", "10000-00")]


def test_ratio_matches_decimal_rounding(spark):
    pairs_df = spark.range(401 * 400).select(
        (F.col("id") % 401 - 150).alias("a"),
        (F.floor(F.col("id") / 401) + 1).alias("b"),
    )
    for a, b, rounded_ratio, percent in rows(
        pairs_df.select("*", ratio("a", "b", 3), pct("a", "b"))
    ):
        expected = (Decimal(a) / b).quantize(Decimal("0.001"), ROUND_HALF_UP)
        assert (rounded_ratio, percent) == (float(expected), float(100 * expected))


def test_division_by_zero_returns_null(spark):
    assert evaluate_expression(spark, [0, None], pct(F.lit(1), "x")) == [None, None]


def test_mean_and_difference_of_rounded_values_are_exact(spark):
    df = spark.createDataFrame(pa.table({"x": [0.502, 0.503, None]}))
    assert collect_single_record(df.agg(mean_of_rounded("x", 3).alias("mean"))) == {
        "mean": 0.503
    }
    assert evaluate_expression(spark, [66.7, None], difference(100, "x", 1)) == [
        33.3,
        None,
    ]


def test_clean_label_only_trims_spaces_and_lowercases_ascii(spark):
    texts = [" Job_Apply ", "job_view", "\tMOBILE ", "ÉCRAN", "A B", "", None]
    expected = ["job_apply", "job_view", "\tmobile", "Écran", "a b", "", None]
    assert evaluate_expression(spark, texts, clean_label("x", ["job_view"])) == expected


def test_bucketize_lower_bounds_are_inclusive(spark):
    labels = evaluate_expression(
        spark, [65.0, 64.9, 45, 44.9, None], bucketize("x", {"b": 45, "a": 65}, "c")
    )
    assert labels == ["a", "b", "b", "c", None]
