"""Split historical data into batches for backfilling streaming jobs."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_order_of_receipt(deliveries: DataFrame, batches: int) -> list[DataFrame]:
    """Split deliveries deterministically into equal `received_at` intervals."""
    received_at = F.col("received_at")
    min_micros, max_micros = deliveries.agg(
        F.unix_micros(F.min(received_at)), F.unix_micros(F.max(received_at))
    ).first()
    if min_micros is None:
        return [deliveries]
    bounds_micros = (
        min_micros + (max_micros + 1 - min_micros) * i // batches
        for i in range(batches + 1)
    )
    bounds = [F.timestamp_micros(F.lit(micros)) for micros in bounds_micros]
    return [
        deliveries.filter((received_at >= start) & (received_at < end))
        for start, end in pairwise(bounds)
    ]


def in_any_order(raw_events: DataFrame, batches: int) -> list[DataFrame]:
    """Split events with no `received_at` evenly by ID hash. Each batch spans the whole log."""
    bucket = F.pmod(F.xxhash64("event_id"), F.lit(batches))
    return [raw_events.filter(bucket == i) for i in range(batches)]
