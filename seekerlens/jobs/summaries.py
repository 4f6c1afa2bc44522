"""Store daily and weekly user sketches, and query them without rescanning events."""

from pyspark.sql import DataFrame

from seekerlens.operators import sketches
from seekerlens.sources.warehouse import Warehouse

DAILY_TABLE = "daily_user_sketches"
WEEKLY_TABLE = "weekly_user_sketches"


def store_daily_sketches(events: DataFrame, warehouse: Warehouse) -> None:
    warehouse.publish(DAILY_TABLE, sketches.daily_user_sketches(events))


def store_weekly_sketches(events: DataFrame, warehouse: Warehouse) -> None:
    warehouse.publish(WEEKLY_TABLE, sketches.weekly_user_sketches(events))


def rolling_active_users(warehouse: Warehouse) -> DataFrame:
    """Compute daily, 7-day and 30-day active users from the stored daily sketches."""
    return sketches.rolling_active_users(warehouse.read(DAILY_TABLE))


def weekly_return_rates(warehouse: Warehouse) -> DataFrame:
    """Compute return rates for each week's users from the stored weekly sketches."""
    return sketches.weekly_return_rates(warehouse.read(WEEKLY_TABLE))
