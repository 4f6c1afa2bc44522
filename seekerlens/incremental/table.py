"""Base class for incrementally updated tables."""

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame


class IncrementalTable(ABC):
    """A table initialized from the event log and updated with numbered batches of deliveries."""

    @abstractmethod
    def start_from(self, raw_events: DataFrame) -> None:
        """Initialize the table from the event log if it does not already exist."""

    @abstractmethod
    def merge(self, batch_id: int, deliveries: DataFrame) -> None:
        """Merge `deliveries` unless `batch_id` was already merged. Batch ids increase from 0."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    def backfill(
        self, raw_events: DataFrame, batches: Iterable[DataFrame]
    ) -> DataFrame:
        """Initialize from the log, merge `batches` in order and return the table. Idempotent."""
        self.start_from(raw_events)
        for batch_id, deliveries in enumerate(batches):
            self.merge(batch_id, deliveries)
        return self.read()
