"""Incremental updates to the user summary, without rescanning the event log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekerlens.functions.labels import first_match
from seekerlens.incremental.table import IncrementalTable
from seekerlens.operators.staging import stage_events
from seekerlens.operators.users import (
    activity_measures,
    latest_activity,
    summarize_activity,
    user_activity,
    user_summary,
)
from seekerlens.plans.lineage import materialize
from seekerlens.plans.rollup import merge_aggregates, min_measures
from seekerlens.rules import DEFAULT_RULES, Rules
from seekerlens.sources.batched import INITIAL_BATCH, BatchFolders
from seekerlens.sources.warehouse import Warehouse
from seekerlens.vocabulary import DIMENSIONS


class IncrementalUserSummary(IncrementalTable):
    """`user_summary` over the event log and all deliveries, with a `change_type` per user.

    `change_type` is ``carried`` for users only in the log, ``new`` for users only in deliveries,
    and ``updated`` for users in both. New events advance the as-of time and change every user's
    recency, so each batch writes a full snapshot. Only the users in the batch are re-aggregated.
    """

    def __init__(self, warehouse: Warehouse, rules: Rules = DEFAULT_RULES):
        self.versions = BatchFolders(
            warehouse.spark, f"{warehouse.root}/current_user_summary"
        )
        self.rules = rules

    def start_from(self, raw_events: DataFrame) -> None:
        if not self.versions.batches():
            summary = user_summary(stage_events(raw_events), self.rules)
            self.versions.write(
                INITIAL_BATCH, summary.withColumn("change_type", F.lit("carried"))
            )

    def merge(self, batch_id: int, deliveries: DataFrame) -> None:
        """Count all `deliveries` as additional events. As in the log, duplicates are counted."""
        if self.versions.has(batch_id):
            return
        snapshot = self.read()
        incoming = user_activity(stage_events(deliveries)).withColumn(
            "change_type", F.lit("new")
        )
        incoming = materialize(incoming)
        existing = snapshot.select(*incoming.columns)
        batch_user_ids = incoming.select("user_id")
        change_type = F.col("change_type")
        single_type_cases = [
            (F.bool_and(change_type == name), name) for name in ("carried", "new")
        ]
        merged = (
            existing.join(batch_user_ids, "user_id", "left_semi")
            .unionByName(incoming)
            .groupBy("user_id")
            .agg(
                *merge_aggregates([*min_measures(DIMENSIONS), *activity_measures()]),
                first_match(single_type_cases, "updated").alias("change_type"),
            )
        )
        activity = existing.join(batch_user_ids, "user_id", "left_anti").unionByName(
            merged
        )
        summary = summarize_activity(
            activity, self.rules, latest_activity(existing.union(incoming))
        )
        self.versions.write(batch_id, summary.select(*snapshot.columns))

    def read(self) -> DataFrame:
        return self.versions.latest()
