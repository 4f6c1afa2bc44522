"""Export results for other teams as plain Parquet in a caller-specified folder.

Each export writes to its own subfolder and overwrites only that subfolder.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from seekerlens.jobs.reports import FUNNEL, HEADLINE, REPORTS, Section
from seekerlens.operators.funnel import select_filtered_funnel
from seekerlens.operators.outreach import reengagement_list
from seekerlens.plans.concurrency import run_concurrently
from seekerlens.plans.ordering import with_row_number
from seekerlens.rules import DEFAULT_RULES, Rules
from seekerlens.sources import folders
from seekerlens.sources.warehouse import Warehouse


def export_reengagement_list(
    users: DataFrame, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write the `reengagement_list` of a user summary to ``<folder>/reengagement_list``."""
    return _write_export(reengagement_list(users, rules), folder, ["reengagement_list"])


def export_reports(
    warehouse: Warehouse,
    folder: str,
    device: str | None = None,
    source: str | None = None,
) -> dict[tuple[str, str], DataFrame]:
    """Write every section of every report to ``<folder>/reports/<report>/<section>``.

    Files do not preserve row order, so `position` records each section's display order. If `device`
    or `source` is given, the funnel is filtered to match. Nothing is written if a table is missing.
    Returns the sections read back from Parquet, keyed by report and section name.
    """
    required_tables = sorted(
        {table for report in REPORTS.values() for table in report.tables}
    )
    # Read one consistent snapshot, so a concurrent refresh cannot change the data between reports.
    tables = dict(zip(required_tables, warehouse.read_all(*required_tables)))
    sections = {
        (report.name, name): section
        for report in REPORTS.values()
        for name, section in report.compose(*map(tables.get, report.tables)).items()
    }
    if device is not None or source is not None:
        df, order_by = sections[FUNNEL.name, HEADLINE]
        sections[FUNNEL.name, HEADLINE] = Section(
            select_filtered_funnel(df, device, source), order_by
        )

    def export_section(key: tuple[str, str]) -> DataFrame:
        df, order_by = sections[key]
        if order_by:
            return _write_export(
                with_row_number(df, "position", order_by), folder, ["reports", *key]
            )
        return _write_export(
            df.selectExpr("*", "1L AS position"), folder, ["reports", *key]
        )

    return run_concurrently(warehouse.spark, export_section, sections)


def _write_export(df: DataFrame, folder: str, path_parts: Sequence[str]) -> DataFrame:
    path = "/".join([folder.rstrip("/"), *path_parts])
    folders.parquet_writer(df).mode("overwrite").save(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
