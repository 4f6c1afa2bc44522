"""The six reports, each a set of small tables computed from the published tables.

Reports never read events. They raise `MissingTableError` if a required table is not published.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekerlens.functions.labels import ColumnOrName
from seekerlens.operators import (
    conversion_time,
    funnel,
    ghosting,
    kpis,
    retention,
    trend,
    value,
)
from seekerlens.operators.dropouts import dropout_by_dimension
from seekerlens.plans.concurrency import run_concurrently
from seekerlens.sources.warehouse import Warehouse
from seekerlens.vocabulary import DIMENSIONS

HEADLINE = "headline"


class Section(NamedTuple):
    """A report table and its sort order. Single-row tables can omit the order."""

    rows: DataFrame
    order: Sequence[ColumnOrName] = ()

    def sorted(self) -> DataFrame:
        return self.rows.orderBy(*self.order) if self.order else self.rows


Layout = dict[str, Section]


class Report(NamedTuple):
    """A report: `compose` builds named sections from the published `tables`, ``headline`` first."""

    name: str
    tables: list[str]
    compose: Callable[..., Layout]

    def layout(self, warehouse: Warehouse) -> Layout:
        return self.compose(*warehouse.read_all(*self.tables))

    def sections(self, warehouse: Warehouse) -> dict[str, DataFrame]:
        """Return each section as a sorted, lazily evaluated DataFrame."""
        return {
            name: section.sorted() for name, section in self.layout(warehouse).items()
        }

    def deliver(self, warehouse: Warehouse) -> dict[str, DataFrame]:
        """Publish each section as ``reports/<name>/<section>`` and read it back sorted."""
        layout = self.layout(warehouse)

        def publish(name: str) -> DataFrame:
            df, sort_order = layout[name]
            return Section(
                warehouse.publish(f"reports/{self.name}/{name}", df), sort_order
            ).sorted()

        return run_concurrently(warehouse.spark, publish, layout)


def _sort_position(values: Sequence[str], column: str) -> Column:
    return F.array_position(F.lit(list(values)), F.col(column))


def _build_overview_layout(
    weekly: DataFrame, summary: DataFrame, health: DataFrame, growth_metrics: DataFrame
) -> Layout:
    kpi_cards = summary.select(F.struct("total_users", *kpis.HEALTH_INPUTS)).scalar()
    north_star = trend.north_star_headline(weekly)
    headline = north_star.withColumn("cards", kpi_cards).select(
        *north_star.columns,
        "cards.*",
        health.select("health_score").scalar().alias("health_score"),
    )
    return {
        HEADLINE: Section(headline),
        "weekly_trend": Section(weekly, ["event_week"]),
        "engagement_distribution": _build_engagement_section(
            kpis.engagement_distribution(summary)
        ),
        "growth_metrics": Section(
            growth_metrics, [_sort_position(kpis.GROWTH_METRICS, "metric")]
        ),
    }


def _build_funnel_layout(
    first_touch: DataFrame, gaps: DataFrame, dropouts: DataFrame
) -> Layout:
    transition_order = _sort_position(
        [step.column for step in conversion_time.TRANSITIONS], "transition"
    )
    histograms = conversion_time.time_to_convert_histogram(gaps)
    users_desc = F.desc("users")
    return {
        HEADLINE: Section(
            funnel.funnel_by_filter(first_touch), funnel.filter_sort_order()
        ),
        "time_to_convert_means": Section(conversion_time.time_to_convert_avg(gaps)),
        "time_to_convert_histograms": Section(histograms, [transition_order, "bin"]),
        "dropout_profiles": Section(
            dropouts, ["dropout_stage", users_desc, *DIMENSIONS]
        ),
        "dropouts": Section(
            dropout_by_dimension(dropouts),
            ["dropout_stage", "dimension", users_desc, "value"],
        ),
    }


def _build_retention_layout(
    cohorts: DataFrame, health: DataFrame, by_behavior: DataFrame
) -> Layout:
    cohort_order = ["cohort_week", "week_number"]
    return {
        HEADLINE: Section(retention.retention_matrix(cohorts), ["cohort_week"]),
        "longest_curves": Section(
            retention.retention_top_cohorts(cohorts), cohort_order
        ),
        "means": Section(retention.retention_summary(cohorts)),
        "cohort_health": Section(health, ["cohort_week"]),
        "by_behavior_group": Section(by_behavior, ["behavior_group", "week_number"]),
        "all_cohorts": Section(cohorts, cohort_order),
    }


def _build_segments_layout(users: DataFrame) -> Layout:
    return {HEADLINE: _build_engagement_section(kpis.segment_kpis(users))}


def _build_ghosting_layout(matrix: DataFrame, users: DataFrame) -> Layout:
    return {
        HEADLINE: Section(ghosting.ghosting_churn_lift(matrix)),
        "applicant_pathway": Section(
            ghosting.applicant_pathway(users), ["source_node", "target_node"]
        ),
        "response_rates": _build_engagement_section(kpis.segment_response_rate(users)),
    }


def _build_revenue_layout(ltv: DataFrame, value_against_cost: DataFrame) -> Layout:
    return {
        HEADLINE: Section(value.ltv_at_risk(ltv)),
        "value_against_cost": Section(value_against_cost, ["position"]),
        "value_distribution": _build_engagement_section(value.ltv_distribution(ltv)),
    }


def _build_engagement_section(segments: DataFrame) -> Section:
    return Section(segments, [kpis.engagement_rank()])


OVERVIEW = Report(
    "overview",
    ["north_star_metric", "kpi_summary", "platform_health_score", "aarrr_summary"],
    _build_overview_layout,
)
FUNNEL = Report(
    "funnel",
    ["funnel_base", "funnel_time_to_convert", "funnel_dropout_profiles"],
    _build_funnel_layout,
)
RETENTION = Report(
    "retention",
    ["cohort_retention", "cohort_retention_health", "behavioral_cohort_retention"],
    _build_retention_layout,
)
SEGMENTS = Report("segments", ["user_summary"], _build_segments_layout)
GHOSTING = Report(
    "ghosting", ["ghosting_churn_matrix", "user_summary"], _build_ghosting_layout
)
REVENUE = Report("revenue", ["ltv_proxy", "ltv_cac_summary"], _build_revenue_layout)

REPORTS = {
    report.name: report
    for report in (OVERVIEW, FUNNEL, RETENTION, SEGMENTS, GHOSTING, REVENUE)
}
