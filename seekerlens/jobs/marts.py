"""Define the lineage of the twenty derived tables and publish them."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from seekerlens.incremental.events import (
    AppendedEvents,
    batch_label,
    get_last_published_batch,
)
from seekerlens.jobs.steps import step
from seekerlens.operators import (
    funnel,
    ghosting,
    kpis,
    retention,
    user_days,
    users,
    value,
)
from seekerlens.operators.conversion_time import time_to_convert
from seekerlens.operators.dropouts import dropout_profiles
from seekerlens.operators.staging import stage_events
from seekerlens.plans.concurrency import run_in_dependency_order
from seekerlens.rules import DEFAULT_RULES, Rules
from seekerlens.sources.warehouse import Warehouse, new_release

# Published table names, grouped by subject area.
FUNNEL_TABLES = (
    "funnel_base",
    "funnel_time_to_convert",
    "funnel_ordered",
    "funnel_strict",
    "funnel_metrics",
    "funnel_dropout_profiles",
)
USER_TABLES = (
    "user_summary",
    "kpi_summary",
    "ghosting_churn_matrix",
    "north_star_metric",
    "ltv_proxy",
    "ltv_cac_summary",
    "aarrr_summary",
    "platform_health_score",
)
COHORT_TABLES = (
    "user_cohorts",
    "cohort_activity",
    "cohort_retention",
    "behavioral_cohort_retention",
)
ALL_TABLES = (
    "stg_events",
    *FUNNEL_TABLES,
    *USER_TABLES,
    *COHORT_TABLES,
    "cohort_retention_health",
)

# Events aggregated by user and day. This is the only table that reads the staged events.
ROLLUP_TABLE = "user_days"


class Mart(NamedTuple):
    """A derived table definition: `build` is called with the tables named in `inputs`."""

    inputs: list[str]
    build: Callable[..., DataFrame]


def build_lineage(rules: Rules = DEFAULT_RULES) -> dict[str, Mart]:
    """Return the definition of every derived table, keyed by table name.

    When an input is just a projection of an upstream table, the upstream table is read directly
    so that fewer writes block on each other.
    """

    def bind_rules(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        return partial(operator, rules=rules)

    return {
        "stg_events": Mart(["raw_events"], stage_events),
        "user_days": Mart(["stg_events"], user_days.user_days),
        "funnel_base": Mart(["user_days"], user_days.funnel_first_touch),
        "funnel_time_to_convert": Mart(["funnel_base"], time_to_convert),
        "funnel_ordered": Mart(["funnel_base"], funnel.funnel_step_order),
        "funnel_strict": Mart(["funnel_base"], _build_funnel_strict),
        "funnel_metrics": Mart(["funnel_base"], _build_funnel_metrics),
        "funnel_dropout_profiles": Mart(["funnel_base"], dropout_profiles),
        "user_summary": Mart(["user_days"], bind_rules(user_days.user_summary)),
        "kpi_summary": Mart(["user_summary"], bind_rules(kpis.kpi_summary)),
        "ghosting_churn_matrix": Mart(
            ["user_summary"], bind_rules(ghosting.ghosting_churn_matrix)
        ),
        "north_star_metric": Mart(["user_days"], user_days.north_star_trend),
        "ltv_proxy": Mart(["user_summary"], bind_rules(value.user_ltv)),
        "ltv_cac_summary": Mart(["user_summary"], bind_rules(_build_ltv_cac_summary)),
        "aarrr_summary": Mart(["user_summary"], bind_rules(kpis.aarrr_summary)),
        "platform_health_score": Mart(
            ["kpi_summary"], bind_rules(kpis.platform_health)
        ),
        "user_cohorts": Mart(["user_summary"], retention.user_cohorts),
        "cohort_activity": Mart(["user_days"], user_days.cohort_activity),
        "cohort_retention": Mart(["cohort_activity"], retention.cohort_retention),
        "behavioral_cohort_retention": Mart(
            ["cohort_activity", "user_summary"], _build_behavioral_retention
        ),
        "cohort_retention_health": Mart(
            ["cohort_retention"], retention.retention_health
        ),
    }


def write_marts(
    warehouse: Warehouse,
    sources: Mapping[str, DataFrame],
    tables: Iterable[str] = ALL_TABLES,
    rules: Rules = DEFAULT_RULES,
    resume_key: str | None = None,
    release: bool = True,
) -> dict[str, DataFrame]:
    """Publish `tables` and their dependencies from `sources`. Return them along with `sources`.

    `sources` usually holds ``raw_events`` or ``stg_events``. Existing tables are replaced, except
    those already completed by an attempt with the same `resume_key`. Incremental batches that the
    warehouse has accepted are staged together with ``raw_events``.

    Reports switch to all the new tables at once, after the last write. If `release` is false, the
    tables stay unreleased until a later attempt resumes this one.
    """
    marts = build_lineage(rules)
    events = AppendedEvents(warehouse)
    table_dfs = dict(sources)
    release_label = new_release()

    def publish(table: str) -> DataFrame:
        labels = [release_label, resume_key] if resume_key else [release_label]
        if resume_key and resume_key in warehouse.labels(table):
            warehouse.stamp(table, release_label)
            return events.read() if table == events.TABLE else warehouse.read(table)
        inputs = [table_dfs[name] for name in marts[table].inputs]
        if table == events.TABLE:
            return events.rebuild(*inputs, labels)
        if table == ROLLUP_TABLE:
            labels.append(
                batch_label(get_last_published_batch(warehouse, events.TABLE))
            )
        return warehouse.publish(table, marts[table].build(*inputs), labels=labels)

    def run_step(table: str) -> None:
        with step(table):
            table_dfs[table] = publish(table)

    dependencies = {
        table: marts[table].inputs
        for table in sorted(_resolve_dependencies(tables, marts, sources))
    }
    run_in_dependency_order(warehouse.spark, run_step, dependencies)
    if release:
        warehouse.release(release_label)
    return table_dfs


def _resolve_dependencies(
    tables: Iterable[str], marts: Mapping[str, Mart], sources: Mapping[str, DataFrame]
) -> set[str]:
    required = set(tables) - set(sources)
    unknown = required - set(marts)
    if unknown:
        raise ValueError(
            f"Neither given nor a derived table: {', '.join(sorted(unknown))}"
        )
    return required.union(
        *(
            _resolve_dependencies(marts[table].inputs, marts, sources)
            for table in required
        )
    )


def _build_funnel_strict(first_touch: DataFrame) -> DataFrame:
    return funnel.funnel_strict(funnel.funnel_step_order(first_touch))


def _build_funnel_metrics(first_touch: DataFrame) -> DataFrame:
    return funnel.funnel_metrics(_build_funnel_strict(first_touch))


def _build_ltv_cac_summary(summary: DataFrame, rules: Rules) -> DataFrame:
    return value.ltv_cac_summary(value.user_ltv(summary, rules))


def _build_behavioral_retention(activity: DataFrame, summary: DataFrame) -> DataFrame:
    return retention.behavioral_retention(activity, users.behavior_groups(summary))
