"""The command line: ``python -m seekerlens <command>``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from seekerlens.incremental.events import AppendedEvents, CorrectedEvents
from seekerlens.incremental.retention import RestatedRetention
from seekerlens.incremental.summary import IncrementalUserSummary
from seekerlens.jobs import deliveries, summaries
from seekerlens.jobs.exports import export_reengagement_list, export_reports
from seekerlens.jobs.load import audit_load
from seekerlens.jobs.marts import ROLLUP_TABLE, write_marts
from seekerlens.jobs.refresh import full_refresh, rebuild_marts
from seekerlens.jobs.reports import REPORTS
from seekerlens.jobs.steps import StepFailedError
from seekerlens.models import activation, churn, clusters, lifetime_value
from seekerlens.models.recommendations import recommend_jobs
from seekerlens.operators.applications import applications, recruiter_response_scores
from seekerlens.operators.funnel import (
    funnel_dropoff_bands,
    funnel_filtered,
    with_worst_step,
)
from seekerlens.queries.catalog import all_queries
from seekerlens.rules import DEFAULT_RULES, Rules
from seekerlens.session import get_session
from seekerlens.sources import schemas
from seekerlens.sources.csv_exports import exports_from_folder
from seekerlens.sources.run_log import latest_runs
from seekerlens.sources.warehouse import MissingTableError, Warehouse
from seekerlens.streaming import alerts, feed, metrics, visits
from seekerlens.streaming.job import await_queries

STREAMS = {
    "stage-events": feed.StageEvents,
    "daily-unique-events": feed.DailyUniqueEvents,
    "feed-quality": feed.FeedQuality,
    "user-visits": visits.UserVisits,
    "user-activity": metrics.UserActivity,
    "funnel-metrics": metrics.FunnelMetrics,
    "weekly-active-applicants": metrics.WeeklyActiveApplicants,
    "ghosting-alerts": alerts.GhostingAlerts,
}

ESTIMATES = {
    "active-users": summaries.rolling_active_users,
    "return-rates": summaries.weekly_return_rates,
}


def incremental_tables(rules: Rules = DEFAULT_RULES) -> dict[str, Callable]:
    """For each incremental table, how to open it in a warehouse."""
    return {
        "corrected-events": CorrectedEvents,
        "appended-events": AppendedEvents,
        "user-summary": partial(IncrementalUserSummary, rules=rules),
        "cohort-retention": RestatedRetention,
    }


def models(rules: Rules = DEFAULT_RULES) -> dict[str, tuple[Callable, Callable]]:
    """For each model, the function that trains it and the one that applies it."""
    return {
        "churn": (churn.train_churn_model, churn.score_churn),
        "activation": (activation.train_activation_model, activation.score_activation),
        "value": (
            partial(lifetime_value.train_value_model, rules=rules),
            partial(lifetime_value.score_value, rules=rules),
        ),
        "clusters": (clusters.train_clusters, clusters.assign_clusters),
    }


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = get_session(options.master)
    spark.sparkContext.setLogLevel(options.log_level)
    try:
        options.command(spark, options)
    except (FileNotFoundError, MissingTableError, StepFailedError) as error:
        raise SystemExit(str(error)) from error


def refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a folder of CSV exports and rebuild all tables."""
    exports = exports_from_folder(spark, options.exports)
    warehouse = _get_warehouse(spark, options)
    _show(full_refresh(exports, warehouse, options.rules, options.strict), options)


def rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the derived tables from the raw table in the warehouse."""
    warehouse = _get_warehouse(spark, options)
    raw_events = warehouse.read("raw_events")
    _show(
        rebuild_marts(raw_events, warehouse, options.rules, options.resume_key), options
    )


def audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reconcile the last load and quarantine its incomplete rows."""
    warehouse = _get_warehouse(spark, options)
    _show(audit_load(warehouse.read("raw_events"), warehouse), options)


def runs(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the latest refreshes."""
    _show(latest_runs(_get_warehouse(spark, options)), options)


def report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write and print a report from the published tables."""
    sections = REPORTS[options.name].deliver(_get_warehouse(spark, options))
    for title, section in sections.items():
        print(title)
        _show(section, options)


def funnel(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compute and grade the funnel of a device and a source from the staged events."""
    steps = funnel_filtered(
        _read_staged_events(spark, options), options.device, options.source
    )
    _show(with_worst_step(funnel_dropoff_bands(steps)).orderBy("step_num"), options)


def export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write all reports, or the re-engagement list, to a folder, replacing the previous export."""
    warehouse = _get_warehouse(spark, options)
    if options.name == "reports":
        export_reports(warehouse, options.output, options.device, options.source)
    else:
        export_reengagement_list(
            warehouse.read("user_summary"), options.output, options.rules
        )


def sketch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store sketches of each day's and week's users, for `estimate` to answer from."""
    for store in (summaries.store_daily_sketches, summaries.store_weekly_sketches):
        store(_read_staged_events(spark, options), _get_warehouse(spark, options))


def estimate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Estimate active or returning users from the stored sketches."""
    estimates = ESTIMATES[options.name](_get_warehouse(spark, options))
    _show(estimates.orderBy(estimates.columns[:2]), options)


def hiring(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the applications, the recruiters' response scores and today's recommendations."""
    warehouse = _get_warehouse(spark, options)
    events = _read_staged_events(spark, options)
    links = spark.read.parquet(options.event_jobs)
    postings = spark.read.parquet(options.postings)
    applied = warehouse.publish("applications", applications(events, links, postings))
    warehouse.publish("job_recommendations", recommend_jobs(events, links, postings))
    scores = warehouse.publish(
        "recruiter_scores", recruiter_response_scores(applied, postings)
    )
    _show(scores.orderBy(scores.applications.desc(), "recruiter_id"), options)


def merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring all published tables, and any incremental one named, up to date from deliveries."""
    warehouse = _get_warehouse(spark, options)
    batch = spark.read.parquet(options.deliveries)
    if not warehouse.has(ROLLUP_TABLE):
        write_marts(
            warehouse, {"raw_events": warehouse.read("raw_events")}, [ROLLUP_TABLE]
        )
    deliveries.ingest_batch(warehouse, options.batch, batch)
    deliveries.catch_up(warehouse, options.rules)
    if options.name:
        table = incremental_tables(options.rules)[options.name](warehouse)
        table.start_from(warehouse.read("raw_events"))
        table.merge(options.batch, batch)
        if options.publish:
            warehouse.publish(f"current/{options.name}", table.read())


def train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train a model on the staged events and save it to a new folder."""
    fit, _ = models(options.rules)[options.name]
    _show(fit(_read_staged_events(spark, options), options.model), options)


def score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply a saved model to the staged events and publish scores/<name>."""
    _, apply = models(options.rules)[options.name]
    scores = apply(_read_staged_events(spark, options), options.model)
    _show(
        _get_warehouse(spark, options).publish(f"scores/{options.name}", scores),
        options,
    )


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a table current from the Parquet files that land in a folder."""
    job = STREAMS[options.name](spark, options.output)
    await_queries(job.start(options.landing, options.interval, options.max_files))
    if (result := job.result()) is not None:
        _show(result, options)


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    run = all_queries()[options.name]
    if "folder" in inspect.signature(run).parameters:
        _show(run(spark, options.data, folder=options.output), options)
    elif options.output:
        run(spark, options.data).write.parquet(options.output)
    else:
        _show(run(spark, options.data), options)


def _get_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse)


def _read_staged_events(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return _get_warehouse(spark, options).read(
        "stg_events", schemas.STAGED_EVENTS_SCHEMA
    )


def _show(result: DataFrame, options: argparse.Namespace) -> None:
    result.show(options.rows, truncate=False)


def _read_rules(path: str) -> Rules:
    return Rules.from_settings(json.loads(Path(path).read_text(encoding="utf-8")))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="seekerlens")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--log-level", default="ERROR", help="the level of Spark's own log"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of a table to print"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command, *folders: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(command=command)
        for folder in folders:
            subparser.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        return subparser

    def add_with_rules(command, *folders: str) -> argparse.ArgumentParser:
        subparser = add(command, *folders)
        subparser.add_argument(
            "--rules",
            type=_read_rules,
            default=DEFAULT_RULES,
            help="a JSON file of changed rules",
        )
        return subparser

    add_with_rules(refresh, "exports", "warehouse").add_argument(
        "--strict",
        action="store_true",
        help="refuse a load with a rejected file or no record",
    )
    rebuild_parser = add_with_rules(rebuild, "warehouse")
    rebuild_parser.add_argument(
        "--resume-key", help="keep the tables already built under this key"
    )

    add(audit, "warehouse")
    add(runs, "warehouse")
    add(report, "warehouse").add_argument("name", choices=REPORTS)

    export_parser = add_with_rules(export, "warehouse", "output")
    export_parser.add_argument("name", choices=("reports", "reengagement-list"))
    for filtered in (add(funnel, "warehouse"), export_parser):
        filtered.add_argument("--device", help="narrow the funnel to this device")
        filtered.add_argument("--source", help="narrow the funnel to this source")

    add(sketch, "warehouse")
    add(estimate, "warehouse").add_argument("name", choices=ESTIMATES)
    add(hiring, "warehouse", "event-jobs", "postings")

    merge_parser = add_with_rules(merge, "warehouse", "deliveries")
    merge_parser.add_argument("name", nargs="?", choices=incremental_tables())
    merge_parser.add_argument(
        "--batch", type=int, required=True, help="a number that rises from 0"
    )
    merge_parser.add_argument(
        "--publish", action="store_true", help="also write it whole to current/<name>"
    )

    for command in (train, score):
        add_with_rules(command, "warehouse", "model").add_argument(
            "name", choices=models()
        )

    stream_parser = add(stream, "landing", "output")
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--interval", help="such as '1 minute'; by default catch up and end"
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="the most files to read in one batch"
    )

    query_parser = add(query, "data")
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:34}{q.__doc__}" for name, q in all_queries().items()
    )
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="listed below"
    )
    query_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="a new folder for the result, or where an export goes",
    )
    return parser
