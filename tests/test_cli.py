import pytest

from seekerlens import cli
from seekerlens.operators.users import user_summary
from seekerlens.queries import inputs
from seekerlens.streaming.metrics import UserActivity
from tests.support import (
    make_delivery,
    make_event,
    create_deliveries_df,
    raw,
    rows,
    create_staged_events_df,
)

EVENTS_CSV = """event_id,user_id,event_type,created_at,device,city,source
1,u,session_start,2024-01-01 09:00:00,mobile,Oslo,email
2,u,job_apply,2024-01-01 09:10:00,mobile,Oslo,email
3,u
"""


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "get_session", lambda master: spark)

    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_csv_to_report_end_to_end(run, tmp_path):
    export_path = tmp_path / "log.csv"
    rules_path = tmp_path / "rules.json"
    export_path.write_text(EVENTS_CSV)
    rules_path.write_text('{"prices": {"application": 12.5}}')
    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    assert "|stg_events|2|" in run("refresh", "--exports", export_path, *warehouse_args)
    assert "|ltv_proxy|1|" in run("rebuild", "--rules", rules_path, *warehouse_args)
    assert "|12.5|12.5|12.5|0.0|" in run("report", "revenue", *warehouse_args)
    assert "|1|session_start|1|" in run("funnel", "--device", "mobile", *warehouse_args)
    assert "|3|2|1|0|0|0|" in run("audit", *warehouse_args)
    assert run("runs", *warehouse_args).count("success") == 2


def test_report_with_missing_tables_suggests_refresh(run, tmp_path):
    with pytest.raises(SystemExit, match="user_summary. Run a refresh first"):
        run("report", "segments", "--warehouse", tmp_path)


def test_batches_are_merged_across_runs(spark, run, tmp_path, warehouse):
    warehouse.publish(
        "raw_events", raw(spark, [make_event("u", "signup", "2024-01-01")])
    )
    for batch_id, user_id in enumerate("vw"):
        deliveries_dir = str(tmp_path / user_id)
        delivery = make_delivery(
            batch_id, "2024-05-01", make_event(user_id, "signup", "2024-04-30")
        )
        create_deliveries_df(spark, [delivery]).write.parquet(deliveries_dir)
        path_args = ("--warehouse", warehouse.root, "--deliveries", deliveries_dir)
        run("merge", "appended-events", *path_args, "--batch", batch_id, "--publish")
    for table in ("stg_events", "current/appended-events"):
        assert rows(warehouse.read(table), "user_id") == [("u",), ("v",), ("w",)]


def test_score_uses_saved_model(spark, run, tmp_path, warehouse, awkward_dir):
    warehouse.publish("stg_events", inputs.events(spark, awkward_dir))
    for command in ("train", "score"):
        run(
            command,
            "churn",
            "--warehouse",
            warehouse.root,
            "--model",
            tmp_path / "model",
        )
    assert not warehouse.read("scores/churn").isEmpty()


def test_stream_processes_available_data_and_stops(spark, run, tmp_path):
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "output")
    raw(spark, [make_event("u", "signup", "2024-01-01")]).write.parquet(landing_dir)
    run("stream", "user-activity", "--landing", landing_dir, "--output", output_dir)
    assert rows(
        UserActivity(spark, output_dir).result(), "user_id", "total_events"
    ) == [("u", 1)]


def test_query_writes_to_output_directory(spark, run, tmp_path, awkward_dir):
    run(
        "query",
        "funnel_metrics",
        "--data",
        awkward_dir,
        "--output",
        tmp_path / "funnel",
    )
    assert spark.read.parquet(str(tmp_path / "funnel")).count() == 6


def test_reports_include_merged_user_before_and_after_rebuild(spark, run, tmp_path):
    export_path = tmp_path / "log.csv"
    deliveries_dir = str(tmp_path / "feed")
    export_path.write_text(EVENTS_CSV)
    delivery = make_delivery(
        1, "2024-05-01", make_event("v", "job_apply", "2024-04-30")
    )
    create_deliveries_df(spark, [delivery]).write.parquet(deliveries_dir)
    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    run("refresh", "--exports", export_path, *warehouse_args)
    for command in (
        ("merge", "--deliveries", deliveries_dir, "--batch", 0),
        ("rebuild",),
    ) * 2:
        run(*command, *warehouse_args)
        assert "|140.0|70.0|140.0|70.0|" in run("report", "revenue", *warehouse_args)


def test_funnel_prints_ordered_steps_with_bands_and_worst_step(spark, run, warehouse):
    warehouse.publish(
        "stg_events",
        create_staged_events_df(
            spark, [make_event("u", "session_start", "2024-01-01")]
        ),
    )
    output_lines = run("funnel", "--warehouse", warehouse.root).splitlines()[3:9]
    assert [line[1] for line in output_lines] == list("123456")
    assert output_lines[1].endswith("|total|high|true|")


def test_reengagement_export_overwrites_previous_output(
    spark, run, tmp_path, warehouse
):
    for user_id in "uv":
        events = [
            make_event(user_id, "job_apply", "2024-01-01"),
            make_event("other", "signup", "2024-06-01"),
        ]
        warehouse.publish(
            "user_summary", user_summary(create_staged_events_df(spark, events))
        )
        run(
            "export",
            "reengagement-list",
            "--warehouse",
            warehouse.root,
            "--output",
            tmp_path,
        )
    assert rows(spark.read.parquet(str(tmp_path / "reengagement_list")), "user_id") == [
        ("v",)
    ]


def test_estimates_use_stored_sketches_without_source_events(spark, run, warehouse):
    events = [
        make_event("u", "signup", "2024-01-01"),
        make_event("u", "job_view", "2024-01-08"),
    ]
    warehouse.publish("stg_events", create_staged_events_df(spark, events))
    run("sketch", "--warehouse", warehouse.root)
    warehouse.publish("stg_events", create_staged_events_df(spark, []))
    assert "|2024-01-08|1|1|1|1|" in run(
        "estimate", "active-users", "--warehouse", warehouse.root
    )
    output = run("estimate", "return-rates", "--warehouse", warehouse.root)
    assert "|2024-01-01|1|1|1|100.0|" in output


def test_hiring_tables_are_published(spark, run, warehouse, awkward_dir):
    warehouse.publish("stg_events", inputs.events(spark, awkward_dir))
    event_jobs_path = inputs.table_path(awkward_dir, "event_jobs")
    postings_path = inputs.table_path(awkward_dir, "job_postings")
    run(
        "hiring",
        "--warehouse",
        warehouse.root,
        "--event-jobs",
        event_jobs_path,
        "--postings",
        postings_path,
    )
    for table in warehouse.read_all(
        "applications", "recruiter_scores", "job_recommendations"
    ):
        assert not table.isEmpty()
