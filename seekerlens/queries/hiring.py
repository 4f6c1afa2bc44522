"""Job application and recruiter response queries."""

from pyspark.sql import DataFrame, SparkSession

from seekerlens.operators import applications
from seekerlens.queries import inputs


def build_application_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per application with its job, recruiter and response."""
    applications_df = applications.applications(
        inputs.events(spark, data_dir),
        inputs.table(spark, data_dir, "event_jobs"),
        inputs.table(spark, data_dir, "job_postings"),
    )
    return inputs.new_warehouse(spark).publish("applications", applications_df)


def recruiter_response_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recruiter's response rate and response time, for display to applicants."""
    postings = inputs.table(spark, data_dir, "job_postings")
    applications_df = build_application_table(spark, data_dir)
    return applications.recruiter_response_scores(applications_df, postings)
