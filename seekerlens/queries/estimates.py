"""Approximate queries based on sketches and sampling, and machine learning models."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from seekerlens.jobs import summaries
from seekerlens.models import (
    activation,
    churn,
    clusters,
    lifetime_value,
    odds,
    reach,
    uplift,
)
from seekerlens.models.recommendations import recommend_jobs
from seekerlens.operators import sketches
from seekerlens.operators.users import user_summary
from seekerlens.plans.lineage import new_work_folder
from seekerlens.queries import inputs


def approx_weekly_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly searchers, applicants and users who did both from sketches."""
    return sketches.approx_weekly_applicants(inputs.events(spark, data_dir))


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate daily, 7-day and 30-day active users."""
    warehouse = inputs.new_warehouse(spark)
    summaries.store_daily_sketches(inputs.events(spark, data_dir), warehouse)
    return summaries.rolling_active_users(warehouse)


def approx_weekly_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store weekly sketches and use them to estimate return rates after 1 to 11 weeks."""
    warehouse = inputs.new_warehouse(spark)
    summaries.store_weekly_sketches(inputs.events(spark, data_dir), warehouse)
    return summaries.weekly_return_rates(warehouse)


def approx_time_to_convert_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 95th percentile of conversion times per device."""
    first_touch = inputs.first_touch(spark, data_dir, ["device"])
    return sketches.approx_time_to_convert_quantiles(first_touch)


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect heavy hitters: accounts with at least 0.5% of all events."""
    return sketches.approx_heavy_users(inputs.events(spark, data_dir))


def approx_funnel_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the strict funnel on a deterministic 10% sample of users."""
    return sketches.approx_funnel_preview(inputs.events(spark, data_dir))


def invite_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of reaching an interview invite from each event type."""
    return reach.invite_reach_probability(inputs.events(spark, data_dir))


def ghosting_churn_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how ghosting affects churn odds, controlling for activation, source and tenure."""
    return odds.ghosting_churn_odds(inputs.users(spark, data_dir, ["source"]))


def ghosting_reply_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much a response would have reduced each ghosted applicant's churn risk."""
    return uplift.ghosting_reply_uplift(inputs.events(spark, data_dir))


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict which recently active users go inactive for the next 30 days."""
    model_path = new_work_folder(spark, "churn-model")
    return churn.train_churn_model(inputs.events(spark, data_dir), model_path)


def churn_risk_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank currently active users by expected lifetime value lost to churn."""
    events = inputs.events(spark, data_dir)
    return churn.churn_risk_list(events, user_summary(events, dimensions=["source"]))


def activation_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on first-day activity to predict later activation within four weeks."""
    model_path = new_work_folder(spark, "activation-model")
    return activation.train_activation_model(inputs.events(spark, data_dir), model_path)


def ltv_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on first-week activity to forecast a user's twelve-week LTV."""
    model_path = new_work_folder(spark, "value-model")
    return lifetime_value.train_value_model(inputs.events(spark, data_dir), model_path)


def behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into three behavioural segments based on their activity."""
    model_path = new_work_folder(spark, "cluster-model")
    return clusters.train_clusters(inputs.events(spark, data_dir), model_path)


def job_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten open jobs to each job seeker as of four weeks ago, to allow backtesting."""
    return recommend_jobs(
        inputs.events(spark, data_dir),
        inputs.table(spark, data_dir, "event_jobs"),
        inputs.table(spark, data_dir, "job_postings"),
        before_now=timedelta(weeks=4),
    )
