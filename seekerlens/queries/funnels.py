"""Funnel, conversion time and dropout queries."""

from pyspark.sql import DataFrame, SparkSession

from seekerlens.operators import conversion_time, dropouts, funnel, stored_funnels
from seekerlens.queries import inputs
from seekerlens.vocabulary import DIMENSIONS


def funnel_first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first timestamp for every funnel step, with their device and source."""
    return inputs.first_touch(spark, data_dir, DIMENSIONS)


def funnel_step_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag, per user, whether each step occurred after the previous step."""
    return funnel.funnel_step_order(inputs.first_touch(spark, data_dir))


def funnel_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag, per user, whether each step and all preceding steps occurred in order."""
    return funnel.funnel_strict(funnel_step_order(spark, data_dir))


def funnel_user_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both the step order and strict progress flags for each user."""
    progress = funnel.with_progress(inputs.first_touch(spark, data_dir))
    return progress.drop(*(measure.name for measure in funnel.step_time_measures()))


def funnel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who reach each step of the strict funnel, with conversion and drop-off."""
    return funnel.funnel_metrics(funnel_strict(spark, data_dir))


def funnel_filtered(
    spark: SparkSession,
    data_dir: str,
    device: str | None = "mobile",
    source: str | None = "paid_ad",
) -> DataFrame:
    """Compute the funnel for one device and source, by default mobile users from paid ads."""
    return funnel.funnel_filtered(inputs.events(spark, data_dir), device, source)


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the devices and sources that the funnel can be filtered by."""
    return funnel.dimension_values(funnel_first_touch(spark, data_dir))


def funnel_dropoff_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the drop-off at each funnel step by severity."""
    return funnel.funnel_dropoff_bands(funnel_metrics(spark, data_dir))


def funnel_worst_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funnel step with the highest drop-off rate."""
    return funnel.funnel_worst_step(funnel_metrics(spark, data_dir))


def funnel_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel for each weekly cohort."""
    return funnel.funnel_by_cohort(inputs.events(spark, data_dir))


def audience_funnels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel for each uploaded audience list."""
    members = inputs.table(spark, data_dir, "audience_members")
    return funnel.audience_funnels(inputs.events(spark, data_dir), members)


def custom_funnels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every stored funnel, requiring the steps' first occurrences in strict order."""
    definitions = inputs.table(spark, data_dir, "funnel_steps")
    return stored_funnels.custom_funnels(inputs.events(spark, data_dir), definitions)


def windowed_funnels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every stored funnel, counting any attempt within a 14-day conversion window."""
    definitions = inputs.table(spark, data_dir, "funnel_steps")
    return stored_funnels.windowed_funnels(inputs.events(spark, data_dir), definitions)


def time_to_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's conversion time between consecutive funnel steps."""
    return conversion_time.time_to_convert(inputs.first_touch(spark, data_dir))


def time_to_convert_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average conversion time between consecutive funnel steps."""
    return conversion_time.time_to_convert_avg(time_to_convert(spark, data_dir))


def time_to_convert_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List users' conversion times in minutes per transition, excluding the slowest 5%."""
    return conversion_time.time_to_convert_trimmed(time_to_convert(spark, data_dir))


def time_to_convert_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 40-bin histogram of users' trimmed conversion times per transition."""
    return conversion_time.time_to_convert_histogram(time_to_convert(spark, data_dir))


def dropout_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropouts before signup, profile completion and application, by device and source."""
    return dropouts.dropout_profiles(funnel_first_touch(spark, data_dir))


def dropout_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each stage's dropouts by device and, separately, by source."""
    return dropouts.dropout_by_dimension(dropout_profiles(spark, data_dir))


def survivor_dropout_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the device and source mix of users who complete the funnel with that of dropouts."""
    return dropouts.survivor_dropout_mix(funnel_first_touch(spark, data_dir))
