"""Weekly growth accounting and active user projections."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seekerlens.functions.times import week_start_date, weeks_between
from seekerlens.operators.staging import filter_timestamped_events


def weekly_growth_accounting(events: DataFrame) -> DataFrame:
    """Count active, new, retained, returning and lapsed users for each Monday-to-Sunday week.

    Weeks with no activity between the first and last active week are included.
    """
    week = F.col("week_start")
    gap = weeks_between(
        F.lag(week).over(Window.partitionBy("user_id").orderBy(week)), week
    )
    weekly_counts = (
        filter_timestamped_events(events)
        .select("user_id", week_start_date("event_date").alias("week_start"))
        .distinct()
        .withColumn("gap", gap)
        .groupBy(week)
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(F.col("gap").isNull()).alias("new_users"),
            F.count_if(F.col("gap") == 1).alias("retained_users"),
            F.count_if(F.col("gap") > 1).alias("returning_users"),
        )
    )
    prev_active_users = F.lag("active_users", default=0).over(Window.orderBy(week))
    return _fill_missing_weeks(weekly_counts).withColumn(
        "lapsed_users", prev_active_users - F.col("retained_users")
    )


def active_user_projection(
    growth: DataFrame, weeks_ahead: int = 12, acquisition_weeks: int = 4
) -> DataFrame:
    """Project active and idle users from observed retention, reactivation and acquisition rates.

    `growth` is the output of `weekly_growth_accounting`. Its last week may be incomplete and is
    excluded.
    """
    retention = F.col("stay")
    reactivation = F.col("comeback")

    def append_next_state(acc: Column, _: Column) -> Column:
        state = F.element_at(acc, -1)
        active, idle = state["active"], state["idle"]
        next_state = F.struct(
            (retention * active + reactivation * idle + F.col("intake")).alias(
                "active"
            ),
            ((1 - retention) * active + (1 - reactivation) * idle).alias("idle"),
        )
        return F.array_append(acc, next_state)

    steps = F.sequence(F.lit(1), F.lit(weeks_ahead))
    states = F.aggregate(steps, F.array(F.struct("active", "idle")), append_next_state)
    return (
        _observed_rates(growth, acquisition_weeks)
        .select("last_week", F.posexplode(states).alias("weeks_ahead", "state"))
        .filter(F.col("weeks_ahead") > 0)
        .select(
            "weeks_ahead",
            F.date_add("last_week", 7 * F.col("weeks_ahead")).alias("week_start"),
            F.col("state.active").alias("projected_active"),
            F.col("state.idle").alias("projected_idle"),
        )
    )


def _fill_missing_weeks(weekly_counts: DataFrame) -> DataFrame:
    """Fill gaps in the weekly series with zero-count rows."""
    week = F.col("week_start")
    offset = F.col("offset")
    gap_weeks = F.coalesce(
        weeks_between(week, F.lead(week).over(Window.orderBy(week))), F.lit(1)
    )
    count_cols = (
        F.when(offset == 0, F.col(name)).otherwise(0).alias(name)
        for name in weekly_counts.columns
        if name != "week_start"
    )
    return (
        weekly_counts.withColumn("distance", gap_weeks)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("distance") - 1)))
        .select(F.date_add(week, 7 * offset).alias("week_start"), *count_cols)
    )


def _observed_rates(growth: DataFrame, acquisition_weeks: int) -> DataFrame:
    """Return one row with the observed rates and the last complete week's active and idle counts.

    The result is empty if there is no complete week.
    """
    week_window = Window.orderBy("week_start")
    weeks_ago = F.col("age")
    active = F.col("active_users")
    complete_weeks = growth.withColumns(
        {
            "idle_users": F.sum("new_users").over(week_window) - active,
            "age": F.row_number().over(Window.orderBy(F.desc("week_start"))) - 1,
        }
    ).filter(weeks_ago >= 1)

    def transition_rate(transition_col: str, origin_col: str) -> Column:
        eligible_users = F.sum(F.when(weeks_ago > 1, F.col(origin_col)))
        return F.coalesce(
            F.try_divide(F.sum(transition_col), eligible_users), F.lit(0.0)
        )

    return complete_weeks.agg(
        transition_rate("retained_users", "active_users").alias("stay"),
        transition_rate("returning_users", "idle_users").alias("comeback"),
        F.avg(F.when(weeks_ago <= acquisition_weeks, F.col("new_users"))).alias(
            "intake"
        ),
        F.max("week_start").alias("last_week"),
        F.min_by(active, weeks_ago).cast("double").alias("active"),
        F.min_by("idle_users", weeks_ago).cast("double").alias("idle"),
    ).filter(F.col("last_week").isNotNull())
