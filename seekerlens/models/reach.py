"""Markov chain model of the probability that a journey reaches a goal from each event type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekerlens.functions.labels import flag
from seekerlens.models.linear_system import solve_fixed_point
from seekerlens.operators.journeys import count_user_transitions
from seekerlens.plans.lineage import materialize
from seekerlens.vocabulary import INTERVIEW_INVITE


def invite_reach_probability(
    events: DataFrame, goal: str = INTERVIEW_INVITE
) -> DataFrame:
    """Return each event type's `occurrences` up to the goal and its probability of reaching it.

    A type's probability is the weighted mean of its successors' probabilities. Self-transitions
    only delay absorption, so they are dropped and the rest renormalised. Event types are free text
    with unbounded cardinality, so the linear system stays in a DataFrame. A type with no path to
    the goal gets exactly 0.
    """
    transitions = materialize(
        count_user_transitions(events, ending_at=goal)
        .groupBy(F.col("from_type").alias("row"), F.col("to_type").alias("column"))
        .agg(F.sum("moves").alias("moves"))
    )
    is_exit = ~F.col("row").eqNullSafe(F.col("column"))
    type_totals = transitions.groupBy("row").agg(
        F.sum("moves").alias("occurrences"),
        F.sum(F.when(is_exit, F.col("moves"))).alias("exits"),
    )
    transition_matrix = (
        transitions.filter(F.col("row") != F.col("column"))
        .join(type_totals, "row")
        .select("row", "column", (F.col("moves") / F.col("exits")).alias("value"))
    )
    is_goal = flag(F.col("row") == goal).cast("double")
    rhs = type_totals.select("row", is_goal.alias("value"))
    solution = solve_fixed_point(transition_matrix, rhs).join(type_totals, "row")
    probability = F.least(F.greatest("value", is_goal), F.lit(1.0)).alias(
        "invite_probability"
    )
    return solution.select(F.col("row").alias("event_type"), "occurrences", probability)
