"""Estimate how much ghosting raises the odds of churn, controlling for applicant covariates."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekerlens.functions.labels import flag
from seekerlens.operators.ghosting import tenured_applicants
from seekerlens.plans.lineage import materialize
from seekerlens.rules import DEFAULT_RULES, Rules

_MAX_STEPS = 100

# Newton's method converges quadratically, so a step this small leaves an error of about 1e-12.
_STEP_TOLERANCE = 1e-6


def ghosting_churn_odds(
    users: DataFrame, rules: Rules = DEFAULT_RULES, ridge: float = 1.0
) -> DataFrame:
    """Return each term's odds ratio from a logistic regression of churn among tenured applicants.

    The L2 penalty on the summed log-likelihood is `ridge` times half the sum of squared
    coefficients, excluding the intercept. The result is empty unless there are both churned and
    retained applicants.
    """
    terms = _regression_terms()
    grouped_counts = materialize(
        tenured_applicants(users, rules)
        .groupBy(*(value.alias(name) for name, value in terms.items()))
        .agg(F.count("*").alias("users"), F.sum("is_churned").alias("churned"))
    )
    totals = grouped_counts.agg(
        F.sum("users").alias("users"), F.sum("churned").alias("churned")
    ).filter(F.col("churned").between(1, F.col("users") - 1))
    names = list(terms)
    coefficients = (
        np.zeros(len(names))
        if totals.isEmpty()
        else _fit_logistic_regression(grouped_counts, names, ridge)
    )
    odds_ratios = F.map_from_arrays(F.lit(names), F.lit(np.exp(coefficients).tolist()))
    return totals.select(F.explode(odds_ratios).alias("term", "odds_ratio"), "users")


def _regression_terms() -> dict[str, Column]:
    return {
        "intercept": F.lit(1.0),
        "is_ghosted": F.col("is_ghosted"),
        "is_activated": F.col("is_activated"),
        "paid_source": flag(F.col("source") == "paid_ad"),
        "tenure": F.col("days_since_signup") / 100,
    }


def _fit_logistic_regression(
    grouped_counts: DataFrame, terms: Sequence[str], ridge: float
) -> np.ndarray:
    """Fit the coefficients with Newton's method, running one aggregation per iteration."""
    penalty = np.diag([0.0] + [ridge] * (len(terms) - 1))
    coefficients = np.zeros(len(terms))
    gradient_expr = F.array(*(F.sum(F.col("residual") * F.col(term)) for term in terms))
    hessian_expr = F.array(
        *(
            F.sum(F.col("variance") * F.col(term_i) * F.col(term_j))
            for term_i, term_j in combinations_with_replacement(terms, 2)
        )
    )
    expected = F.col("users") * F.col("chance")
    fit_stats = {
        "residual": F.col("churned") - expected,
        "variance": expected * (1 - F.col("chance")),
    }
    for _ in range(_MAX_STEPS):
        logit = sum(
            F.col(term) * weight for term, weight in zip(terms, coefficients.tolist())
        )
        predicted = grouped_counts.withColumn(
            "chance", 1 / (1 + F.exp(-logit))
        ).withColumns(fit_stats)
        gradient, upper_triangle = predicted.agg(gradient_expr, hessian_expr).first()
        hessian = np.zeros_like(penalty)
        hessian[np.triu_indices(len(terms))] = upper_triangle
        hessian += np.triu(hessian, 1).T + penalty
        step = np.linalg.solve(hessian, gradient - penalty @ coefficients)
        coefficients += step
        if np.abs(step).max() < _STEP_TOLERANCE:
            return coefficients
    raise ArithmeticError(f"The regression did not converge in {_MAX_STEPS} steps.")
