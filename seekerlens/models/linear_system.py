"""Restarted GMRES solver for x = Mx + b, where M is a sparse matrix stored as a DataFrame.

Each iteration computes a matrix-vector product with one join. Only dot products, a few dozen
scalars per iteration, are collected to the driver.
"""

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekerlens.plans.lineage import materialize


class NotConvergedError(ArithmeticError):
    """Raised when the residual still exceeds the tolerance at the iteration limit."""


def solve_fixed_point(
    matrix: DataFrame,
    rhs: DataFrame,
    tolerance: float = 1e-13,
    steps_per_cycle: int = 60,
    max_cycles: int = 20,
) -> DataFrame:
    """Return x as ``row, value``, given M as ``row, column, value`` and b as ``row, value``.

    `rhs` holds b and must list every row exactly once. The residual norm, recomputed from x, is at
    most `tolerance` times the norm of x. A row with no path through M to a non-zero entry of b is
    exactly 0.
    """
    matrix = materialize(matrix)
    state = rhs.select("row", F.col("value").alias("b"), F.lit(0.0).alias("x"))
    state = state.withColumn("image", F.lit(0.0))
    for cycle in range(max_cycles + 1):
        residual = F.col("b") - F.col("image")
        residual_norm, x_norm = np.sqrt(
            _collect_sums(state, [residual * residual, F.col("x") * F.col("x")])
        )
        if residual_norm <= tolerance * x_norm:
            return state.select("row", F.col("x").alias("value"))
        if cycle < max_cycles:
            initial_state = state.select(
                "row", "b", "x", F.array(residual / residual_norm).alias("basis")
            )
            atol = tolerance * max(x_norm, residual_norm) / 2
            state = _apply_operator(
                _run_gmres_cycle(
                    initial_state, matrix, residual_norm, atol, steps_per_cycle
                ),
                matrix,
                "x",
            )
    raise NotConvergedError(
        f"The residual is still {residual_norm:.3g} after {max_cycles} cycles."
    )


def _run_gmres_cycle(
    state: DataFrame, matrix: DataFrame, residual_norm: float, atol: float, steps: int
) -> DataFrame:
    """Build a Krylov `basis` from the residual and update x to minimise the residual norm."""
    gram = np.zeros((steps, steps))
    hessenberg = np.zeros((steps + 1, steps))
    for step in range(steps):
        active = slice(step + 1)
        basis_vector = F.col("basis")[step]
        state = _apply_operator(state, matrix, basis_vector)
        operands = (basis_vector, F.col("image"))
        products = [
            F.col("basis")[n] * operand for operand in operands for n in range(step + 1)
        ]
        *dots, squared_norm = _collect_sums(
            state, [*products, F.col("image") * F.col("image")]
        )
        # Rounding errors make the basis lose orthogonality, so project using its Gram matrix.
        gram[step, active] = gram[active, step] = dots[active]
        projection = np.linalg.solve(gram[active, active], dots[step + 1 :])
        orthogonal_norm = np.sqrt(max(squared_norm - projection @ dots[step + 1 :], 0))
        hessenberg[: step + 2, step] = [*projection, orthogonal_norm]

        target = np.r_[residual_norm, np.zeros(step + 1)]
        weights, *_ = np.linalg.lstsq(
            hessenberg[: step + 2, active], target, rcond=None
        )
        residual_estimate = np.linalg.norm(
            target - hessenberg[: step + 2, active] @ weights
        )
        if residual_estimate <= atol or orthogonal_norm**2 <= 1e-12 * squared_norm:
            break
        next_vector = (
            F.col("image") - _linear_combination(projection)
        ) / orthogonal_norm
        state = state.withColumn("basis", F.array_append("basis", next_vector))
    return state.select(
        "row", "b", (F.col("x") + _linear_combination(weights)).alias("x")
    )


def _apply_operator(
    state: DataFrame, matrix: DataFrame, vector: Column | str
) -> DataFrame:
    """Materialize `state` with the `image` column set to v - Mv, where v is `vector`."""
    state = state.withColumn(
        "image", F.col(vector) if isinstance(vector, str) else vector
    )
    product = (
        matrix.join(state.select(F.col("row").alias("column"), "image"), "column")
        .groupBy("row")
        .agg(F.sum(F.col("value") * F.col("image")).alias("product"))
    )
    image = F.col("image") - F.coalesce("product", F.lit(0.0))
    joined = state.join(product, "row", "left")
    return materialize(joined.withColumn("image", image).drop("product"))


def _linear_combination(weights: np.ndarray) -> Column:
    return reduce(
        add, (F.col("basis")[n] * float(weight) for n, weight in enumerate(weights))
    )


def _collect_sums(state: DataFrame, values: list[Column]) -> list[float]:
    return [total or 0.0 for total in state.agg(*map(F.sum, values)).first()]
