"""Fixed-point solver for x = step(x), where the vector x is distributed across the rows of a DataFrame.

Uses Anderson acceleration (Walker and Ni, SIAM J. Numer. Anal. 49, 2011): the next iterate is the weighted
combination of recent results that minimizes the combined residual. This takes a fraction of the passes that
plain fixed-point iteration needs, and only a few dot products per pass are collected to the driver.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.staging import IterationStager, stage

_HISTORY_SIZE = 10


def solve_fixed_point(
    initial_df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_passes: int = 500,
) -> DataFrame:
    """Return `initial_df` with its `value` column set to the fixed point of `step`.

    `step` must add a `next` column and preserve all input columns. The iteration converges when no value
    changes by more than `tolerance`, which is a relative tolerance for magnitudes above 1.
    """
    # The history is rewritten on every pass. It stores only differences, so single precision is sufficient.
    empty_history = F.array().cast("array<float>")
    state_df = initial_df.withColumns(
        {
            "_result": F.col("value"),
            "_offsets": empty_history,
            "_residuals": empty_history,
        }
    )
    gram_matrix, stager = np.zeros((0, 0)), IterationStager(initial_df.sparkSession)
    for _ in range(max_passes):
        history_length = min(len(gram_matrix) + 1, _HISTORY_SIZE)
        offset_exprs = [
            "0F",
            *(
                f"float(_offsets[{lag}] + (_result - next))"
                for lag in range(history_length - 1)
            ),
        ]
        with stager.next():
            next_state_df = step(state_df).selectExpr(
                *(f"`{name}`" for name in initial_df.columns),
                "next _result",
                f"array({', '.join(offset_exprs)}) _offsets",
                f"slice(concat(array(float(next - value)), _residuals), 1, {history_length}) _residuals",
            )
            state_df = stage(next_state_df)
        max_change, *dot_products = state_df.selectExpr(
            "max(abs(_result - value) / greatest(abs(_result), 1))",
            *(
                f"sum(double(_residuals[0]) * _residuals[{lag}])"
                for lag in range(history_length)
            ),
        ).first()
        if max_change is None or max_change <= tolerance:
            return state_df.withColumn("value", F.col("_result")).select(
                initial_df.columns
            )

        gram_matrix = np.pad(gram_matrix, (1, 0))[:history_length, :history_length]
        gram_matrix[0, :] = gram_matrix[:, 0] = dot_products
        correction_expr = " + ".join(
            f"{weight:.17e} * _offsets[{lag}]"
            for lag, weight in enumerate(_mixing_weights(gram_matrix))
        )
        state_df = state_df.withColumn(
            "value", F.col("_result") + F.expr(correction_expr)
        )
    raise RuntimeError(f"no fixed point within {tolerance} after {max_passes} passes")


def _mixing_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return weights that sum to 1 and minimize the norm of the combined residuals, given their Gram matrix."""
    scale = 1 / np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix * np.outer(scale, scale) + 1e-10 * np.eye(len(gram_matrix))
    weights = scale * np.linalg.solve(cosines, scale)
    return weights / weights.sum()
