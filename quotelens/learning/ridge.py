"""Conjugate gradient solver for the normal equations of a sparse ridge regression.

The system is passed as two DataFrames. ``unknowns`` holds each ``node``, its ``diagonal`` entry and
its right-hand side ``rhs``; ``couplings`` holds the off-diagonal entries as ``node, other, weight``,
in both directions. The penalty is a lower bound on the eigenvalues, so the residual norm divided
by the penalty bounds the error of every unknown. That bound is the stopping criterion.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.operators.joins import join_skewed
from quotelens.sources.scratch import IterationCheckpointer

# Systems up to this size are solved on the driver, as in MLlib's normal-equation solver.
MAX_LOCAL_BYTES = 64 * 2**20

TOLERANCE = 1e-7
MAX_ITERATIONS = 10_000

_ENTRY_OVERHEAD_BYTES = 32


def solve(
    unknowns: DataFrame,
    couplings: DataFrame,
    penalty: float,
    max_local_bytes: int = MAX_LOCAL_BYTES,
) -> DataFrame:
    """Solve for ``node, value`` to within ``TOLERANCE``; every node must appear in ``couplings``."""
    entry_bytes = (
        F.octet_length("node") + F.octet_length("other") + _ENTRY_OVERHEAD_BYTES
    )
    total_bytes = couplings.agg(F.sum(entry_bytes)).first()[0] or 0
    solver = _solve_in_memory if total_bytes <= max_local_bytes else _solve_distributed
    return solver(unknowns, couplings, TOLERANCE * penalty)


def _solve_in_memory(
    unknowns: DataFrame, couplings: DataFrame, goal: float
) -> DataFrame:
    nodes = unknowns.select("node", "diagonal", "rhs").toArrow()
    entries = couplings.toArrow()
    row_idx, col_idx = (
        pc.index_in(entries[key], nodes["node"]).to_numpy() for key in ("node", "other")
    )
    diagonal = nodes["diagonal"].to_numpy()
    weight = entries["weight"].to_numpy()

    residual = nodes["rhs"].to_numpy()
    value = np.zeros_like(residual)
    direction = residual / diagonal
    for _ in range(MAX_ITERATIONS):
        if np.linalg.norm(residual) <= goal:
            solution = pa.table({"node": nodes["node"], "value": value})
            return unknowns.sparkSession.createDataFrame(solution)
        off_diagonal_sums = np.bincount(
            row_idx, weight * direction[col_idx], minlength=len(value)
        )
        direction_matvec = diagonal * direction + off_diagonal_sums
        rho = residual @ (residual / diagonal)
        alpha = rho / (direction @ direction_matvec)
        value = value + alpha * direction
        residual = residual - alpha * direction_matvec
        direction = (
            residual / diagonal + residual @ (residual / diagonal) / rho * direction
        )
    raise ArithmeticError(f"no convergence in {MAX_ITERATIONS} iterations")


def _solve_distributed(
    unknowns: DataFrame, couplings: DataFrame, goal: float
) -> DataFrame:
    """Run the Chronopoulos-Gear (1989) variant: one checkpoint and one global reduction per iteration."""
    zeros = dict.fromkeys(("value", "direction", "image"), F.lit(0.0))
    state = unknowns.select(
        "node", "diagonal", F.col("rhs").alias("residual")
    ).withColumns(zeros)
    residual = F.col("residual")
    matvec = F.col("residual") + F.col("coupled")
    preconditioned = residual / F.col("diagonal")
    prev_rho, alpha = float("inf"), 1.0
    checkpointer = IterationCheckpointer("ridge")
    for _ in range(MAX_ITERATIONS):
        neighbor_values = state.select(
            F.col("node").alias("other"), preconditioned.alias("scaled")
        )
        entries_by_node = join_skewed(couplings, neighbor_values, ["other"]).groupBy(
            "node"
        )
        off_diagonal_sums = entries_by_node.agg(
            F.sum(F.col("weight") * F.col("scaled")).alias("coupled")
        )
        state = checkpointer.stage(state.join(off_diagonal_sums, "node"))
        residual_norm, rho, curvature = state.agg(
            F.sqrt(F.sum(residual * residual)),
            F.sum(residual * preconditioned),
            F.sum(matvec * preconditioned),
        ).first()
        if residual_norm <= goal:
            return state.select("node", "value")
        beta = rho / prev_rho
        prev_rho = rho
        alpha = rho / (curvature - beta * rho / alpha)
        direction = preconditioned + beta * F.col("direction")
        direction_matvec = matvec + beta * F.col("image")
        state = state.withColumns(
            {
                "direction": direction,
                "image": direction_matvec,
                "value": F.col("value") + alpha * direction,
                "residual": residual - alpha * direction_matvec,
            }
        ).drop("coupled")
    raise ArithmeticError(f"no convergence in {MAX_ITERATIONS} iterations")
