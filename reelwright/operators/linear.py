"""Solve the large sparse linear systems that arise when nodes are coupled through shared groups."""

import itertools
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.operators.row_blocks import Block, row_blocks
from reelwright.operators.skew import HotKeys, union_with_group_aggregates
from reelwright.scratch import cached, checkpoint_with_metrics, release
from reelwright.session import register_pickle_by_value

register_pickle_by_value(__name__)

logger = logging.getLogger(__name__)

MAX_SOLVER_ITERATIONS = 1000
# Maximum node values (16 bytes each) to broadcast across all iterations. Later iterations shuffle them instead.
MAX_BROADCAST_NODES = 2_000_000

_STATE_COLUMNS = ("diagonal", "solution", "residual", "direction")


def _compute_block_terms(block: Block) -> pa.Table:
    directions = block.columns["direction"].to_numpy()[block.column_of]
    terms = block.cells["weight"].to_numpy() * (
        directions - np.bincount(block.row_of, directions)[block.row_of]
    )
    return pa.table(
        {"node": block.columns["node"], "effect": np.bincount(block.column_of, terms)}
    )


@contextmanager
def _off_diagonal_operator(
    members: DataFrame, n_nodes: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that computes the off-diagonal terms (`effect`) of the matrix product with `direction`."""
    regular_members, hot_members = HotKeys(members, ["group"]).split(members)
    group_aggregates = {"group_sum": F.sum("direction")}
    call_counter = itertools.count(1)
    term = (F.col("weight") * (F.col("direction") - F.col("group_sum"))).alias("effect")
    schema = members.select("node", F.lit(None).cast("double").alias("effect")).schema

    def compute_terms(state: DataFrame) -> DataFrame:
        directions = state.select("node", "direction")
        if next(call_counter) * n_nodes <= MAX_BROADCAST_NODES:
            directions = F.broadcast(directions)
            joined = blocks.cells.join(directions, "node")
            regular_terms = union_with_group_aggregates(
                joined, None, ["block", "group"], group_aggregates
            ).select("node", term)
        else:
            regular_terms = blocks.apply(_compute_block_terms, schema, directions)
            directions = directions.hint("merge")
        if hot_members is None:
            return regular_terms
        joined = hot_members.join(directions, "node")
        group_sums = joined.groupBy("group").agg(F.sum("direction").alias("group_sum"))
        return regular_terms.union(
            joined.join(F.broadcast(group_sums), "group").select("node", term)
        )

    # The blocks are stored in group order, so neither join strategy shuffles or sorts their rows again.
    with row_blocks(regular_members, "group", "node") as blocks:
        yield compute_terms


def solve_linear_system(
    equations: DataFrame, members: DataFrame, tolerance: float
) -> DataFrame:
    """Solve a symmetric positive definite system for x and add it to `equations` as `solution`.

    `equations` has one row per `node`, with `diagonal` and `constant`. `members` lists each `group`'s
    nodes with the group's `weight`, and should be materialized. For every node,

        diagonal * x - sum over its groups of weight * (x summed over the other members) = constant.

    A group of n members takes n rows rather than n * n. Uses the conjugate gradient method with a
    Jacobi (diagonal) preconditioner and one Spark job per iteration. It converges when
    abs(residual / diagonal) is at most `tolerance` for every node.
    """
    residual, direction, effect, diagonal = map(
        F.col, ("residual", "direction", "effect", "diagonal")
    )
    metric_exprs = {
        "rr": F.sum(residual * residual / diagonal),
        "re": F.sum(residual * effect / diagonal),
        "ee": F.sum(effect * effect / diagonal),
        "de": F.sum(direction * effect),
        "worst": F.zeroifnull(F.max(F.abs(residual / diagonal))),
    }
    diagonal_terms = ["node", *_STATE_COLUMNS, (diagonal * direction).alias("effect")]
    node_aggregates = [
        *(F.max(name).alias(name) for name in _STATE_COLUMNS),
        F.sum(effect).alias("effect"),
    ]

    zero = F.lit(0.0)
    state = equations.select("node", "diagonal", zero, "constant", zero, zero).toDF(
        "node", *_STATE_COLUMNS, "effect"
    )
    step_size = momentum = 0.0
    with _off_diagonal_operator(
        members, n_nodes=equations.count()
    ) as compute_off_diagonal_terms:
        for iteration in range(MAX_SOLVER_ITERATIONS):
            new_residual = residual - step_size * effect
            updates = {
                "solution": F.col("solution") + step_size * direction,
                "residual": new_residual,
            }
            updated_state = state.withColumns(
                {**updates, "direction": new_residual / diagonal + momentum * direction}
            )
            terms = updated_state.select(diagonal_terms).unionByName(
                compute_off_diagonal_terms(updated_state), allowMissingColumns=True
            )
            previous_state = state
            state, metrics = checkpoint_with_metrics(
                terms.groupBy("node").agg(*node_aggregates), **metric_exprs
            )
            release(previous_state)

            logger.debug("Step %d: largest correction %s", iteration, metrics["worst"])
            step_size = metrics["rr"] / metrics["de"] if metrics["de"] else 0.0
            if metrics["worst"] <= tolerance:
                solution = F.col("solution") + step_size * direction
                return equations.join(
                    state.select("node", solution.alias("solution")), "node"
                )
            # Derive the next residual norm from this iteration's metrics to avoid a second job.
            momentum = (
                metrics["rr"]
                - 2 * step_size * metrics["re"]
                + step_size**2 * metrics["ee"]
            ) / metrics["rr"]
    raise RuntimeError(
        f"The system was not solved in {MAX_SOLVER_ITERATIONS} steps; it may not be positive definite."
    )
