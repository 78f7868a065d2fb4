"""Weighted PageRank of items, where an edge's weight is the number of baskets two items share.

Edges are never materialized: an item's incoming contribution is the sum over its baskets minus its
own contributions. Since the weights are symmetric, the scores divided by each item's weighted
degree solve a symmetric positive definite system. The conjugate gradient variant of Chronopoulos
and Gear (1989), with one reduction per step, solves it in far fewer passes than power iteration.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from quotemill.operators.baskets import Baskets
from quotemill.operators.skew import HotKeys, choose_num_partitions
from quotemill.runtime import cached, materialize, with_fixed_partitions

MAX_STEPS = 200

_ENTRIES_PER_TASK = 50_000
_SCALED_RESIDUAL = "residual / weight"


def basket_pagerank(
    baskets: Baskets, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return the PageRank ``score`` of each item that co-occurs with another; scores sum to 1.

    The relative error of every score is at most ``tolerance``.
    """
    num_tasks = baskets.entries.count() / _ENTRIES_PER_TASK
    num_partitions = choose_num_partitions(baskets.entries.sparkSession, num_tasks)
    entries = with_fixed_partitions(baskets.entries.filter("size > 1"), num_partitions)
    items = entries.groupBy("item").agg(
        count("*").alias("baskets"), F.sum(col("size") - 1).alias("weight")
    )
    num_items, total_weight = items.selectExpr("count(*)", "sum(weight)").first()
    if not num_items:
        return items.select("item", lit(0.0).alias("score"))

    def partition_entries(hot_keys: HotKeys) -> DataFrame:
        salted = hot_keys.scatter(entries.drop("size")).repartition(
            num_partitions, *hot_keys.join_columns
        )
        return salted.sortWithinPartitions(*hot_keys.join_columns)

    def propagate(
        amounts: DataFrame, edges: DataFrame, hot_keys: HotKeys, key: str
    ) -> DataFrame:
        joined = edges.join(hot_keys.replicate(amounts), hot_keys.join_columns)
        return joined.groupBy(key).agg(F.sum("amount").alias("amount"))

    # Partition and sort the entries once for both joins, so each iteration shuffles only vectors.
    with (
        cached(partition_entries(baskets.hot_items)) as by_item,
        cached(partition_entries(baskets.hot_baskets)) as by_basket,
    ):

        def apply_matrix(state: DataFrame) -> DataFrame:
            amounts = state.selectExpr("item", f"{_SCALED_RESIDUAL} AS amount")
            basket_totals = propagate(amounts, by_item, baskets.hot_items, key="basket")
            item_totals = propagate(
                basket_totals, by_basket, baskets.hot_baskets, key="item"
            )
            product = f"residual - {damping}D * (amount - baskets * {_SCALED_RESIDUAL}) AS image"
            return state.join(item_totals, "item").selectExpr(*state.columns, product)

        # Initialize scores in proportion to weighted degree, the exact solution without damping.
        teleport_prob = (1 - damping) / num_items
        initial_state = items.withColumns(
            {
                "solution": lit(1 / total_weight),
                "residual": teleport_prob
                - (1 - damping) * col("weight") / total_weight,
            }
        )
        # The inverse of the system matrix is non-negative, so bounding the residuals relative to
        # the right-hand side gives the same bound on every score's relative error.
        solved = _solve_conjugate_gradient(
            initial_state, apply_matrix, tolerance * teleport_prob
        )
    return solved.selectExpr("item", "solution * weight AS score")


def _solve_conjugate_gradient(
    state: DataFrame,
    apply_matrix: Callable[[DataFrame], DataFrame],
    residual_tolerance: float,
) -> DataFrame:
    """Solve for ``solution``; ``apply_matrix`` adds ``image``, the matrix times scaled residual."""
    state = state.withColumns({"direction": lit(0.0), "direction_image": lit(0.0)})
    prev_rho, alpha = math.inf, 1.0
    for _ in range(MAX_STEPS):
        state = materialize(apply_matrix(state))
        max_residual, rho, curvature = state.selectExpr(
            "max(abs(residual))",
            f"sum(residual * {_SCALED_RESIDUAL})",
            f"sum(image * {_SCALED_RESIDUAL})",
        ).first()
        if max_residual <= residual_tolerance:
            return state
        beta = rho / prev_rho
        alpha = rho / (curvature - beta * rho / alpha)
        prev_rho = rho
        direction = f"({_SCALED_RESIDUAL} + {beta}D * direction)"
        direction_image = f"(image + {beta}D * direction_image)"
        updates = {
            "direction": direction,
            "direction_image": direction_image,
            "solution": f"solution + {alpha}D * {direction}",
            "residual": f"residual - {alpha}D * {direction_image}",
        }
        state = state.withColumns({name: expr(sql) for name, sql in updates.items()})
        state = state.drop("image")
    raise ArithmeticError(f"PageRank did not converge in {MAX_STEPS} steps")
