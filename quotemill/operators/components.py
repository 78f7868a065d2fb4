"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into the lowest-hash node among itself and its neighbours. This
removes a constant fraction of the nodes regardless of graph topology, so even a long chain needs
only a logarithmic number of iterations, each over fewer edges than the last.
"""

from contextlib import ExitStack
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from quotemill.operators.skew import HotKeys
from quotemill.runtime import materialize, staged


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with a representative node as ``component``."""
    directed_edges = edge_list.toDF("node", "other")
    remaining = directed_edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    merges = []
    with ExitStack() as stack:
        for seed in count():
            # A checkpoint would inherit the size estimate of its joins, which is cubed on every
            # iteration until query planning stalls. A staged table has accurate size statistics.
            edges = stack.enter_context(staged(remaining))
            if merges and edges.isEmpty():
                break
            merges.append(materialize(_select_merge_targets(edges, seed)))
            remaining = _contract_edges(edges, merges[-1])
    # Resolve merges in reverse order to join the small, later mappings before the large ones.
    labels = merges.pop()
    while merges:
        labels = _resolve_merge_targets(merges.pop(), labels)
    return labels.toDF("node", "component")


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    node, neighbor = (
        struct(
            xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("target")
        )
        for endpoint in ("node", "other")
    )
    return edges.groupBy("node").agg(
        F.min(least(node, neighbor)).target.alias("target")
    )


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Relabel both endpoints of each edge. Edges are stored both ways, so swapping them is safe."""
    hot_keys = HotKeys.of(edges, "node")
    half_mapped = hot_keys.join(edges, targets).selectExpr(
        "other AS node", "target AS other"
    )
    mapped = hot_keys.join(half_mapped.distinct(), targets).selectExpr(
        "target AS node", "other"
    )
    return mapped.filter("node != other").distinct()


def _resolve_merge_targets(targets: DataFrame, labels: DataFrame) -> DataFrame:
    final_labels = labels.toDF("target", "final")
    resolved = HotKeys.of(targets, "target").join(targets, final_labels, how="left")
    return resolved.select("node", coalesce("final", "target").alias("target"))
