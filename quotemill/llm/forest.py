"""Random forest (Breiman, 2001) training and inference using only DataFrame functions.

All trees are trained together, level by level. One aggregation computes the label histograms of
every frontier node, and splits are chosen from them. Histogram size depends on the forest's shape
and the feature ranges, not on the number of examples. For inference, the forest is encoded as an
array literal and traversed by a column expression.
"""

import math
import random
from collections import defaultdict
from dataclasses import asdict, dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    transform,
)

from quotemill.functions.folds import constant_array, count_up_to, bind_once
from quotemill.llm.corpus import uniform
from quotemill.runtime import materialize

TREES = 32
MAX_DEPTH = 8

_NODE_TYPE = "struct<share double, feature int, threshold int, low int>"
# Poisson(1) CDF: the probability that a bootstrap samples an example at most 0, 1, 2, ... times.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))

# (feature value, positive weight, total weight) tuples, sorted by value.
Histogram = list[tuple[int, int, int]]


@dataclass
class Node:
    """A tree node and its positive rate. Values <= ``threshold`` go to the left child, ``low``."""

    share: float = 0.0
    feature: int | None = None
    threshold: int | None = None
    low: int | None = None


@dataclass
class RandomForest:
    """A forest stored as a flat list of nodes, with roots first and siblings adjacent."""

    trees: int
    nodes: list[Node]
    depth: int = 0

    def probability(self, features: Column) -> Column:
        """Predict the positive-class probability as the mean leaf positive rate across trees."""
        node_probs = constant_array([node.share for node in self.nodes], "double")
        roots = sequence(lit(0), lit(self.trees - 1))

        def sum_predictions(values: Column) -> Column:
            tree_probs = transform(
                roots, lambda root: get(node_probs, self.leaf(values, root))
            )
            return aggregate(tree_probs, lit(0.0), lambda acc, prob: acc + prob)

        return bind_once(features, sum_predictions) / self.trees

    def leaf(self, features: Column, root: Column) -> Column:
        """Traverse the tree from ``root`` and return the index of the leaf for these features."""
        nodes = constant_array([asdict(node) for node in self.nodes], _NODE_TYPE)

        def select_child(node: Column) -> Column:
            return node.low + (get(features, node.feature) > node.threshold).cast("int")

        def descend(node_id: Column, _: Column) -> Column:
            return coalesce(bind_once(get(nodes, node_id), select_child), node_id)

        return aggregate(array_repeat(lit(0), self.depth), root, descend)


def train_forest(
    examples: DataFrame, trees: int = TREES, max_depth: int = MAX_DEPTH, seed: int = 0
) -> RandomForest:
    """Train a forest to predict a boolean ``label`` from ``features``.

    ``features`` must be an array of small, non-null integers. Each tree's bootstrap sample is
    drawn by hashing the ``example`` column, which identifies each example.
    """
    random_value = uniform(seed, "example", "root")
    weight = count_up_to(
        constant_array(_POISSON_CDF, "double"), len(_POISSON_CDF), random_value
    )
    samples = materialize(
        examples.withColumn("root", explode(sequence(lit(0), lit(trees - 1))))
        .withColumn("weight", weight)
        .filter("weight > 0")
        .groupBy("root", "features")
        .agg(
            F.sum(col("weight") * col("label").cast("int")).alias("positive"),
            F.sum("weight").alias("weight"),
        )
    ).coalesce(examples.sparkSession.sparkContext.defaultParallelism)
    forest = RandomForest(trees, [Node() for _ in range(trees)])
    rng = random.Random(seed)
    frontier_start = 0
    while forest.depth < max_depth and frontier_start < len(forest.nodes):
        histograms = _compute_histograms(samples, forest, frontier_start)
        frontier_start = len(forest.nodes)
        for node_id, feature_histograms in histograms.items():
            _split_node(forest, forest.nodes[node_id], feature_histograms, rng)
        forest.depth += 1
    return forest


def _compute_histograms(
    samples: DataFrame, forest: RandomForest, frontier_start: int
) -> dict[int, dict[int, Histogram]]:
    assignments = samples.withColumn("node", forest.leaf(col("features"), col("root")))
    bins = (
        assignments.filter(col("node") >= frontier_start)
        .select(
            "node",
            posexplode("features").alias("feature", "value"),
            "positive",
            "weight",
        )
        .groupBy("node", "feature", "value")
        .sum("positive", "weight")
    )
    histograms = defaultdict(lambda: defaultdict(list))
    for node_id, feature, *bin_stats in sorted(bins.collect()):
        histograms[node_id][feature].append(tuple(bin_stats))
    return histograms


def _split_node(
    forest: RandomForest,
    node: Node,
    histograms: dict[int, Histogram],
    rng: random.Random,
) -> None:
    """Split an impure node, minimizing Gini impurity over a sample of its non-constant features."""
    _, positive, weight = map(sum, zip(*histograms[0]))
    node.share = positive / weight
    splittable = [feature for feature, bins in histograms.items() if len(bins) > 1]
    if not splittable or positive in (0, weight):
        return
    candidates = []
    for feature in rng.sample(
        splittable, min(math.isqrt(len(histograms)) + 1, len(splittable))
    ):
        left_positive = left_weight = 0
        for (value, bin_positive, bin_weight), next_bin in zip(
            histograms[feature], histograms[feature][1:]
        ):
            left_positive = left_positive + bin_positive
            left_weight = left_weight + bin_weight
            child_stats = [
                (left_positive, left_weight),
                (positive - left_positive, weight - left_weight),
            ]
            impurity = sum(pos * (total - pos) / total for pos, total in child_stats)
            candidates.append(
                (impurity, feature, (value + next_bin[0]) // 2, child_stats)
            )
    _, node.feature, node.threshold, child_stats = min(candidates)
    node.low = len(forest.nodes)
    forest.nodes += [Node(pos / total) for pos, total in child_stats]
