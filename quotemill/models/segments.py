"""Coin segmentation by clustering on market metrics, as an alternative to fixed tiers."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    expr,
    lit,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from quotemill.functions import labels
from quotemill.runtime import materialize
from quotemill.schemas import CHANGE_7D, CHANGE_24H
from quotemill.sources.tables import read_table

FEATURES = {
    "size": "ln(market_cap)",
    "turnover": "ln(total_volume) - ln(market_cap)",
    "day": CHANGE_24H,
    "week": CHANGE_7D,
}

_COINS_PER_PARTITION = 100_000


def _standardize_features(coins: DataFrame) -> tuple[DataFrame, int]:
    stat_exprs = [
        struct(avg(name), when(F.min(name) < F.max(name), stddev_pop(name)))
        for name in FEATURES
    ]
    num_coins, *stats = coins.agg(count("*"), *stat_exprs).first()
    scaled = {
        name: (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, stats)
    }
    return coins.withColumns(scaled), num_coins


def cluster_coins(market: DataFrame, num_segments: int = 8) -> DataFrame:
    """Cluster coins by k-means on their standardized size, turnover and recent price changes.

    ``distance`` is the Euclidean distance from a coin to its segment's centroid. Coins with a
    missing feature are excluded.
    """
    features = [expr(formula).alias(name) for name, formula in FEATURES.items()]
    traded = market.filter(
        f"{labels.HAS_PRICE_SQL} AND market_cap > 0 AND total_volume > 0"
    )
    coins, num_coins = _standardize_features(traded.select("id", *features).dropna())
    if not num_coins:
        return coins.selectExpr("id", "0L AS segment", "0D AS distance")
    # K-means initialization samples per partition. Repartition and sort deterministically so the
    # segments do not depend on the input's physical layout.
    num_partitions = math.ceil(num_coins / _COINS_PER_PARTITION)
    partitioned = coins.repartition(num_partitions, "id").sortWithinPartitions("id")
    points = materialize(partitioned).withColumn(
        "features", array_to_vector(array(*FEATURES))
    )
    # The block solver fails if there are fewer distinct coins than segments.
    k_means = KMeans(
        k=num_segments,
        seed=0,
        maxIter=50,
        tol=0.001,
        solver="row",
        predictionCol="segment",
    )
    clustered = k_means.fit(points).transform(points)
    centroids = clustered.groupBy("segment").agg(
        array(*map(avg, FEATURES)).alias("mean")
    )
    squared_diffs = [
        (col(name) - col("mean")[i]) ** 2 for i, name in enumerate(FEATURES)
    ]
    return clustered.join(broadcast(centroids), "segment").select(
        "id", col("segment").cast("long"), sqrt(sum(squared_diffs)).alias("distance")
    )


def run_coin_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `cluster_coins` on the tables in ``data_dir``."""
    return cluster_coins(read_table(spark, data_dir, "market_data"))
