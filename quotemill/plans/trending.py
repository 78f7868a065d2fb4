"""Forward return, co-occurrence and centrality analyses of the trending list history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from quotemill.functions.numbers import percent_change
from quotemill.functions.times import poll_date
from quotemill.operators.baskets import Baskets
from quotemill.operators.centrality import basket_pagerank
from quotemill.operators.components import connected_components
from quotemill.operators.quantiles import exact_quantiles
from quotemill.operators.skew import HotKeys
from quotemill.plans.records import get_daily_closes, lead_days
from quotemill.runtime import materialize
from quotemill.sources.tables import read_table


def trending_forward_returns(
    trending: DataFrame, polls: DataFrame, horizons: tuple[int, ...] = (1, 7)
) -> DataFrame:
    """Aggregate forward returns of trending coins by best daily rank and horizon in days."""
    events = (
        trending.filter(col("id").isNotNull())
        .groupBy("id", poll_date())
        .agg(F.min("rank").alias("best_rank"))
    )
    close = col("close_price")
    changes = {
        f"in_{n}": percent_change(lead_days(close, n, "id"), close) for n in horizons
    }
    by_horizon = [
        struct(lit(n).cast("long").alias("horizon_days"), col(name).alias("change"))
        for n, name in zip(horizons, changes)
    ]
    forward_returns = materialize(
        events.join(
            get_daily_closes(polls).withColumns(changes), ["id", "poll_date"], "left"
        ).select("best_rank", inline(array(*by_horizon)))
    )
    keys = ["best_rank", "horizon_days"]
    counts = forward_returns.groupBy(*keys).agg(
        count("*").alias("event_count"),
        count("change").alias("measured"),
        count_if(col("change") > 0).alias("risers"),
    )
    medians = exact_quantiles(
        forward_returns, keys, "change", {"median_change_pct": 0.5}
    )
    return counts.join(medians, keys, "left")


def trending_pairs(trending: DataFrame, min_support: int = 2) -> DataFrame:
    """Find coin pairs that co-occur in at least ``min_support`` lists, with their ``lift``."""
    total_lists = (
        trending.filter(col("id").isNotNull()).agg(count_distinct("load_id")).scalar()
    )
    support_product = col("baskets_a").cast("double") * col("baskets_b")
    pairs = Baskets(trending, "load_id", "id").frequent_pairs(min_support)
    return pairs.select(
        col("item_a").alias("id_a"),
        col("item_b").alias("id_b"),
        col("shared").alias("lists_together"),
        col("baskets_a").alias("lists_a"),
        col("baskets_b").alias("lists_b"),
        (col("shared").cast("double") * total_lists / support_product).alias("lift"),
    )


def co_trending_groups(
    trending: DataFrame, min_support: int = 3, jaccard_divisor: int = 3
) -> DataFrame:
    """Group co-trending coins into connected components, each labelled with its smallest id.

    Two coins share an edge if they co-occur in at least ``min_support`` lists and their sets of
    lists have a Jaccard similarity of at least ``1 / jaccard_divisor``.
    """
    baskets = Baskets(trending, "load_id", "id")
    edges, nodes = baskets.links(
        min_support, lambda overlap, union: jaccard_divisor * overlap >= union
    )
    members = materialize(
        nodes.withColumnRenamed("item", "id")
        .join(connected_components(edges).withColumnRenamed("node", "id"), "id", "left")
        .withColumn("component", coalesce("component", "id"))
    )
    groups = members.groupBy("component").agg(
        F.min("id").alias("group_id"), count("*").alias("group_size")
    )
    grouped = HotKeys.of(members, "component").join(members, groups)
    return grouped.select("id", "group_id", "group_size", "links")


def trending_influence(trending: DataFrame) -> DataFrame:
    """Score each coin's centrality in the co-occurrence graph using weighted PageRank."""
    baskets = Baskets(trending, "load_id", "id")
    scores = baskets.partner_counts().join(basket_pagerank(baskets), "item")
    return scores.select(
        col("item").alias("id"), "partners", col("score").alias("influence")
    )


def run_trending_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `trending_forward_returns` on the tables in ``data_dir``."""
    trending = read_table(spark, data_dir, "trending_polls")
    return trending_forward_returns(
        trending, read_table(spark, data_dir, "market_polls")
    )


def run_trending_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `trending_pairs` on the tables in ``data_dir``."""
    return trending_pairs(read_table(spark, data_dir, "trending_polls"))


def run_co_trending_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `co_trending_groups` on the tables in ``data_dir``."""
    return co_trending_groups(read_table(spark, data_dir, "trending_polls"))


def run_trending_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `trending_influence` on the tables in ``data_dir``."""
    return trending_influence(read_table(spark, data_dir, "trending_polls"))
