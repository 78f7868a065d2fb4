"""Pairwise correlation and similarity search on daily coin returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove, size

from quotemill.functions import labels
from quotemill.operators.skew import KeySet
from quotemill.operators.vectors import correlation_matrix, find_similar_pairs
from quotemill.plans.records import build_return_vectors
from quotemill.sources.tables import read_table


def return_correlations(
    polls: DataFrame, market: DataFrame, min_days: int = 10
) -> DataFrame:
    """Correlate daily returns for each coin pair in the universe over their overlapping days."""
    universe = KeySet(market.filter(labels.in_universe_sql()), "id")
    vectors = build_return_vectors(universe.within(polls))
    return correlation_matrix(vectors, min_days).withColumnRenamed(
        "overlap", "paired_days"
    )


def approx_similar_coins(
    polls: DataFrame, threshold: float = 0.95, min_nonzero: int = 20
) -> DataFrame:
    """Find pairs of coins with near-identical returns, such as a coin and its wrapped token.

    Only coins with at least ``min_nonzero`` nonzero daily returns are compared. The search may miss
    a few pairs, but reported similarities are exact.
    """
    num_nonzero = size(array_remove("vector.value", 0.0))
    return find_similar_pairs(
        build_return_vectors(polls).filter(num_nonzero >= min_nonzero), threshold
    )


def run_return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `return_correlations` on the tables in ``data_dir``."""
    polls = read_table(spark, data_dir, "market_polls")
    return return_correlations(polls, read_table(spark, data_dir, "market_data"))


def run_approx_similar_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `approx_similar_coins` on the tables in ``data_dir``."""
    return approx_similar_coins(read_table(spark, data_dir, "market_polls"))
