"""Reports on the current state of the market."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    desc_nulls_first,
    explode,
    lit,
    when,
)

from quotemill.functions import labels
from quotemill.operators.quantiles import exact_quantiles
from quotemill.operators.series import SlicedSeries, row_number
from quotemill.plans import views
from quotemill.schemas import CHANGE_7D, CHANGE_24H
from quotemill.sources.tables import read_table

SUBTOTAL_LABEL = "All"
# Rank column names, in performance category order.
RANK_COLUMNS = ("rank_gainer_24h", "rank_loser_24h", "rank_gainer_7d", "rank_loser_7d")


def _rank_top_n(df: DataFrame, order: Column, length: int, *columns: str) -> DataFrame:
    """Select the top ``length`` rows without a full sort, then rank only those rows."""
    rank = F.row_number().over(Window.orderBy(order, "id")).cast("long")
    return (
        df.orderBy(order, "id")
        .limit(length)
        .select(rank.alias("sort_position"), *columns)
    )


def top_by_market_cap(market: DataFrame, length: int = 10) -> DataFrame:
    """Return the raw table's top coins by market cap rank, including unpriced and stale coins."""
    columns = ("market_cap_rank", "name", "symbol", "current_price", "market_cap")
    return _rank_top_n(market, asc_nulls_last("market_cap_rank"), length, *columns)


def top_gainers(performers: DataFrame, length: int = 5) -> DataFrame:
    """Return the top 24-hour gainers from the top performers view, ranked by rounded change."""
    gainers = performers.filter(col("performance_category") == views.TOP_GAINER_24H)
    columns = (
        "name",
        "symbol",
        "current_price",
        "change_24h_pct",
        "performance_category",
    )
    return _rank_top_n(gainers, desc_nulls_first("change_24h_pct"), length, *columns)


def overview_headline(overview: DataFrame) -> DataFrame:
    """Select the market overview's key metrics. The median is pruned and never computed."""
    return overview.select(
        "total_coins",
        "total_market_cap",
        "btc_dominance_pct",
        "eth_dominance_pct",
        "market_data_updated",
    )


def change_ranks(market: DataFrame) -> DataFrame:
    """Rank every priced coin as a gainer and as a loser over 24 hours and 7 days.

    Ordering matches the top performers view: null changes sort highest and ties are broken by id.
    """
    entries = market.filter(labels.HAS_PRICE_SQL).selectExpr(
        "id",
        f"{CHANGE_24H} AS change_24h",
        f"{CHANGE_7D} AS change_7d",
        views.category_entries_sql(),
    )
    ranked = SlicedSeries(entries, ["category_no"], ["standing", "id"]).scan(
        entries, place=row_number()
    )
    return ranked.groupBy("id", "change_24h", "change_7d").agg(
        *[
            F.max(when(col("category_no") == category_no, col("place"))).alias(name)
            for category_no, name in enumerate(RANK_COLUMNS)
        ]
    )


def tier_movement_breakdown(market: DataFrame) -> DataFrame:
    """Aggregate priced coins by market tier and price movement, with subtotals labelled "All"."""
    keys = ["market_tier", "price_movement_24h"]
    coins = (
        market.filter(labels.HAS_PRICE_SQL)
        .withColumn(
            "market_tier", explode(array(labels.market_tier(), lit(SUBTOTAL_LABEL)))
        )
        .withColumn(
            "price_movement_24h",
            explode(array(labels.price_movement(), lit(SUBTOTAL_LABEL))),
        )
    )
    totals = coins.groupBy(*keys).agg(
        count("*").alias("coins"),
        F.sum("market_cap").alias("total_market_cap"),
        F.sum("total_volume").alias("total_volume_24h"),
    )
    medians = exact_quantiles(
        coins, keys, CHANGE_24H, {"median_change_24h": 0.5}, few_groups=True
    )
    return totals.join(medians, keys, "left")


def run_top_by_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `top_by_market_cap` on the tables in ``data_dir``."""
    return top_by_market_cap(read_table(spark, data_dir, "market_data"))


def run_top_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `top_gainers` on the tables in ``data_dir``."""
    return top_gainers(views.run_top_performers(spark, data_dir))


def run_overview_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `overview_headline` on the tables in ``data_dir``."""
    return overview_headline(views.run_market_overview(spark, data_dir))


def run_change_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `change_ranks` on the tables in ``data_dir``."""
    return change_ranks(read_table(spark, data_dir, "market_data"))


def run_tier_movement_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `tier_movement_breakdown` on the tables in ``data_dir``."""
    return tier_movement_breakdown(read_table(spark, data_dir, "market_data"))
