"""Data quality checks for a refresh: ingestion row counts, view status and price freshness."""

import logging
from collections.abc import Collection, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from quotemill.plans import catalog, views
from quotemill.runtime import run_in_parallel, create_small_dataframe
from quotemill.sources.tables import read_stored_tables, read_table

logger = logging.getLogger(__name__)


class CheckFailed(RuntimeError):
    """Raised when a required data quality check fails."""


def aggregate_per_table(
    tables: Mapping[str, DataFrame], name_column: str, *aggregations: Column
) -> DataFrame:
    """Return one row of aggregates per table or view, with its name in ``name_column``."""
    aggregated_dfs = (
        df.select(lit(name).alias(name_column), *aggregations)
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, aggregated_dfs)


def check_ingestion(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per stored table. Only an empty coin table fails, since every view needs it."""
    counts = aggregate_per_table(tables, "table_name", count("*").alias("row_count"))
    return counts.withColumn(
        "passed", expr("row_count > 0 OR table_name != 'market_data'")
    )


def failed_tables(tables: Mapping[str, DataFrame]) -> list[str]:
    """Return the names of the tables that fail `check_ingestion`."""
    return [
        row.table_name for row in check_ingestion(tables).filter("NOT passed").collect()
    ]


def require_ingestion(tables: Mapping[str, DataFrame]) -> None:
    """Raise `CheckFailed` if any table fails `check_ingestion`."""
    if failed := failed_tables(tables):
        raise CheckFailed(f"No rows in {', '.join(failed)}")


def _count_view(spark: SparkSession, name: str) -> tuple[str, int | None]:
    try:
        return name, spark.table(name).count()
    except catalog.UNREADABLE as error:
        logger.error("View %s cannot be queried: %s", name, error)
        return name, None


def check_view_status(
    spark: SparkSession, unpublished: Collection[str] = ()
) -> DataFrame:
    """Return each view's row count and status: "ok", "empty" or "error".

    Empty views are flagged with a warning, except the overview, which is empty until the first
    global stats are loaded. Views in ``unpublished`` are errors even if their names still resolve.
    """
    published = [name for name in catalog.VIEWS if name not in unpublished]
    counts_by_view = dict(
        run_in_parallel(
            spark, [partial(_count_view, spark, name) for name in published]
        )
    )
    counts = [(name, counts_by_view.get(name)) for name in catalog.VIEWS]
    row_count = col("row_count")
    status = when(row_count > 0, "ok").when(row_count == 0, "empty").otherwise("error")
    should_warn = (status == "empty") & (col("view_name") != catalog.OVERVIEW_VIEW)
    counts_df = create_small_dataframe(
        spark, counts, "view_name string, row_count bigint"
    )
    return counts_df.withColumns({"status": status, "warn": should_warn})


def require_views(spark: SparkSession) -> DataFrame:
    """Return `check_view_status`, logging its warnings and raising `CheckFailed` on any error."""
    status = check_view_status(spark)
    for view in status.collect():
        if view.status == "error":
            raise CheckFailed(f"View {view.view_name} cannot be queried")
        if view.warn:
            logger.warning("View %s is empty", view.view_name)
    return status


def check_price_freshness(market: DataFrame, summary: DataFrame) -> DataFrame:
    """Count null prices and find the latest update time in the coin table and its summary."""
    return aggregate_per_table(
        {"market_data": market, catalog.MARKET_SUMMARY_VIEW: summary},
        "object_name",
        count("*").alias("row_count"),
        count_if(col("current_price").isNull()).alias("null_prices"),
        F.max("last_updated").alias("newest_update"),
    )


def run_check_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `check_ingestion` on the tables in ``data_dir``."""
    return check_ingestion(read_stored_tables(spark, data_dir))


def run_check_view_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views over the readable tables in ``data_dir`` and run `check_view_status`."""
    return check_view_status(spark, catalog.publish_what_is_readable(spark, data_dir))


def run_check_price_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `check_price_freshness` on the tables in ``data_dir``."""
    market = read_table(spark, data_dir, "market_data")
    return check_price_freshness(market, views.market_summary(market))
