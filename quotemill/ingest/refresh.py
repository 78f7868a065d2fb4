"""On-demand refresh: load landed polls, publish the views and return the overview."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.ingest.loads import load_polls, create_scratch_warehouse
from quotemill.ingest.warehouse import Warehouse
from quotemill.plans import catalog
from quotemill.sources.tables import read_table


def refresh(landed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load newly landed polls, then publish the views and return the published overview.

    Unlike the continuous refresh, this has no readiness check, so empty tables are published too.
    """
    load_polls(landed, warehouse)
    catalog.publish(warehouse.spark, warehouse.published())
    return warehouse.spark.table(catalog.OVERVIEW_VIEW)


def run_manual_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `refresh` on the polls in ``data_dir``, starting from its existing tables."""
    landed = read_table(spark, data_dir, "api_responses")
    return refresh(landed, create_scratch_warehouse(spark, data_dir))
