"""Load landed polls into the warehouse, as whole polls or one endpoint at a time."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit, zeroifnull

from quotemill.ingest.child_tables import unpivot_child_tables
from quotemill.ingest.flat_history import flatten_nested
from quotemill.ingest.validation import get_validation_results
from quotemill.ingest.warehouse import Warehouse, parse_for_loading
from quotemill.operators.skew import KeySet
from quotemill.plans.catalog import publish_tables
from quotemill.runtime import run_in_parallel, materialize, new_scratch_dir, staged
from quotemill.schemas import (
    GLOBAL_ENDPOINT,
    MARKET_DATA,
    MARKETS_ENDPOINT,
    RAW_SCHEMA,
    TRENDING_ENDPOINT,
)
from quotemill.sources.responses import OK
from quotemill.sources.tables import read_table

# Maps each endpoint to its (target table, write mode, write method).
TARGETS = {
    MARKETS_ENDPOINT: ("market_data", "merge", Warehouse.merge_listings),
    TRENDING_ENDPOINT: ("trending_coins", "replace", Warehouse.replace_trending),
    GLOBAL_ENDPOINT: ("global_stats", "append", Warehouse.append_figures),
}


def load_polls(landed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load polls whose three responses are all valid, and quarantine the other polls in full.

    Returns ``rows_extracted`` per accepted load and endpoint. Table writes are independent and
    idempotent, so rerunning completes an interrupted load. Polls loaded or rejected by an earlier
    run are not parsed or reported again.
    """
    landed = warehouse.quarantine.unsettled(warehouse.applied.pending(landed))
    with staged(parse_for_loading(landed)) as parsed:
        rejected_ids = KeySet(
            get_validation_results(parsed).filter(~col("accepted")), "load_id"
        )
        accepted = rejected_ids.outside(parsed)
        rejected_results = get_validation_results(rejected_ids.within(parsed))
        tasks = [
            partial(write, warehouse, accepted) for _, _, write in TARGETS.values()
        ]
        tasks.append(partial(warehouse.quarantine.set_aside, landed, rejected_results))
        if warehouse.flat:
            tasks.append(
                partial(flatten_nested, rejected_ids.outside(landed), warehouse.flat)
            )
        tasks.append(partial(materialize, _count_extracted_rows(accepted)))
        *_, extracted_counts = run_in_parallel(warehouse.spark, tasks)
    warehouse.create_missing()
    warehouse.applied.note(extracted_counts)
    return extracted_counts


def _count_extracted_rows(parsed: DataFrame) -> DataFrame:
    row_count = coalesce(
        array_size("listing"),
        array_size("trending.coins"),
        col("figures").isNotNull().cast("int"),
    )
    return parsed.select(
        "load_id", "endpoint", row_count.cast("long").alias("rows_extracted")
    )


def build_load_report(extracted_counts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Report how many rows were extracted and how many are still stored, per load and table."""
    tables = warehouse.tables()

    def build_endpoint_report(endpoint: str) -> DataFrame:
        table, mode, _ = TARGETS[endpoint]
        stored_counts = tables[table].groupBy("load_id").count()
        return (
            extracted_counts.filter(col("endpoint") == endpoint)
            .join(stored_counts, "load_id", "left")
            .select(
                "load_id",
                lit(table).alias("table_name"),
                lit(mode).alias("write_mode"),
                "rows_extracted",
                zeroifnull("count").alias("rows_kept"),
            )
        )

    return reduce(DataFrame.unionByName, map(build_endpoint_report, TARGETS))


def load_endpoint(landed: DataFrame, endpoint: str, warehouse: Warehouse) -> None:
    """Load one endpoint's valid responses, even if other responses in the same poll failed."""
    _, _, write = TARGETS[endpoint]
    with staged(parse_for_loading(landed, endpoint)) as parsed:
        invalid = parsed.filter(col("verdict") != OK)
        quarantine_task = partial(warehouse.quarantine.set_aside, landed, invalid)
        run_in_parallel(
            warehouse.spark, [partial(write, warehouse, parsed), quarantine_task]
        )


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse in shared storage, seeded from the tables in ``data_dir``."""
    return Warehouse(spark, new_scratch_dir(spark, "warehouse"), start_from=data_dir)


def _load_into_scratch_warehouse(
    spark: SparkSession, data_dir: str, endpoint: str
) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, data_dir)
    load_endpoint(read_table(spark, data_dir, "api_responses"), endpoint, warehouse)
    return warehouse


def run_load_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the polls in ``data_dir`` on top of its existing tables and return the load report."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    extracted_counts = load_polls(
        read_table(spark, data_dir, "api_responses"), warehouse
    )
    return build_load_report(extracted_counts, warehouse)


def run_load_child_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the polls in ``data_dir``, publish the tables and return the unpivoted child tables."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    load_polls(read_table(spark, data_dir, "api_responses"), warehouse)
    publish_tables(spark, RAW_SCHEMA, warehouse.published())
    child_tables = [
        spark.table(f"{RAW_SCHEMA}.{name}") for name in warehouse.children.tables()
    ]
    return unpivot_child_tables(spark, child_tables)


def run_load_market_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the listings in ``data_dir`` and return the declared columns of ``market_data``."""
    merged = _load_into_scratch_warehouse(spark, data_dir, MARKETS_ENDPOINT).market_data
    return merged.read().select(MARKET_DATA.names)


def run_load_trending_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite ``trending_coins`` with the latest list landed in ``data_dir`` and return it."""
    return _load_into_scratch_warehouse(
        spark, data_dir, TRENDING_ENDPOINT
    ).trending_coins.read()


def run_load_global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the global market stats landed in ``data_dir`` and return the full history."""
    return _load_into_scratch_warehouse(
        spark, data_dir, GLOBAL_ENDPOINT
    ).global_stats.read()


def run_merge_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the extracted records in ``data_dir`` into ``market_data`` and return the result."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    warehouse.merge_records(read_table(spark, data_dir, "market_polls"))
    return warehouse.market_data.read()


def run_replace_from_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite ``trending_coins`` with the latest extracted list in ``data_dir`` and return it."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    warehouse.replace_entries(read_table(spark, data_dir, "trending_polls"))
    return warehouse.trending_coins.read()
