"""Full market record history as flattened tables, with schema evolution for new API fields."""

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    from_json,
    inline,
    lit,
    sha2,
    sort_array,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from quotemill.files import Folder
from quotemill.functions.documents import PATH_SEPARATOR
from quotemill.ingest.columns import (
    as_cell,
    build_field_catalog,
    get_field_types,
    widen_schema,
    with_leaves,
)
from quotemill.operators.skew import KeySet
from quotemill.runtime import run_in_parallel, materialize, new_scratch_dir, staged
from quotemill.schemas import COUNT, MARKETS_ENDPOINT, TEXT
from quotemill.sinks.tables import ProcessedKeyLog, SnapshotTable
from quotemill.sources.responses import extract_market_records, parse_responses
from quotemill.sources.tables import read_table

# Warehouse subdirectory for the flat history, and the SQL schema its tables are published under.
FLAT_FOLDER = "flat"
FLAT_SCHEMA = "crypto_flat"
PARENT_TABLE = "market_data"
RECORD_KEY = StructType().add("load_id", COUNT).add("item_no", COUNT).add("id", TEXT)

_MAX_NAME_LENGTH = 63


def sql_name(table: str) -> str:
    """Sanitize a data-derived table name for any catalog or path, keeping it unique."""
    sanitized = re.sub("[^a-z0-9_]", "_", table.lower())
    if sanitized == table and len(table) <= _MAX_NAME_LENGTH:
        return table
    hash_suffix = f"_{hashlib.sha256(table.encode()).hexdigest()[:16]}"
    return sanitized[: _MAX_NAME_LENGTH - len(hash_suffix)] + hash_suffix


class FlatHistory:
    """A parent table with one row per record, and a child table for each nested array.

    Each scalar outside an array becomes a parent column, named by its key path joined with "__".
    Loads can be added in any order, and each table skips loads it already contains.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.flattened = ProcessedKeyLog(spark, f"{path}/flattened", "load_id bigint")

    def table(self, name: str = PARENT_TABLE) -> SnapshotTable:
        """Open a table by its original name or its `sql_name`."""
        return SnapshotTable(self.spark, f"{self.path}/{sql_name(name)}", RECORD_KEY)

    def tables(self) -> dict[str, SnapshotTable]:
        """Return all existing tables, keyed by `sql_name`."""
        candidates = {
            name: self.table(name) for name in Folder(self.spark, self.path).entries()
        }
        return {name: table for name, table in candidates.items() if table.exists()}

    def add_records(self, records: DataFrame) -> DataFrame:
        """Add `parse_records_with_leaves` output to the parent table; return its field catalog."""
        catalog = materialize(build_field_catalog(records))
        field_types = get_field_types(catalog.filter("column_name != 'id'").collect())
        self._add(PARENT_TABLE, records.drop("nested"), field_types)
        return catalog

    def add_lists(self, values: DataFrame) -> None:
        """Add `explode_nested_values` output to the child tables, one row per array element."""
        with staged_lists(values, RECORD_KEY.names) as child_batches:
            tasks = [
                partial(self._add, name, elements.drop("table_name"), field_types)
                for name, (elements, field_types) in child_batches.items()
            ]
            run_in_parallel(self.spark, tasks)

    def _add(self, name: str, df: DataFrame, field_types: Mapping[str, str]) -> None:
        table = self.table(name)
        existing = table.read()
        if table.exists():
            df = KeySet(KeySet(df, "load_id").within(existing), "load_id").outside(df)
            if df.isEmpty():
                return
        widened_batch, cast_existing = widen_schema(df, field_types, existing)
        if cast_existing.dtypes == existing.dtypes:
            table.extend(widened_batch)
        else:
            table.replace(
                cast_existing.unionByName(widened_batch, allowMissingColumns=True)
            )


def parse_records_with_leaves(landed: DataFrame) -> DataFrame:
    """Return each record from the valid listings with its JSON text and scalar leaf values."""
    raw_json = from_json("body", "array<string>")
    records = extract_market_records(
        parse_responses(landed, MARKETS_ENDPOINT), record_json=raw_json
    )
    nested = F.filter("leaves", lambda leaf: leaf.depth > 1).alias("nested")
    leaves_df = with_leaves(records, "record_json")
    return leaves_df.select(
        *RECORD_KEY.names, "extracted_at", "record_json", "cells", nested
    )


def explode_nested_values(records: DataFrame, key: Sequence[str]) -> DataFrame:
    """Explode the ``nested`` column into one row per scalar, keeping the ``key`` columns."""
    return records.select(*key, inline("nested")).select(
        *key,
        concat_ws(PATH_SEPARATOR, lit(PARENT_TABLE), "list_name").alias("table_name"),
        coalesce("list_path", lit("")).alias("list_path"),
        "column_name",
        "kind",
        "text",
    )


def with_typed_value(values: DataFrame) -> DataFrame:
    """Convert each scalar's ``kind`` and ``text`` to a ``number_value`` or a ``text_value``."""
    is_number = col("kind") == "double"
    return values.withColumns(
        {
            "number_value": when(is_number, col("text").cast("double")),
            "text_value": when(~is_number, col("text")),
        }
    ).drop("kind", "text")


@contextmanager
def staged_lists(
    values: DataFrame, key: Sequence[str]
) -> Iterator[dict[str, tuple[DataFrame, dict[str, str]]]]:
    """Group exploded values by array element; yield each child table's rows and field types."""
    elements = (
        values.filter(col("table_name") != PARENT_TABLE)
        .groupBy("table_name", *key, "list_path")
        .agg(sort_array(collect_list(as_cell(struct("*")))).alias("cells"))
        .withColumn("list_index", substring_index("list_path", ".", -1).cast("long"))
        .withColumn("folder", sha2("table_name", 256))
    )
    # Partition the staged data by table so that each write scans only its own table's values.
    with staged(elements, "folder") as stage:
        catalogs = defaultdict(list)
        for field in build_field_catalog(stage, "table_name", "folder").collect():
            catalogs[field.table_name, field.folder].append(field)
        yield {
            name: (
                stage.filter(col("folder") == folder).drop("folder"),
                get_field_types(catalog),
            )
            for (name, folder), catalog in catalogs.items()
        }


def evolve_schema(landed: DataFrame, history: FlatHistory) -> DataFrame:
    """Write landed records with one column per field, and return the field catalog."""
    return history.add_records(
        materialize(parse_records_with_leaves(landed).drop("nested"))
    )


def flatten_nested(landed: DataFrame, history: FlatHistory) -> DataFrame:
    """Flatten new listings into parent and child tables; return nested values and their targets."""
    listings = history.flattened.pending(
        landed.filter(col("endpoint") == MARKETS_ENDPOINT)
    )
    records = materialize(parse_records_with_leaves(listings))
    values = materialize(explode_nested_values(records, RECORD_KEY.names))
    tasks = [partial(history.add_records, records), partial(history.add_lists, values)]
    run_in_parallel(history.spark, tasks)
    history.flattened.note(listings)
    return with_typed_value(values)


def run_evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `evolve_schema` on the responses in ``data_dir``, writing to a scratch directory."""
    history = FlatHistory(spark, new_scratch_dir(spark, "flat-history"))
    return evolve_schema(read_table(spark, data_dir, "api_responses"), history)


def run_flatten_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `flatten_nested` on the responses in ``data_dir``, writing to a scratch directory."""
    history = FlatHistory(spark, new_scratch_dir(spark, "flat-history"))
    return flatten_nested(read_table(spark, data_dir, "api_responses"), history)
