"""Child tables for the array fields of current coin records, kept in sync with the coin table."""

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, to_json

from quotemill.files import Folder
from quotemill.ingest.columns import widen_schema, with_leaves
from quotemill.ingest.flat_history import (
    explode_nested_values,
    sql_name,
    staged_lists,
    with_typed_value,
)
from quotemill.operators.skew import AllKeys, KeySet
from quotemill.runtime import run_in_parallel, create_small_dataframe
from quotemill.sinks.keyed import KeyedTable

# Warehouse subdirectory for the child tables.
LISTS_FOLDER = "lists"

_COIN_KEY = ("id", "load_id")
_ELEMENT_SCHEMA = """
    id string, load_id bigint, table_name string, list_path string, list_index bigint,
    cells_json string"""
_CELLS_TYPE = "array<struct<column_name string, kind string, text string>>"


class ChildTables:
    """One table per array field, with a row per element containing a scalar, linked by coin ``id``.

    Each element field becomes a typed column. Table and column names may be sanitized for SQL, and
    mixed-type fields are cast to string, so ``table_name`` and ``cells_json`` preserve the source
    names and types.
    """

    def __init__(self, spark: SparkSession, warehouse_path: str):
        self.spark = spark
        self.path = f"{warehouse_path}/{LISTS_FOLDER}"
        self._opened: dict[str, KeyedTable] = {}

    def table(self, name: str) -> KeyedTable:
        """Open a child table by its source name or its `sql_name`."""
        name = sql_name(name)
        if name not in self._opened:
            path = f"{self.path}/{name}/elements"
            self._opened[name] = KeyedTable(
                self.spark, path, _ELEMENT_SCHEMA, ["id", "list_path"]
            )
        return self._opened[name]

    def tables(self) -> dict[str, KeyedTable]:
        """Return all existing child tables, keyed by `sql_name`."""
        candidates = {
            name: self.table(name) for name in Folder(self.spark, self.path).entries()
        }
        return {name: table for name, table in candidates.items() if table.exists()}

    def follow(self, market_data: KeyedTable, coin_keys: KeySet | AllKeys) -> None:
        """Sync the child rows for ``coin_keys`` with the coin table, leaving other coins unchanged.

        Arrays are read from the coin table rather than the incoming load, so late or duplicate
        loads are no-ops here too, and a retry completes a run that stopped between table writes.
        """
        coins_df = market_data.read(only=coin_keys)
        if "extra_fields" not in coins_df.columns:
            return
        with_arrays_df = coins_df.select(*_COIN_KEY, "extra_fields").filter(
            "contains(extra_fields, '[')"
        )
        existing_tables = self.tables().keys()
        if not existing_tables and with_arrays_df.isEmpty():
            return
        leaves_df = with_leaves(with_arrays_df, "extra_fields").withColumnRenamed(
            "leaves", "nested"
        )
        with staged_lists(
            explode_nested_values(leaves_df, _COIN_KEY), _COIN_KEY
        ) as lists:
            tables_to_clear = existing_tables - set(map(sql_name, lists))
            tasks = [
                partial(self._replace, name, coin_keys, *lists[name]) for name in lists
            ]
            run_in_parallel(
                self.spark,
                tasks
                + [partial(self._clear, name, coin_keys) for name in tables_to_clear],
            )

    def _replace(
        self,
        name: str,
        coin_keys: KeySet | AllKeys,
        elements_df: DataFrame,
        field_types: Mapping[str, str],
    ) -> None:
        table = self.table(name)
        existing_df = table.read()
        incoming_df = elements_df.withColumn("cells_json", to_json("cells"))
        widened_df, retyped_df = widen_schema(
            incoming_df.select(*table.schema.names, "cells"), field_types, existing_df
        )
        if set(widened_df.dtypes) == set(existing_df.dtypes):
            table.update(table.read(only=coin_keys), widened_df)
        else:
            table.replace(
                coin_keys.outside(retyped_df).unionByName(
                    widened_df, allowMissingColumns=True
                )
            )

    def _clear(self, name: str, coin_keys: KeySet | AllKeys) -> None:
        table = self.table(name)
        stale_df = table.read(only=coin_keys)
        table.update(stale_df, stale_df.limit(0))


def unpivot_child_tables(
    spark: SparkSession, child_tables: Iterable[DataFrame]
) -> DataFrame:
    """Unpivot child tables to one row per scalar, using the original names from the API."""
    empty_df = create_small_dataframe(spark, [], _ELEMENT_SCHEMA)
    elements_df = reduce(
        DataFrame.union, (df.select(empty_df.columns) for df in child_tables), empty_df
    )
    cells = inline(from_json("cells_json", _CELLS_TYPE))
    return with_typed_value(
        elements_df.select(*_COIN_KEY, "table_name", "list_path", cells)
    )
