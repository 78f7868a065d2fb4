"""Readers for a data directory where each table is a Parquet file or directory ``<name>.parquet``.

A warehouse directory can be read the same way.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotemill.schemas import STORED_TABLES, TABLES
from quotemill.sinks.keyed import KeyedTable
from quotemill.sinks.tables import SnapshotTable, Table, parquet_sql

# Approximate micro-batch size when processing a backlog. Each batch is a recovery point.
BATCH_BYTES = 256 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet file or directory read with an inferred schema."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.spark.read.parquet(self.path)

    def as_sql(self) -> str:
        """Return a SQL query over the table, for use in a view definition."""
        return parquet_sql(self.path)


def open_table(spark: SparkSession, data_dir: str, name: str) -> Table:
    """Open the current version of a warehouse table, or `table_path` if it is not versioned."""
    path = f"{data_dir}/{name}"
    if not SnapshotTable(spark, path, StructType()).exists():
        return ParquetTable(spark, table_path(data_dir, name))
    # Only the coin table ever has changes to merge into its snapshot, and it is keyed by id.
    return KeyedTable(spark, path, StructType(), ["id"])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    table = open_table(spark, data_dir, name)
    if isinstance(table, ParquetTable):
        return spark.read.schema(TABLES[name]).parquet(table.path)
    return table.read().select(TABLES[name].names)


def read_stored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the three tables that a load maintains, keyed by name, including discovered columns."""
    return {name: open_table(spark, data_dir, name).read() for name in STORED_TABLES}


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file, or a directory that receives new files, as a stream."""
    reader = spark.readStream.schema(schema)
    # By default Spark ignores files more than a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    # A plain path must be a directory, whereas a glob pattern can also match a single file.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream with its declared schema."""
    return stream_files(spark, table_path(data_dir, name), TABLES[name])
