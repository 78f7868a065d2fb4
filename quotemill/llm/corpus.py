"""Corpus readers, row keys and deterministic sampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    min_by,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from quotemill.files import Folder
from quotemill.operators.skew import KeySet
from quotemill.runtime import materialize
from quotemill.sources.tables import table_path

# A table of up to this size may be a single row group, which only one task can read.
_ROW_GROUP_BYTES = 128 * 2**20


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning a single small file to use all cores."""
    docs = read_corpus(spark, data_dir, "documents")
    folder = Folder(spark, table_path(data_dir, "documents"))
    if len(docs.inputFiles()) == 1 and folder.size() < _ROW_GROUP_BYTES:
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a deterministic uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 12) + 0.5) / 2**52


def in_fold(num_folds: int, remainder: int) -> Column:
    """Check whether CRC-32 of the ``doc_id`` string modulo ``num_folds`` equals ``remainder``.

    A null id belongs to no fold.
    """
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(remainder)


def row_key(*extra_cols: Column) -> Column:
    """Build a composite key from the id and a text hash, allowing for null and duplicate ids."""
    content_hash = xxhash64(isnull("text"), "text", *extra_cols).alias("content")
    return struct("doc_id", content_hash).alias("row_key")


def pack_with_row_key(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Add a `row_key` and nest the original columns in a ``row`` struct to avoid name clashes."""
    return docs.select(row_key(*extra_cols), struct("*").alias("row"))


def deduplicate_by_key(keyed_docs: DataFrame) -> DataFrame:
    """Deduplicate the output of `pack_with_row_key` on ``row_key``.

    Keep the row whose non-text columns sort first when cast to a string.
    """
    tiebreaker = col("row").dropFields("text").cast("string")
    return keyed_docs.groupBy("row_key").agg(min_by("row", tiebreaker).alias("row"))


def filter_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``row_key`` flagged as ``kept`` at least once.

    If only a few keys have dropped rows, rows with other keys are not shuffled. Otherwise the
    documents are shuffled once.
    """
    keep_flags = materialize(keep_flags.select("row_key", "kept"))
    affected_keys = KeySet(keep_flags.filter(~col("kept")), "row_key").or_all()
    kept_keys = affected_keys.within(keep_flags.filter("kept"))
    keyed_docs = pack_with_row_key(docs)
    deduped_docs = deduplicate_by_key(affected_keys.within(keyed_docs)).join(
        kept_keys, "row_key", "left_semi"
    )
    return affected_keys.outside(keyed_docs).union(deduped_docs).select("row.*")
