"""Spark session setup, shared scratch storage and job execution utilities."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.files import Folder

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh generates more classes than the default codegen cache holds, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A response body can reach 300 KB, so the default batch size of 4096 rows could use over 1 GB.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}
MAX_PARALLEL_JOBS = 8


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a configured session. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("quotemill")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_SETTINGS | (settings or {})).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_bytes_per_task(spark: SparkSession) -> int:
    """Return the target input size per task (``spark.sql.files.maxPartitionBytes``)."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="quotemill-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage for a job with no output directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique directory path in shared storage and delete the directory on exit."""
    dir_name = f"{label}-{uuid.uuid4().hex}"
    shared_dir = Folder(spark, get_shared_dir(spark))
    try:
        yield shared_dir / dir_name
    finally:
        shared_dir.remove(dir_name)


@contextmanager
def staged(rows: DataFrame, *divided_by: str) -> Iterator[DataFrame]:
    """Stage ``rows`` as Parquet in a temporary directory for reuse across several steps.

    Unlike `materialize`, this allows column pruning, as well as partition pruning on any
    ``divided_by`` columns. The directory is deleted on exit.
    """
    spark = rows.sparkSession
    with temporary_folder(spark, "staged") as path:
        rows.write.partitionBy(*divided_by).parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def with_fixed_partitions(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Return ``rows`` in a new session with ``num_partitions`` shuffle partitions and AQE off.

    This lets an iterative algorithm reuse the same partitioning and run each iteration as a single
    job, without changing the caller's session config.
    """
    session = rows.sparkSession.newSession()
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    session.conf.set("spark.sql.adaptive.enabled", False)
    view_name = f"handover_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def run_in_parallel(spark: SparkSession, jobs: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark jobs concurrently, wait for all, and return their results in order."""
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def to_struct_type(schema: str | StructType) -> StructType:
    """Parse a DDL string into a StructType, or return an existing StructType unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small or empty DataFrame from local rows, with a size known to the optimizer."""
    schema = to_struct_type(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
