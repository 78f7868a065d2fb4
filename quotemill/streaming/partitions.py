"""Time-based partitioning of streaming tables, so a batch reads only the partitions it affects."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quotemill.functions.folds import count_up_to
from quotemill.functions.times import time_bucket_index
from quotemill.runtime import create_small_dataframe
from quotemill.sinks.tables import SnapshotTable

# Use a shorter period for very large feeds, but never change it for an existing job directory.
PERIOD = timedelta(days=1)


class LoadIdPartitioner:
    """Partitions load ids into consecutive ranges, one per ``length`` of extraction time.

    Load ids are only guaranteed to increase, so range boundaries are determined as loads arrive.
    A new range starts above the highest load id seen so far, so a load never changes partition.
    """

    def __init__(self, spark: SparkSession, path: str, length: timedelta):
        self._starts = SnapshotTable(spark, path, "slot bigint, first_load bigint")
        self._slot = time_bucket_index(col("extracted_at"), length)

    def covering(self, batch_df: DataFrame) -> Column:
        """Extend the ranges to cover ``batch_df`` and return a partition number expression."""
        table = self._starts
        boundaries = dict(table.read().collect())
        new_loads_df = (
            batch_df
            if table.mark is None
            else batch_df.filter(col("load_id") > table.mark)
        )
        if (
            load_ranges := new_loads_df.groupBy(self._slot)
            .agg(F.min("load_id"), F.max("load_id"))
            .collect()
        ):
            boundaries = {slot: min_id for slot, min_id, _ in load_ranges} | boundaries
            boundaries_df = create_small_dataframe(
                table.spark, boundaries.items(), table.schema
            )
            table.replace(
                boundaries_df.coalesce(1),
                mark=max(max_id for _, _, max_id in load_ranges),
            )
        sorted_boundaries = lit(sorted(boundaries.values())).cast("array<bigint>")
        return count_up_to(sorted_boundaries, len(boundaries), col("load_id")).cast(
            "long"
        )
