"""Validate polls before loading and quarantine the rejected ones."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count_if,
    explode,
    forall,
    lit,
    map_from_arrays,
    some,
    when,
)
from pyspark.sql.types import StructType

from quotemill.operators.skew import KeySet
from quotemill.runtime import materialize, new_scratch_dir
from quotemill.schemas import API_RESPONSES, ENDPOINTS, TEXT
from quotemill.sinks.tables import AppendTable
from quotemill.sources.responses import (
    ERROR_TYPES,
    OK,
    RESPONSE_KEY,
    deduplicate_responses,
    parse_responses,
)
from quotemill.sources.tables import read_table

logger = logging.getLogger(__name__)

MISSING = "missing"
QUARANTINE_SCHEMA = StructType(list(API_RESPONSES)).add("verdict", TEXT)


def get_validation_results(parsed: DataFrame) -> DataFrame:
    """Return one ``verdict`` per load and endpoint; a load is accepted if all three are "ok"."""
    verdict_cols = [
        F.max(when(F.col("endpoint") == endpoint, F.col("verdict")))
        for endpoint in ENDPOINTS
    ]
    loads = parsed.groupBy("load_id").agg(
        array(*[coalesce(col, lit(MISSING)) for col in verdict_cols]).alias("verdicts")
    )
    verdict_by_endpoint = map_from_arrays(lit(list(ENDPOINTS)), "verdicts")
    return loads.select(
        "load_id",
        explode(verdict_by_endpoint).alias("endpoint", "verdict"),
        forall("verdicts", lambda verdict: verdict == OK).alias("accepted"),
    )


class Quarantine(AppendTable):
    """Append-only table of rejected responses, stored unmodified with their validation results."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, QUARANTINE_SCHEMA)

    def unsettled(self, landed: DataFrame) -> DataFrame:
        """Filter out previously rejected polls that have no new responses."""
        if not self.exists():
            return landed
        keys = list(RESPONSE_KEY)
        verdict = F.col("verdict")
        response_keys = (
            landed.filter(F.col("endpoint").isin(*ENDPOINTS)).select(keys).distinct()
        )
        prior_results = response_keys.join(
            self.read().select(*keys, verdict), keys, "left"
        )
        is_pending = some(verdict.isNull()) | (
            count_if(verdict == OK) == len(ENDPOINTS)
        )
        polls = prior_results.groupBy("load_id").agg(is_pending.alias("is_open"))
        return KeySet(polls.filter("is_open"), "load_id").within(landed)

    def set_aside(self, landed: DataFrame, results: DataFrame) -> None:
        """Log the validation failures in ``results`` and quarantine every response it lists."""
        counts = results.groupBy("endpoint", "verdict").count().collect()
        for endpoint, verdict, count in sorted(counts):
            if verdict != OK:
                logger.warning(
                    "Skipped %d %s response(s): %s", count, endpoint, verdict
                )
        if counts:
            keys = list(RESPONSE_KEY)
            rejected = deduplicate_responses(KeySet(results, *keys).within(landed))
            quarantine_df = rejected.join(results.select(*keys, "verdict"), keys)
            self.append_new(materialize(quarantine_df), keys)


def validate_polls(landed: DataFrame, quarantine: Quarantine) -> DataFrame:
    """Validate every landed poll, quarantine the rejected ones, and return all results."""
    results = materialize(get_validation_results(parse_responses(landed)))
    quarantine.set_aside(landed, results.filter(~F.col("accepted")))
    return results


def endpoint_health(landed: DataFrame) -> DataFrame:
    """Report availability and poll counts by validation result, per day and endpoint.

    A poll is dated by its earliest response.
    """
    dates = landed.groupBy("load_id").agg(
        F.min("extracted_at").cast("date").alias("poll_date")
    )
    results = get_validation_results(parse_responses(landed)).join(dates, "load_id")
    counts = results.groupBy("poll_date", "endpoint").agg(
        F.count("*").alias("polls"),
        *[
            count_if(F.col("verdict") == name).alias(name)
            for name in (OK, MISSING, *ERROR_TYPES)
        ],
    )
    return counts.withColumn("availability_pct", 100 * F.col(OK) / F.col("polls"))


def run_endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `endpoint_health` on the responses in ``data_dir``."""
    return endpoint_health(read_table(spark, data_dir, "api_responses"))


def run_validate_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `validate_polls` on the responses in ``data_dir``, with a scratch quarantine table."""
    quarantine = Quarantine(spark, new_scratch_dir(spark, "quarantine"))
    return validate_polls(read_table(spark, data_dir, "api_responses"), quarantine)
