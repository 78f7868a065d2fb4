"""Record API responses as JSON Lines files and replay them in place of the live API."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from quotemill.runtime import new_scratch_dir
from quotemill.schemas import API_RESPONSES
from quotemill.sources.responses import answered, deduplicate_responses
from quotemill.sources.tables import read_table

# Spark's default format would truncate timestamps to milliseconds.
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "lineSep": "\n"}


def record_responses(responses_df: DataFrame, path: str) -> None:
    """Write deduplicated responses, with status and timestamp, to a new directory at ``path``."""
    deduplicate_responses(responses_df).write.options(**_JSON_OPTIONS).json(path)


def replay_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read a recording as raw responses. Malformed lines fail the job instead of being skipped."""
    return (
        spark.read.schema(API_RESPONSES)
        .options(mode="FAILFAST", **_JSON_OPTIONS)
        .json(path)
    )


def classify_response_outcomes(responses_df: DataFrame) -> DataFrame:
    """Classify each response as a timeout, HTTP error or success; only successes keep a body."""
    outcome = (
        when(col("http_status").isNull(), "timeout")
        .when(answered(), "answered")
        .otherwise("http_error")
    )
    return responses_df.select(
        "load_id",
        "endpoint",
        "extracted_at",
        outcome.alias("outcome"),
        when(answered(), col("body")).alias("body"),
    )


def run_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the responses in ``data_dir``, replay them and return their outcomes."""
    recording_dir = new_scratch_dir(spark, "recording")
    record_responses(read_table(spark, data_dir, "api_responses"), recording_dir)
    return classify_response_outcomes(replay_responses(spark, recording_dir))
