"""Pipeline that builds a training data mix from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
``documents``, ``labels`` and ``benchmark``. All stages except the last preserve the input columns.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from quotemill.llm.corpus import read_corpus, read_documents
from quotemill.llm.decontamination import drop_contaminated
from quotemill.llm.exact_dedup import drop_exact_duplicates
from quotemill.llm.mixing import SourceMixer, rotating_weights
from quotemill.llm.quality import drop_low_quality
from quotemill.llm.simhash import drop_near_duplicates
from quotemill.runtime import new_scratch_dir, staged


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling towards the examples labeled as high quality."""
    return drop_low_quality(docs, read_corpus(spark, sf_dir, "labels"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of SimHash fingerprints linked by Hamming distance <= 2."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match source weights that cycle through 1, 2, 3."""
    mixer = SourceMixer(docs)
    return mixer.mix(mixer.targets(rotating_weights(mixer.source_sizes)))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage.

    Each intermediate table is deleted once the next is written. The last is kept and returned.
    """
    docs = read_documents(spark, sf_dir)
    *filter_stages, (last_name, last_stage) = STAGES
    with ExitStack() as stack:
        for _, stage in filter_stages:
            with stack.pop_all():
                docs = stack.enter_context(staged(stage(spark, docs, sf_dir)))
        result_df = last_stage(spark, docs, sf_dir)
        path = new_scratch_dir(spark, last_name)
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)
