"""Sampling from possibly overlapping sources to match target mixture weights.

Word counts are aggregated by pattern, the set of sources a document belongs to. A min-cost flow
allocates words from each pattern to its sources while minimising repetition. Each pattern's
documents are then arranged on a ring in seeded order, and its sources are assigned consecutive
word-offset ranges (arcs) that wrap around once per epoch. A document is selected when a range
contains its midpoint, so the error is at most half a document at each end of a range.

A null text has zero words, and documents with zero words are never selected. Null is a valid
source, and a null source list maps to it; an empty list matches no source. Duplicate rows are
treated as separate documents. The result is deterministic for a given input and seed, regardless
of partitioning.
"""

from collections import Counter
from collections.abc import Iterable, Mapping
from fractions import Fraction
from itertools import accumulate, cycle, pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    broadcast,
    coalesce,
    col,
    explode,
    flatten,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    struct,
    to_json,
    transform,
    when,
)

from quotemill.llm.corpus import (
    pack_with_row_key,
    deduplicate_by_key,
    null_to_empty,
    read_documents,
    row_key,
    uniform,
)
from quotemill.llm.flow import Source, min_cost_max_flow
from quotemill.operators.skew import HotKeys
from quotemill.runtime import materialize, create_small_dataframe

MAX_EPOCHS = 3
# Limit the number of patterns, because the flow problem is solved in a single process.
MAX_PATTERNS = 200_000
# Each pattern is split into this many slices, so a large source does not create an oversized task.
_NUM_SLICES = 4096
_ARCS_SCHEMA = "pattern array<string>, lap long, arcs array<struct<source string, start long, stop long>>"


def word_count(text: Column | str) -> Column:
    """Count the words in a text, delimited by ASCII whitespace."""
    return regexp_count(null_to_empty(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def rotating_weights(sources: Iterable[Source]) -> dict[Source, int]:
    """Assign weights 1, 2, 3 cyclically to sources sorted by code point, nulls last."""
    return dict(zip(sorted(sources, key=_nulls_last_key), cycle((1, 2, 3))))


def with_slices(df: DataFrame) -> DataFrame:
    """Add a sortable ``slice`` column that buckets rows by ``draw``.

    Rows with a hot ``row_key`` all share one ``draw``, so they are salted by ``row_no`` into
    separate, consecutive slices. The rows are identical, so the assignment does not affect results.
    """
    hot_keys = HotKeys.of(df, "row_key")
    salted_key = struct(
        "row_key", pmod(F.hash("row_no"), hot_keys.salts).alias("number")
    )
    bucket = floor(col("draw") * _NUM_SLICES).alias("part")
    return df.withColumn(
        "slice", struct(bucket, when(hot_keys.is_hot(), salted_key).alias("lot"))
    )


class SourceMixer:
    """Computes word counts per source pattern and samples document mixtures from them.

    ``sources`` is an array of source names per document and defaults to just the ``source`` column.
    Each document is selected at most ``max_epochs`` times across all of its sources.
    """

    def __init__(
        self,
        docs: DataFrame,
        sources: Column | None = None,
        max_epochs: int = MAX_EPOCHS,
        seed: int = 0,
    ):
        source_names = (array("source") if sources is None else sources).cast(
            "array<string>"
        )
        pattern = array_sort(array_distinct(coalesce(source_names, array(lit(None)))))
        self._max_epochs = max_epochs
        self._rows = pack_with_row_key(docs, to_json(pattern))
        self._measured = materialize(
            docs.select(
                row_key(to_json(pattern)),
                pattern.alias("pattern"),
                word_count("text").alias("size"),
                monotonically_increasing_id().alias("row_no"),
            )
        ).withColumn("draw", uniform(seed, "row_key"))
        totals = self._measured.groupBy("pattern").sum("size").take(MAX_PATTERNS + 1)
        if len(totals) > MAX_PATTERNS:
            raise ValueError(
                f"The documents have over {MAX_PATTERNS} combinations of sources"
            )
        totals.sort(key=lambda row: [_nulls_last_key(source) for source in row.pattern])
        self._sizes = {tuple(pattern_sources): size for pattern_sources, size in totals}
        self.source_sizes: Counter[Source] = Counter()
        for pattern_sources, size in self._sizes.items():
            self.source_sizes.update(dict.fromkeys(pattern_sources, size))

    def targets(
        self, weights: Mapping[Source, float], budget: int | None = None
    ) -> dict[Source, float]:
        """Allocate ``budget`` words (by default the corpus total) to sources by weight.

        Each target is capped at ``max_epochs`` times its source's size, and the excess is
        redistributed by weight. Sources without a weight get a target of zero.
        """
        shares = {
            s: Fraction(weights[s]) for s in self.source_sizes if weights.get(s, 0) > 0
        }
        remaining_words = Fraction(
            sum(self._sizes.values()) if budget is None else budget
        )
        remaining_weight = sum(shares.values())
        targets = dict.fromkeys(self.source_sizes, 0.0)
        # This ordering processes the sources that hit their cap first.
        for source in sorted(shares, key=lambda s: self.source_sizes[s] / shares[s]):
            limit = self._max_epochs * self.source_sizes[source]
            target = min(remaining_words * shares[source] / remaining_weight, limit)
            targets[source] = float(target)
            remaining_words -= target
            remaining_weight -= shares[source]
        return targets

    def selection(self, targets: Mapping[Source, float]) -> DataFrame:
        """Return each row's ``pattern``, ``size`` and ``picks`` (a source per selected epoch)."""
        sliced = with_slices(self._measured)
        slice_sizes = sliced.groupBy("pattern", "slice").agg(
            F.sum("size").alias("size")
        )
        offset = _cumulative_words_before(
            Window.partitionBy("pattern").orderBy("slice")
        )
        offsets = slice_sizes.select("pattern", "slice", offset.alias("offset"))
        joined = sliced.join(
            offsets.join(self._arcs(targets), "pattern"), ["pattern", "slice"]
        )
        local_offset = _cumulative_words_before(
            Window.partitionBy("pattern", "slice").orderBy("draw", "row_key")
        )
        midpoint = col("offset") + local_offset + shiftright("size", 1)
        return joined.withColumn("middle", midpoint).select(
            "row_key.doc_id", "pattern", "size", self._picks().alias("picks"), "row_key"
        )

    def mix(self, targets: Mapping[Source, float]) -> DataFrame:
        """Return one row per selection of a document, with ``mix_source`` and ``epoch`` added.

        Existing columns with those names are overwritten.
        """
        selections = self.selection(targets).select(
            "row_key", explode("picks").alias("pick")
        )
        # Add a unique ID so that salting can spread the otherwise identical rows of a hot key.
        selections = materialize(
            selections.withColumn("pick_no", monotonically_increasing_id())
        )
        row = col("row").withField("mix_source", col("pick.source"))
        row = row.withField("epoch", col("pick.epoch"))
        joined = HotKeys.of(selections, "row_key").join(
            selections, deduplicate_by_key(self._rows)
        )
        return joined.select(row.alias("row")).select("row.*")

    def _arcs(self, targets: Mapping[Source, float]) -> DataFrame:
        quotas = {source: round(target) for source, target in targets.items()}
        rows = []
        for pattern, flows in min_cost_max_flow(
            self._sizes, quotas, self._max_epochs
        ).items():
            ranges = pairwise(accumulate(flows.values(), initial=0))
            arcs = [(source, *bounds) for source, bounds in zip(flows, ranges)]
            rows.append((list(pattern), self._sizes[pattern], arcs))
        return create_small_dataframe(self._measured.sparkSession, rows, _ARCS_SCHEMA)

    def _picks(self) -> Column:
        def select_for_epoch(epoch: Column) -> Column:
            offset = col("middle") + (epoch - 1) * col("lap")
            matching_arcs = F.filter(
                "arcs",
                lambda arc: (arc.start <= offset)
                & (offset < arc.stop)
                & (col("size") > 0),
            )
            return transform(
                matching_arcs,
                lambda arc: struct(arc.source.alias("source"), epoch.alias("epoch")),
            )

        return flatten(
            transform(sequence(lit(1), lit(self._max_epochs)), select_for_epoch)
        )


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents using `rotating_weights` and report how many words each contributes."""
    mixer = SourceMixer(read_documents(spark, data_dir))
    targets = mixer.targets(rotating_weights(mixer.source_sizes))
    # One row per source; the mixer has already checked that there are at most MAX_PATTERNS.
    sources = create_small_dataframe(
        spark,
        [
            ([source], size, targets[source])
            for source, size in mixer.source_sizes.items()
        ],
        "pattern array<string>, source_size long, target double",
    )
    selected_words = (col("size") * F.size("picks")).alias("taken")
    selected = mixer.selection(targets).join(broadcast(sources), "pattern")
    return selected.select("doc_id", "size", "source_size", "target", selected_words)


def _cumulative_words_before(window: WindowSpec) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("size").over(running_window) - col("size")


def _nulls_last_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""
