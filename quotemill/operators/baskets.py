"""Exact item co-occurrence counts, even when a few baskets contain most of the items.

Pair generation is quadratic in basket size, so each item defers its largest baskets (the ``held``
column) and generates candidate pairs only from the rest. Deferred baskets shared by both items are
counted afterwards by intersecting two short arrays.

Operations that return one row per item defer all large baskets. Items with the same deferred
baskets form an equivalence group, and groups are then compared through one representative each.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    every,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from quotemill.operators.keyed import get_top_n_per_key
from quotemill.operators.skew import HotKeys
from quotemill.runtime import materialize

# Baskets with more items count as large. Any self-join on them uses blocks of this size.
BLOCK_ITEMS = 256
# An item in more large baskets than this generates pairs from the smallest of them.
MAX_HELD = 512


class Baskets:
    """The distinct non-null values of column ``item``, grouped by column ``basket``."""

    def __init__(self, rows: DataFrame, basket: str, item: str):
        entries = rows.select(
            col(basket).alias("basket"), col(item).alias("item")
        ).dropna()
        self.hot_baskets = HotKeys.of(entries, "basket")
        self.hot_items = HotKeys.of(entries, "item")
        deduplicated = entries.distinct()
        basket_sizes = deduplicated.groupBy("basket").agg(count("*").alias("size"))
        # One row per basket and item, with the basket's size.
        self.entries = materialize(self.hot_baskets.join(deduplicated, basket_sizes))

    def frequent_pairs(self, min_shared: int) -> DataFrame:
        """Return the pairs ``item_a`` < ``item_b`` that share at least ``min_shared`` baskets.

        ``shared`` is the co-occurrence count; ``baskets_a`` and ``baskets_b`` are each item's total
        basket count. Deferring ``min_shared - 1`` baskets per item cannot miss a qualifying pair.
        """
        candidates = self._profiles(min_shared - 1).filter(col("baskets") >= min_shared)
        return (
            self._met_pairs(candidates).filter(col("shared") >= min_shared).drop("held")
        )

    def partner_counts(self) -> DataFrame:
        """Count each item's distinct co-occurring items as ``partners``."""
        profiles = materialize(self._profiles(0, and_all_long=True))
        counts = _ends(self._met_pairs(profiles).filter("held = 0"))
        if members := _group_equivalent_items(
            profiles.filter(size("held") > 0), "held"
        ):
            neighborhood_sizes = _build_representative_baskets(members)._reach(
                _filter_representatives(members).select("item", "weight")
            )
            counts = counts.union(
                _expand_to_members(members, neighborhood_sizes).selectExpr(
                    "item", "amount - 1"
                )
            )
        return _totals(profiles, counts).toDF("item", "partners")

    def links(
        self, min_shared: int, is_similar: Callable[[Column, Column], Column]
    ) -> tuple[DataFrame, DataFrame]:
        """Link similar items sharing at least ``min_shared`` baskets, without listing every edge.

        ``is_similar`` takes the intersection and union sizes of two items' basket sets, and must
        remain true as the overlap grows. Returns a reduced edge list with the same connected
        components as the full graph, and each item's degree in the full graph as ``links``.
        """

        def is_edge(
            shared: Column, total: Column = expr("baskets_a + baskets_b")
        ) -> Column:
            return (shared >= min_shared) & is_similar(shared, total - shared)

        profiles = materialize(self._profiles(min_shared - 1, and_all_long=True))
        candidates = profiles.filter(col("baskets") >= min_shared)
        edges = self._met_pairs(candidates).filter(
            is_edge(col("shared")) & ~is_edge(col("held"))
        )
        pairs = materialize(edges.select("item_a", "item_b"))
        counts = _ends(pairs)
        if members := _group_equivalent_items(
            profiles.filter(size("held") >= min_shared), "held", "baskets"
        ):
            representatives = _filter_representatives(members)
            groups = _build_representative_baskets(members)
            group_profiles = groups._profiles(min_shared - 1).select("item", "held")
            group_profiles = group_profiles.join(
                representatives.select("item", "baskets", "weight"), "item"
            )
            inter_group = materialize(
                groups._met_pairs(group_profiles).filter(is_edge(col("shared")))
            )
            intra_group = representatives.filter(
                is_edge(size("held"), 2 * col("baskets"))
            )
            degrees = inter_group.selectExpr(
                "stack(2, item_a, weight_b, item_b, weight_a)"
            )
            degrees = degrees.union(intra_group.selectExpr("item", "weight - 1")).toDF(
                "item", "amount"
            )
            member_degrees = _expand_to_members(members, _sum_by_item(degrees))
            # Members of a group with any edge are all connected, possibly through another group.
            star_edges = member_degrees.filter("item != leader").select(
                "item", "leader"
            )
            pairs = pairs.union(inter_group.select(pairs.columns)).union(star_edges)
            counts = counts.union(member_degrees.select("item", "amount"))
        return pairs, _totals(profiles, counts).toDF("item", "links")

    def _profiles(self, num_deferred: int, and_all_long: bool = False) -> DataFrame:
        """Return each item's basket count (``baskets``) and sorted deferred baskets (``held``)."""
        order = [desc("size"), desc("basket")]
        max_deferred = max(num_deferred, MAX_HELD) if and_all_long else num_deferred
        is_large = col("size") > BLOCK_ITEMS
        eligible = self.entries if num_deferred else self.entries.filter(is_large)
        largest = get_top_n_per_key(eligible, ["item"], order, max_deferred, "place")
        deferred = largest.filter(is_large | (col("place") <= num_deferred)).groupBy(
            "item"
        )
        return (
            self.entries.groupBy("item")
            .agg(count("*").alias("baskets"))
            .join(
                deferred.agg(sort_array(collect_list("basket")).alias("held")),
                "item",
                "left",
            )
            .withColumn("held", coalesce("held", array()))
        )

    def _met_pairs(self, profiles: DataFrame) -> DataFrame:
        """Count each candidate pair's ``shared`` baskets and those deferred by both (``held``)."""
        deferred_overlap = F.max(size(array_intersect("a.held", "b.held")))
        agg_exprs = [
            F.max(f"{side}.{name}").alias(f"{name}_{side}")
            for name in profiles.drop("item", "held").columns
            for side in "ab"
        ]
        return (
            self._meetings(profiles)
            .groupBy(col("a.item").alias("item_a"), col("b.item").alias("item_b"))
            .agg(
                (count("*") + deferred_overlap).alias("shared"),
                *agg_exprs,
                deferred_overlap.alias("held"),
            )
        )

    def _reach(self, weights: DataFrame) -> DataFrame:
        """Sum ``weight`` over each item's distinct co-occurring items, including the item itself.

        This is the total for its largest basket plus the items that co-occur only outside it.
        """
        profiles = self._profiles(1).join(weights, "item")
        largest_differs = col("a.held") != col("b.held")
        weight_exprs = [
            when(
                every(col(f"{side}.open") & largest_differs), F.max(f"{other}.weight")
            ).alias(side)
            for side, other in ("ab", "ba")
        ]
        outside_weights = (
            self._meetings(profiles)
            .groupBy(col("a.item").alias("item_a"), col("b.item").alias("item_b"))
            .agg(*weight_exprs)
            .selectExpr("stack(2, item_a, a, item_b, b)")
        )
        basket_weights = (
            self.entries.join(weights, "item").groupBy("basket").sum("weight")
        )
        largest = profiles.select("item", col("held")[0].alias("basket"))
        inside_weights = self.hot_baskets.join(
            largest, basket_weights.toDF("basket", "amount")
        )
        return _sum_by_item(
            inside_weights.select("item", "amount").union(outside_weights)
        )

    def _meetings(self, profiles: DataFrame) -> DataFrame:
        """Return one row per pair ``a``, ``b`` and shared basket not deferred by both items."""
        not_deferred = ~array_contains("held", col("basket"))
        members = self.hot_items.join(self.entries, profiles).select(
            "basket",
            ceil(col("size") / BLOCK_ITEMS).alias("blocks"),
            struct(*profiles.columns, not_deferred.alias("open")).alias("member"),
        )
        replicated = members.filter("member.open").select(
            "basket",
            explode(sequence(lit(0), col("blocks") - 1)).alias("block"),
            col("member").alias("visitor"),
        )
        salted = members.select(
            "basket",
            pmod(F.hash("member.item"), "blocks").alias("block"),
            col("member").alias("host"),
        )
        left, right = col("visitor"), col("host")
        dedup_condition = ~right.open | (left.item < right.item)
        pairs = replicated.join(salted, ["basket", "block"]).filter(dedup_condition)
        return pairs.select(
            least(left, right).alias("a"), greatest(left, right).alias("b")
        )


def _group_equivalent_items(profiles: DataFrame, *keys: str) -> DataFrame | None:
    """Add each group's representative (``leader``) and size (``weight``); return None if empty."""
    if profiles.isEmpty():
        return None
    groups = profiles.groupBy(*keys).agg(
        F.min("item").alias("leader"), count("*").alias("weight")
    )
    return materialize(HotKeys.of(profiles, *keys).join(profiles, groups))


def _filter_representatives(members: DataFrame) -> DataFrame:
    return members.filter("item = leader")


def _build_representative_baskets(members: DataFrame) -> Baskets:
    deferred = _filter_representatives(members).select(
        "item", explode("held").alias("basket")
    )
    return Baskets(deferred, "basket", "item")


def _expand_to_members(members: DataFrame, group_amounts: DataFrame) -> DataFrame:
    amounts = group_amounts.withColumnRenamed("item", "leader")
    return HotKeys.of(members, "leader").join(members.select("item", "leader"), amounts)


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("explode(array(item_a, item_b)) AS item", "1L AS amount")


def _totals(profiles: DataFrame, counts: DataFrame) -> DataFrame:
    return _sum_by_item(counts.union(profiles.selectExpr("item", "0L")))


def _sum_by_item(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy("item").agg(F.sum("amount").alias("amount"))
