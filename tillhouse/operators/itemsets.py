"""Frequent itemset mining with exact support counts.

A normal-sized basket is collected into one array and its pairs are generated locally. A basket with more
than `block` lines (e.g. a house card used on a POS terminal with a stuck clock) is never collected in one task:
it stays one row per item and is mostly just probed for candidate itemsets generated from other baskets.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.sources.scratch import materialize

# Pruning infrequent items costs a shuffle, which only pays off once they exceed this fraction of all lines.
_REGROUP_THRESHOLD = 0.1


class Baskets:
    """Line items grouped into baskets. An itemset is frequent if at least `min_count` baskets contain it.

    The `basket_cols` and `item_col` columns must not be null; duplicate lines are allowed.
    """

    def __init__(
        self,
        lines: DataFrame,
        basket_cols: Sequence[str],
        item_col: str,
        min_count: int,
        block: int = 128,
    ):
        self._min_count, self._block = min_count, block
        capped_baskets = materialize(
            top_n_per_group(lines, basket_cols, [item_col], block + 1)
            .groupBy(*basket_cols)
            .agg(
                sort_array(collect_set(item_col)).alias("contents"),
                (count("*") > block).alias("is_large"),
            )
            .select(struct(*basket_cols).alias("basket"), "contents", "is_large")
        )
        self.count, large_count = capped_baskets.select(
            count("*"), count_if("is_large")
        ).first()
        self._small = capped_baskets.filter("NOT is_large").select("basket", "contents")
        self._large = None
        if large_count:
            keyed_lines = lines.select(
                struct(*basket_cols).alias("basket"), col(item_col).alias("item")
            )
            large_keys = capped_baskets.filter("is_large").select("basket")
            self._large = materialize(
                skew_safe_join(
                    keyed_lines, materialize(large_keys), "basket", "left_semi"
                ).distinct()
            )

    @cached_property
    def item_counts(self) -> DataFrame:
        """Each `item` and the `count` of baskets that contain it."""
        items = self._small.select(explode("contents").alias("item"))
        if self._large is not None:
            items = items.union(self._large.select("item"))
        return materialize(items.groupBy("item").count())

    def frequent_pairs(self) -> DataFrame:
        """Return frequent item pairs `a` < `b` with their `count` and the per-item counts `count_a` and `count_b`."""
        is_infrequent = col("count") < self._min_count
        small = self._small
        large = self._large
        infrequent_ratio = self.item_counts.agg(
            F.sum(when(is_infrequent, col("count"))) / F.sum("count")
        ).first()[0]
        if (infrequent_ratio or 0) > _REGROUP_THRESHOLD:
            small, large = self._cut_down_to(self.item_counts.filter(~is_infrequent), 2)
        pair_counts = (
            _count_pairs(small)
            if large is None
            else self._count_with_large(small, large)
        )
        pairs = pair_counts.filter(col("count") >= self._min_count)
        for side in "ab":
            pairs = skew_safe_join(
                pairs, self.item_counts.toDF(side, f"count_{side}"), side, "inner"
            )
        return pairs

    def frequent_sets(self) -> DataFrame:
        """Return frequent itemsets of size three or more, as sorted `items` arrays with their `count`.

        Each iteration extends only the frequent itemsets of the previous level by one item (Apriori).
        """
        pairs = materialize(self.frequent_pairs())
        frequent = pairs.select(array("a", "b").alias("items"))
        small, large = self._cut_down_to(
            frequent.select(explode("items").alias("item")).distinct(), 3
        )
        small_occurrences = small.select(
            array().cast("array<string>").alias("items"), col("contents").alias("rest")
        )
        small_occurrences = _extend_itemsets(_extend_itemsets(small_occurrences))
        if self._large is not None:
            large_occurrences = self._extend_by_probing(
                large.withColumn("items", array("item")), pairs
            )
        levels = []
        while not levels or not frequent.isEmpty():
            small_occurrences = _extend_itemsets(
                _filter_frequent_occurrences(
                    frequent, small_occurrences.filter(size("rest") > 0)
                )
            )
            candidates = small_occurrences.select("items")
            if self._large is not None:
                large_occurrences = self._extend_by_probing(
                    _filter_frequent_occurrences(frequent, large_occurrences), pairs
                )
                candidates = candidates.union(large_occurrences.select("items"))
            frequent = materialize(
                candidates.groupBy("items")
                .count()
                .filter(col("count") >= self._min_count)
            )
            levels.append(frequent)
        return reduce(DataFrame.union, levels)

    def _cut_down_to(
        self, items: DataFrame, min_size: int
    ) -> tuple[DataFrame, DataFrame | None]:
        """Prune the small and large baskets to `items`, dropping small baskets that fall below `min_size`."""
        items = items.select("item")
        has_min_size = size("contents") >= min_size
        lines = self._small.filter(has_min_size).select(
            "basket", explode("contents").alias("item")
        )
        contents = sort_array(collect_list("item")).alias("contents")
        small = (
            skew_safe_join(lines, items, "item", "left_semi")
            .groupBy("basket")
            .agg(contents)
            .filter(has_min_size)
        )
        large = self._large and skew_safe_join(
            self._large, items, "item", "left_semi"
        ).select("basket", "item")
        return small, large

    def _count_with_large(self, small: DataFrame, large: DataFrame) -> DataFrame:
        """Count every potentially frequent pair without enumerating all pairs in the largest baskets.

        Each item is deferred in its `min_count - 1` largest baskets. A frequent pair is still generated by the
        smallest basket that contains it (prefix filtering, as in set similarity joins). The deferred baskets are
        then probed for the candidate pairs that can still reach `min_count`; no other pair is materialized.
        """
        with_size = skew_safe_join(
            large, large.groupBy("basket").agg(count("*").alias("size")), "basket"
        )
        largest = top_n_per_group(
            with_size, ["item"], [desc("size"), "basket"], self._min_count - 1
        )
        deferred = materialize(largest.select("basket", "item"))
        blocks = materialize(
            with_size.join(deferred, ["basket", "item"], "left_anti")
            .groupBy(
                "basket",
                pmod(xxhash64("item"), ceil(col("size") / self._block)).alias("block"),
            )
            .agg(sort_array(collect_list("item")).alias("contents"))
        )
        candidates = _merge_pair_counts(
            _count_pairs(small.select("contents").union(blocks.select("contents"))),
            _count_cross_block_pairs(blocks),
        )
        for side in "ab":
            candidates = skew_safe_join(
                candidates,
                deferred.groupBy("item").count().toDF(side, f"aside_{side}"),
                side,
            )
        upper_bound = col("count") + zeroifnull("aside_a") + zeroifnull("aside_b")
        candidates = materialize(
            candidates.filter(upper_bound >= self._min_count).select("a", "b", "count")
        )
        both_directions = expr(
            "inline(array(struct(a AS item, b AS other), struct(b AS item, a AS other)))"
        )
        probes = skew_safe_join(
            candidates.select("a", "b", both_directions), deferred, "item", "inner"
        )
        matches = skew_safe_join(
            probes,
            self._large.toDF("basket", "other"),
            ["basket", "other"],
            "left_semi",
        )
        return _merge_pair_counts(
            candidates,
            matches.select("a", "b", "basket").distinct().groupBy("a", "b").count(),
        )

    def _extend_by_probing(self, occurrences: DataFrame, pairs: DataFrame) -> DataFrame:
        """Extend itemsets in large baskets using the frequent pairs of their most frequent `item`.

        Only paired items that are at least as frequent are probed, which keeps the fan-out small.
        """
        a_is_rarer = col("count_a") <= col("count_b")
        extensions = pairs.select(
            when(a_is_rarer, col("a")).otherwise(col("b")).alias("item"),
            when(a_is_rarer, col("b")).otherwise(col("a")).alias("partner"),
        )
        probes = skew_safe_join(occurrences, extensions, "item", "inner").select(
            "basket",
            col("partner").alias("item"),
            sort_array(array_append("items", col("partner"))).alias("items"),
        )
        return skew_safe_join(probes, self._large, ["basket", "item"], "left_semi")


def _count_pairs(arrays: DataFrame) -> DataFrame:
    """Count item pairs within sorted arrays of bounded length."""
    exploded = arrays.select("contents", posexplode("contents").alias("index", "a"))
    remaining_items = F.slice("contents", col("index") + 2, size("contents"))
    return (
        exploded.select("a", explode(remaining_items).alias("b"))
        .groupBy("a", "b")
        .count()
    )


def _count_cross_block_pairs(blocks: DataFrame) -> DataFrame:
    """Count item pairs that span two blocks of the same basket, parallelised by block."""
    replicated_blocks = blocks.filter(col("block") > 0).select(
        "basket",
        explode(sequence(lit(0), col("block") - 1)).alias("block"),
        col("contents").alias("visiting"),
    )
    return (
        replicated_blocks.join(blocks.hint("merge"), ["basket", "block"])
        .select("visiting", explode("contents").alias("one"))
        .select("one", explode("visiting").alias("other"))
        .groupBy(least("one", "other").alias("a"), greatest("one", "other").alias("b"))
        .count()
    )


def _merge_pair_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right).groupBy("a", "b").agg(F.sum("count").alias("count"))


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Extend each `items` array with each element of `rest`, the items that follow it in the basket."""
    return occurrences.select(
        "items", "rest", posexplode("rest").alias("index", "item")
    ).select(
        concat("items", array("item")).alias("items"),
        F.slice("rest", col("index") + 2, size("rest")).alias("rest"),
    )


def _filter_frequent_occurrences(
    frequent: DataFrame, occurrences: DataFrame
) -> DataFrame:
    return materialize(
        skew_safe_join(occurrences, frequent.select("items"), "items", "left_semi")
    )
