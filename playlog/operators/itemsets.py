"""Exact mining of frequent pairs and triples, without materializing every pair in a basket.

Items are encoded by descending frequency, and an itemset is counted at its least frequent item, the
*anchor*. Each group of anchors receives the basket prefixes that precede them and counts itemsets
in NumPy arrays. This is parallel FP-growth (Li et al., "PFP: Parallel FP-Growth for Query
Recommendation", 2008), limited to three items. MLlib's implementation has no such limit and would
enumerate every subset of a large recurring basket.

A frequent anchor's baskets are sharded across many groups to keep each group small. Pair counts are
therefore aggregated first, and only globally frequent pairs are extended to triples.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, monotonically_increasing_id

from playlog.operators.joins import salted_join, skew_join, union_all
from playlog.scratch import ScratchFolder, materialize
from playlog.session import get_shuffle_partitions

# Target number of basket items per group. A single large basket can exceed it.
ITEMS_PER_GROUP = 2_000_000


def _preceding_positions(
    positions: np.ndarray, basket_starts: np.ndarray
) -> np.ndarray:
    """Return the flattened-array indices that precede each position within its basket."""
    starts = basket_starts[positions]
    lengths = positions - starts
    return np.repeat(starts - lengths.cumsum() + lengths, lengths) + np.arange(
        lengths.sum()
    )


def _basket_starts(baskets: np.ndarray) -> np.ndarray:
    is_start = np.diff(baskets, prepend=-1) != 0
    return np.maximum.accumulate(np.where(is_start, np.arange(len(baskets)), 0))


class _Anchor(NamedTuple):
    """An anchor's conditional pattern base: the ``items`` before it in a group's ``baskets``.

    ``needed`` is the local minimum support. An itemset below it cannot be globally frequent, even
    if it appears in all of the anchor's baskets in other groups.
    """

    number: int
    needed: int
    items: np.ndarray
    baskets: np.ndarray


def _iter_anchors(group: pa.Table, min_baskets: int) -> Iterator[_Anchor]:
    """Yield the group's anchors. ``supports`` holds their global support, and 0 for other items."""
    items, supports = (
        pc.list_flatten(group[name]).to_numpy() for name in ("items", "supports")
    )
    baskets = np.repeat(
        np.arange(len(group)), pc.list_value_length(group["items"]).to_numpy()
    )
    starts = _basket_starts(baskets)
    anchor_idx = np.flatnonzero(supports)
    anchor_idx = anchor_idx[np.argsort(items[anchor_idx], kind="stable")]
    for positions in filter(
        len, np.split(anchor_idx, np.flatnonzero(np.diff(items[anchor_idx])) + 1)
    ):
        first_idx = positions[0]
        prefix_idx = _preceding_positions(positions, starts)
        min_local_support = max(min_baskets - (supports[first_idx] - len(positions)), 1)
        yield _Anchor(
            items[first_idx], min_local_support, items[prefix_idx], baskets[prefix_idx]
        )


def _count_pairs(group: pa.Table, min_baskets: int) -> Iterator[pa.RecordBatch]:
    for anchor in _iter_anchors(group, min_baskets):
        second_items, counts = np.unique(anchor.items, return_counts=True)
        pairs = {
            "a": np.full_like(second_items, anchor.number),
            "b": second_items,
            "baskets": counts,
        }
        yield pa.record_batch(pairs).filter(counts >= anchor.needed)


def _count_triples(group: pa.Table, min_baskets: int) -> Iterator[pa.RecordBatch]:
    """Count triples in a group of basket rows and one frequent ``partners`` row per anchor ``a``."""
    partner_rows = group.filter(group["a"].is_valid())
    partners = dict(
        zip(partner_rows["a"].to_pylist(), partner_rows["partners"].to_numpy())
    )
    for anchor in _iter_anchors(group.filter(group["a"].is_null()), min_baskets):
        is_frequent = np.isin(anchor.items, partners.get(anchor.number, []))
        unique_items, _, codes, counts = np.unique_all(anchor.items[is_frequent])
        starts = _basket_starts(anchor.baskets[is_frequent])
        triples = []
        for second_item, positions in zip(
            unique_items, np.split(np.argsort(codes), counts.cumsum())
        ):
            triple_counts = np.bincount(codes[_preceding_positions(positions, starts)])
            third_codes = np.flatnonzero(triple_counts >= anchor.needed)
            columns = (
                anchor.number,
                second_item,
                unique_items[third_codes],
                triple_counts[third_codes],
            )
            triples.append(np.broadcast_arrays(*columns))
        if triples:
            yield pa.record_batch(
                list(np.hstack(triples)), names=["a", "b", "c", "baskets"]
            )


def _grouped_baskets(
    encoded: DataFrame, items_per_group: int, scratch: ScratchFolder
) -> tuple[DataFrame, DataFrame]:
    """Return the basket prefixes for each group ``g`` and the groups for each anchor ``a``."""
    ranked = encoded.selectExpr(
        "*", "row_number() over (partition by basket order by a) as reach"
    )
    anchors = scratch.keep(
        ranked.groupBy("a")
        .agg(expr("count(*) as support"), expr("sum(reach) as volume"))
        .selectExpr("*", f"least(volume div {items_per_group} + 1, support) as shards")
    )
    total_items = anchors.selectExpr("coalesce(sum(volume), 0)").first()[0]
    num_groups = max(
        get_shuffle_partitions(encoded.sparkSession), total_items // items_per_group
    )
    group_sql = f"pmod(xxhash64(a, shard), {num_groups}) as g"
    baskets = scratch.keep(
        salted_join(encoded, anchors, "a", spread_by="basket")
        .selectExpr("*", "pmod(xxhash64(basket), shards) as shard")
        .groupBy("basket")
        .agg(
            expr(
                f"sort_array(collect_list(struct(a, support, {group_sql}))) as entries"
            )
        )
    )
    last_anchor_sql = "int(size(entries) + 1 - array_position(reverse(entries.g), g))"
    supports_sql = (
        "transform(part, entry -> if(entry.g = g, entry.support, 0)) as supports"
    )
    prefixes = (
        baskets.selectExpr("entries", "explode(array_distinct(entries.g)) as g")
        .selectExpr("g", f"slice(entries, 1, {last_anchor_sql}) as part")
        .selectExpr("g", "part.a as items", supports_sql)
    )
    shards = anchors.selectExpr("a", "explode(sequence(0, shards - 1)) as shard")
    return prefixes, shards.selectExpr("a", group_sql)


def frequent_sets(
    basket_items: DataFrame, min_baskets: int, items_per_group: int = ITEMS_PER_GROUP
) -> DataFrame:
    """Find frequent pairs and triples in distinct (``basket``, ``item``) rows.

    Each result row has the sorted ``items`` and their support count, ``baskets``.
    """

    def mine_itemsets(df: DataFrame, count_fn: Callable, item_cols: str) -> DataFrame:
        def count_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from count_fn(pa.Table.from_batches(batches), min_baskets)

        schema = ", ".join(f"{name} bigint" for name in [*item_cols, "baskets"])
        partial_counts = (
            df.groupBy("g").applyInArrow(count_group, schema).groupBy(*item_cols)
        )
        total_counts = partial_counts.agg(expr("sum(baskets) as baskets"))
        return materialize(total_counts.filter(col("baskets") >= min_baskets))

    item_codes = materialize(
        basket_items.groupBy("item")
        .count()
        .filter(col("count") >= min_baskets)
        .orderBy(desc("count"), "item")
        .select("item", monotonically_increasing_id().alias("a"))
    )
    with ScratchFolder(basket_items.sparkSession) as scratch:
        encoded = salted_join(
            basket_items, item_codes, "item", spread_by="basket"
        ).drop("item")
        prefixes, anchor_groups = _grouped_baskets(encoded, items_per_group, scratch)
        pairs = mine_itemsets(prefixes, _count_pairs, "ab")
        partners = (
            pairs.groupBy("a")
            .agg(expr("collect_list(b) as partners"))
            .join(anchor_groups, "a")
        )
        itemsets = union_all(
            [
                pairs,
                mine_itemsets(union_all([prefixes, partners]), _count_triples, "abc"),
            ]
        )
    for column in "abc":
        itemsets = skew_join(
            itemsets, item_codes.toDF(f"item_{column}", column), column, "left"
        )
    return itemsets.selectExpr(
        "sort_array(array_compact(array(item_a, item_b, item_c))) as items", "baskets"
    )
