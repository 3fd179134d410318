"""Detect documents that contain benchmark items, even if the passages are reordered.

Documents and items are joined on *seeds*, which are hashes of word n-grams. Pairs whose seeds could
cover enough of the item are verified by greedy string tiling: the longest common word sequences are
marked first, and no word is used twice (Wise, "String Similarity via Greedy String Tiling and
Running Karp-Rabin Matching", 1993). A pair matches if its tiles cover enough of the item.

The benchmark can be any size, because only a fixed-size Bloom filter is broadcast. The filter
prunes non-matching document seeds before the join and has no false negatives.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    posexplode,
    sequence,
    shiftrightunsigned,
)

from playlog.llm.frames import (
    map_texts,
    row_key,
    slice_text_batches,
    sanitise_utf8,
    drop_rejected,
    workspace,
)
from playlog.llm.words import (
    Tokens,
    Windows,
    as_lists,
    normalise_texts,
    lengths_to_offsets,
    rolling_hashes,
)
from playlog.operators.joins import salted_join, skew_join
from playlog.scratch import materialize

# The Bloom filter has 2**20 blocks of 64 bits: 8 MB, enough for about ten million seeds.
_BLOOM_INDEX_BITS = 20

_TILES_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in ("item_start", "start", "length")])
)
_TILED_PAIRS_SCHEMA = """key struct<doc_id: long, text_hash: long>, item_id long, item_words long, covered long,
            tiles array<struct<item_start: long, start: long, length: long>>"""


class _TilingSequence:
    """A text's word hashes and a mask of the words already covered by a tile."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.marked = np.zeros(len(words), bool)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and Karp-Rabin hashes of all unmarked windows of ``length``."""
        marked_cumsum = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
        return starts, rolling_hashes(self.words, length)[starts]

    def is_free(self, start: int, length: int) -> bool:
        return not self.marked[start : start + length].any()


def _mark_tiles(
    item: _TilingSequence, text: _TilingSequence, length: int
) -> Iterator[tuple[int, int, int]]:
    """Mark and yield matches of ``length`` from left to right, skipping any that overlap a tile."""
    item_starts, item_hashes = item.free_windows(length)
    starts, hashes = text.free_windows(length)
    is_shared = np.isin(hashes, item_hashes)
    starts_by_hash = defaultdict(list)
    for start, window_hash in zip(
        starts[is_shared].tolist(), hashes[is_shared].tolist()
    ):
        starts_by_hash[window_hash].append(start)
    for item_start, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
        while starts_by_hash[window_hash] and item.is_free(item_start, length):
            start = heapq.heappop(starts_by_hash[window_hash])
            item_span = slice(item_start, item_start + length)
            text_span = slice(start, start + length)
            if (
                text.is_free(start, length)
                and (item.words[item_span] == text.words[text_span]).all()
            ):
                item.marked[item_span] = text.marked[text_span] = True
                yield item_start, start, length


def greedy_tiles(
    item_words: np.ndarray, text_words: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return the item offset, text offset and length of each tile, longest first."""
    item = _TilingSequence(item_words)
    text = _TilingSequence(text_words)

    def has_match(length: int) -> bool:
        return bool(
            np.isin(text.free_windows(length)[1], item.free_windows(length)[1]).any()
        )

    tiles = []
    lengths = range(min(len(item_words), len(text_words)), min_match - 1, -1)
    # A match implies matches of all shorter lengths, so binary search finds the longest remaining.
    while lengths := lengths[bisect_left(lengths, True, key=has_match) :]:
        tiles.extend(_mark_tiles(item, text, lengths[0]))
        lengths = range(min(lengths[0] - 1, (~item.marked).sum()), min_match - 1, -1)
    return tiles


@dataclass(frozen=True)
class _SeedExtractor:
    min_match: int

    def of_items(self, texts: pa.Array) -> list[pa.Array | np.ndarray]:
        windows = Windows(Tokens.of(normalise_texts(texts)), self.min_match)
        seeds = as_lists(
            windows.hashes().view(np.int64), lengths_to_offsets(windows.counts)
        )
        return [windows.tokens.lengths, seeds]

    def of_documents(self, texts: pa.Array, bloom_filter: np.ndarray) -> list[pa.Array]:
        """Return each document's seeds that pass the Bloom filter, and its text if any do."""
        windows = Windows(Tokens.of(normalise_texts(texts)), self.min_match)
        seeds = windows.hashes()
        blocks = bloom_filter[seeds >> 64 - _BLOOM_INDEX_BITS]
        is_hit = (
            blocks >> (seeds >> 32 & 63) & blocks >> (seeds >> 38 & 63) & 1
        ).astype(bool)
        hit_counts = np.bincount(windows.owners[is_hit], minlength=len(texts))
        candidate_texts = texts.take(
            pa.array(np.arange(len(texts)), mask=hit_counts == 0)
        )
        return [
            as_lists(seeds[is_hit].view(np.int64), lengths_to_offsets(hit_counts)),
            candidate_texts,
        ]


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter in which each seed sets two bits of one 64-bit block."""
    bitmask_sql = (
        "shiftleft(1L, int(seed >> 32 & 63)) | shiftleft(1L, int(seed >> 38 & 63))"
    )
    block_index = shiftrightunsigned("seed", 64 - _BLOOM_INDEX_BITS)
    blocks = seeds.groupBy(block_index).agg(bit_or(expr(bitmask_sql)))
    indices, values = (column.to_numpy() for column in blocks.toArrow().columns)
    bloom_filter = np.zeros(2**_BLOOM_INDEX_BITS, np.int64)
    bloom_filter[indices] = values
    return bloom_filter.view(np.uint64)


def _selective_seeds(
    items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return each item's seeds and the word positions they cover, pruning high-frequency seeds.

    A phrase shared by thousands of items would join all of them to every document containing it.
    Each item therefore drops its most frequent seeds, provided the words they cover stay below the
    required coverage (``needed``). Those words count as matched for every document (``granted``)
    during candidate generation.
    """
    items_with_seeds = map_texts(
        items, _SeedExtractor(min_match).of_items, "item_words long, seeds array<long>"
    )
    min_words = greatest(ceil(col("item_words") * min_coverage - 1e-9), lit(1)).cast(
        "int"
    )
    seeds = (
        items_with_seeds.select(
            "item",
            min_words.alias("needed"),
            posexplode("seeds").alias("start", "seed"),
        )
        .groupBy("item", "needed", "seed")
        .agg(
            collect_list(sequence("start", col("start") + min_match - 1)).alias("words")
        )
        .withColumn("words", array_distinct(flatten("words")))
    )
    seeds_with_freq = skew_join(
        seeds, seeds.groupBy("seed").agg(count("*").alias("holders")), "seed"
    )
    thresholds = (
        seeds_with_freq.withColumn("word", explode("words"))
        .groupBy("item", "needed", "word")
        .agg(F.max("holders").alias("holders"))
        .groupBy("item", "needed")
        .agg(expr("sort_array(collect_list(holders), false) as ranked"))
        .selectExpr("item", "ranked", "element_at(ranked, needed) as most_holders")
        .selectExpr(
            "item",
            "most_holders",
            "array_position(ranked, most_holders) - 1 as granted",
        )
    )
    return seeds_with_freq.join(thresholds, "item").filter("holders <= most_holders")


def _tile_pairs(pairs: DataFrame, min_match: int) -> DataFrame:
    def tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            items, texts = (
                Tokens.of(normalise_texts(batch[name]))
                for name in ("item_text", "text")
            )
            sequence_pairs = zip(items.by_text(), texts.by_text())
            tiles = [
                greedy_tiles(item, text, min_match) for item, text in sequence_pairs
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "item_id": batch["item_id"],
                    "item_words": items.lengths,
                    "covered": [
                        sum(length for *_, length in pair_tiles) for pair_tiles in tiles
                    ],
                    "tiles": pa.array(tiles, _TILES_TYPE),
                }
            )

    return pairs.mapInArrow(tile_batches, _TILED_PAIRS_SCHEMA)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Find document-item pairs whose tiles cover at least ``min_coverage`` of the item.

    ``benchmark`` has columns ``item_id, text``. Returns ``doc_id``, ``key``, ``item_id``,
    ``coverage`` and ``tiles`` (as 0-based word offsets). A tile spans at least ``min_match`` words.
    Matching ignores case and punctuation.

    Null texts, empty texts and items shorter than ``min_match`` never match. Texts are not
    truncated. Ties on match length are broken by earliest position in the item, then in the
    document. Duplicate rows count once, and null ids are preserved. Other columns are ignored, and
    the result is empty if either input is empty.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "A tile needs a word, and the coverage must be above 0 and at most 1."
        )
    spark = documents.sparkSession
    item_key = expr("struct(bigint(item_id) as item_id, xxhash64(text) as hash)")
    with workspace(spark) as scratch:
        items = benchmark.select(item_key.alias("item"), sanitise_utf8()).distinct()
        item_seeds = scratch.keep(_selective_seeds(items, min_match, min_coverage))
        bloom_filter = spark.sparkContext.broadcast(_build_bloom_filter(item_seeds))
        docs_with_seeds = map_texts(
            documents.select(row_key(), sanitise_utf8()),
            lambda texts: _SeedExtractor(min_match).of_documents(
                texts, bloom_filter.value
            ),
            "seeds array<long>, text string",
        )
        candidate_docs = scratch.keep(docs_with_seeds.filter("size(seeds) > 0"))

        doc_seeds = candidate_docs.select(
            "key", explode(array_distinct("seeds")).alias("seed")
        )
        candidate_pairs = (
            salted_join(doc_seeds, item_seeds, "seed", spread_by="key")
            .groupBy("key", "item", "needed", "granted")
            .agg(expr("size(array_distinct(flatten(collect_set(words)))) as seeded"))
            .filter("seeded + granted >= needed")
        )
        pairs = scratch.keep(candidate_pairs.select("key", "item.hash", "item"))
        item_texts = items.selectExpr("item.hash", "item", "text as item_text")
        pairs = salted_join(pairs, item_texts, ["hash", "item"], spread_by="key")
        text_pairs = pairs.join(candidate_docs, "key").select(
            "key", "item.item_id", "item_text", "text"
        )
        tiled_pairs = _tile_pairs(text_pairs, min_match)
        return materialize(
            tiled_pairs.withColumn("coverage", expr("covered / item_words"))
            .select("key.doc_id", "key", "item_id", "coverage", "tiles")
            .filter(col("coverage") >= min_coverage)
            .distinct()
        )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Drop documents flagged by :func:`find_contamination`, preserving all input columns."""
    return drop_rejected(
        documents, find_contamination(documents, benchmark, min_match, min_coverage)
    )
