"""Corpus-wide aggregation of word windows, with totals joined back to the source texts.

A corpus has as many windows as words, and one Spark row per window would be several times the size
of the text. Windows are therefore shuffled in arrays:

1. The texts are tokenised once, into *blocks* of a few megabytes.
2. Each block pre-aggregates its windows and sends each distinct one to its hash *bucket*. However
   frequent a window is, its bucket receives one entry per block.
3. Spark groups the requests by bucket. Each bucket responds with the other blocks' contribution to
   every entry, in request order. Responses need no keys and are mostly zero.
4. Spark cogroups the responses with the tokens by block.

One 64-bit hash selects the bucket, and an independent one identifies windows within it. Bucket size
stays constant as the corpus grows, so the collision rate is about 1 in 10**13 windows.

With millions of blocks and buckets, the arrays would shrink to one window each, and a frequent
word's bucket would receive entries from every block. Entries therefore go through a tree
aggregation, whose intermediate nodes (*relays*) each combine some blocks' entries for a range of
buckets. The tree depth keeps every group at about the size of a block and does not affect totals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, lit
from pyspark.sql.types import ArrayType, StructType

from playlog.llm.frames import slice_text_batches
from playlog.llm.words import (
    SECOND_BASE,
    Tokens,
    Windows,
    as_lists,
    distinct,
    lengths_to_offsets,
    run_offsets,
)
from playlog.operators.joins import union_all
from playlog.scratch import ScratchFolder
from playlog.session import get_shuffle_partitions

# A task needs about 60 times this much memory. Buckets are sized to fit the same budget.
BLOCK_BYTES = 4 << 20
_BLOCK_BYTES_PER_WINDOW = 4
# A block emits one array per this many bytes of text. By default, relays start at about 100 GB.
_BLOCK_BYTES_PER_ARRAY = 256
_MIN_FAN = 64

# Nearly all counts fit in one byte. This sentinel means the value is next in the overflow array.
_OVERFLOW_MARKER = 255
_PACKED_NUMBERS_TYPE = "struct<small: binary, large: array<long>>"

_BLOCK_SCHEMA = (
    "block long, words long, lengths array<long>, vocabulary binary, codes binary"
)
_REQUEST_SCHEMA = (
    f"block long, bucket long, homes binary, hashes binary, own {_PACKED_NUMBERS_TYPE}"
)
_RESPONSE_SCHEMA = (
    f"block long, bucket long, others {_PACKED_NUMBERS_TYPE}, nonzero long"
)


@dataclass(frozen=True)
class Block:
    """A batch of tokenised texts and their other columns. ``number`` + row index is a unique row ID."""

    number: int
    rows: pa.StructArray
    tokens: Tokens

    def packed(self) -> pa.RecordBatch:
        # Frequent words have low codes, so the codes compress best when split into byte planes.
        planes = self.tokens.codes.view(np.uint8).reshape(-1, 4).T.tobytes()
        return pa.record_batch(
            {
                "block": [self.number],
                "words": [len(self.tokens.codes)],
                "lengths": [self.tokens.lengths],
                "vocabulary": [self.tokens.vocabulary.tobytes()],
                "codes": [pa.compress(planes, "zstd", asbytes=True)],
                "rows": as_lists(self.rows, np.array([0, len(self.rows)])),
            }
        )

    @classmethod
    def unpacked(cls, packed: pa.RecordBatch | pa.Table) -> Iterator[Block]:
        for index in range(len(packed)):
            row = {name: packed[name][index] for name in packed.column_names}
            planes = pa.decompress(
                row["codes"].as_buffer(), 4 * row["words"].as_py(), "zstd"
            )
            tokens = Tokens(
                np.frombuffer(row["vocabulary"].as_py(), np.uint64),
                np.frombuffer(planes, np.uint8).reshape(4, -1).T.ravel().view(np.int32),
                row["lengths"].values.to_numpy(),
            )
            yield cls(row["block"].as_py(), row["rows"].values, tokens)


def _as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of ``values``, split at ``offsets``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _from_binary(rows: pa.Array, kind: type) -> np.ndarray:
    joined = pc.binary_join(
        as_lists(rows, np.array([0, len(rows)])), pa.scalar(b"", rows.type)
    )
    return np.frombuffer(joined[0].as_buffer(), kind)


def _pack_numbers(values: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
    small = np.minimum(values.view(np.uint64), _OVERFLOW_MARKER).astype(np.uint8)
    overflow = np.flatnonzero(small == _OVERFLOW_MARKER)
    fields = [
        _as_binary(small, offsets),
        as_lists(values[overflow], overflow.searchsorted(offsets)),
    ]
    return pa.StructArray.from_arrays(fields, ["small", "large"])


def _unpack_numbers(rows: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the values and offsets encoded by :func:`_pack_numbers`."""
    small, large = rows.combine_chunks().flatten()
    values = _from_binary(small, np.uint8).astype(np.int64)
    values[values == _OVERFLOW_MARKER] = large.flatten().to_numpy()
    return values, lengths_to_offsets(pc.binary_length(small).to_numpy())


def _aggregate_by_hash(
    hashes: np.ndarray, values: np.ndarray, combine: np.ufunc
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one index per distinct hash, the rank of every hash, and the aggregate for each rank."""
    unique_indices, ranks = distinct(hashes)
    totals = (
        values[unique_indices]
        if combine.identity is None
        else np.zeros(len(unique_indices), np.int64)
    )
    combine.at(totals, ranks, values)
    return unique_indices, ranks, totals


@dataclass(frozen=True)
class ShuffleRoute:
    """A route to one of ``fan ** hops`` buckets, where each hop selects one of ``fan`` bucket ranges.

    Every hop but the last ends at a relay, which acts as a bucket upstream and a block downstream.
    """

    fan: int
    hops: int

    @classmethod
    def to(cls, min_buckets: int, max_fan: int, sweeps: int) -> ShuffleRoute:
        """Build the shortest route to at least ``min_buckets`` buckets, with whole ranges per pass."""
        hops = next(hops for hops in count(1) if max_fan**hops >= min_buckets)
        return cls(ceil(min_buckets ** (1 / hops) / sweeps) * sweeps, hops)

    @property
    def buckets(self) -> int:
        return self.fan**self.hops

    @property
    def onward(self) -> ShuffleRoute:
        return ShuffleRoute(self.fan, self.hops - 1)

    def send(
        self,
        sender_id: int,
        salt: int,
        homes: np.ndarray,
        hashes: np.ndarray,
        own: np.ndarray,
    ) -> pa.RecordBatch:
        """Build one request row per next-hop destination.

        Entries must be sorted by target bucket (``homes``). Senders with equal ``salt`` share relays.
        """
        range_size = self.onward.buckets
        destinations = homes // range_size * range_size + salt % range_size
        runs = run_offsets(destinations)
        num_rows = len(runs) - 1
        is_last_hop = self.hops == 1
        return pa.record_batch(
            {
                "block": np.full(num_rows, sender_id),
                "bucket": destinations[runs[:-1]],
                "homes": (
                    pa.nulls(num_rows, pa.binary())
                    if is_last_hop
                    else _as_binary(homes, runs)
                ),
                "hashes": _as_binary(hashes, runs),
                "own": _pack_numbers(own, runs),
            }
        )


def _build_responses(
    requests: pa.Table, others: np.ndarray, offsets: np.ndarray, nonzero: int
) -> pa.Table:
    return pa.table(
        {
            "block": requests["block"],
            "bucket": requests["bucket"],
            "others": _pack_numbers(others, offsets),
            "nonzero": nonzero * (np.arange(len(requests)) == 0),
        }
    )


class _Relay:
    """An intermediate aggregation node. Entries are sorted so results do not depend on input order."""

    def __init__(self, requests: pa.Table, combine: np.ufunc):
        self._asked = requests
        self._own, self._offsets = _unpack_numbers(requests["own"])
        self._homes = _from_binary(requests["homes"].combine_chunks(), np.int64)
        self._hashes = _from_binary(requests["hashes"].combine_chunks(), np.uint64)
        self._order = np.lexsort((self._hashes, self._homes))
        self._runs = run_offsets(self._homes[self._order], self._hashes[self._order])
        self._sums = combine.reduceat(self._own[self._order], self._runs[:-1])

    def questions(self, route: ShuffleRoute) -> pa.RecordBatch:
        relay_id = self._asked["bucket"][0].as_py()
        indices = self._order[self._runs[:-1]]
        return route.send(
            relay_id, relay_id, self._homes[indices], self._hashes[indices], self._sums
        )

    def answers(self, responses: pa.Table) -> pa.Table:
        remote_deltas, _ = _unpack_numbers(responses.sort_by("bucket")["others"])
        totals = np.empty_like(self._own)
        totals[self._order] = np.repeat(self._sums + remote_deltas, np.diff(self._runs))
        nonzero = pc.sum(responses["nonzero"]).as_py()
        return _build_responses(self._asked, totals - self._own, self._offsets, nonzero)


@dataclass(frozen=True)
class WindowAggregation:
    """Definition of an aggregation over word windows.

    ``windows`` returns a block's windows for one of the ``widths``, with a value for each.
    ``combine`` is ``np.add`` or ``np.minimum``. Each width's buckets are aggregated in ``sweeps``
    passes, and only one pass has shuffle data on disk at a time.
    """

    widths: Sequence[int]
    windows: Callable[[Block, int], tuple[Windows, np.ndarray]]
    combine: np.ufunc
    sweeps: int = 1

    def questions(
        self, block: Block, width: int, route: ShuffleRoute, pass_index: int
    ) -> pa.RecordBatch:
        windows, values = self.windows(block, width)
        hashes = windows.hashes()
        # Buckets are range-partitioned by hash, so sorting responses by bucket also sorts by hash.
        bucket_ids = ((hashes >> 32) * np.uint64(route.buckets) >> 32).view(np.int64)
        in_pass = np.flatnonzero(
            bucket_ids * self.sweeps // route.buckets == pass_index
        )
        unique_indices, _, partials = _aggregate_by_hash(
            hashes[in_pass], values[in_pass], self.combine
        )
        indices = in_pass[unique_indices]
        salt = xxhash.xxh3_64_intdigest(block.number.to_bytes(8))
        return route.send(
            block.number,
            salt,
            bucket_ids[indices],
            windows.hashes(SECOND_BASE)[indices],
            partials,
        )

    def answers(self, bucket: pa.Table) -> pa.Table:
        partials, offsets = _unpack_numbers(bucket["own"])
        hashes = _from_binary(bucket["hashes"].combine_chunks(), np.uint64)
        _, ranks, totals = _aggregate_by_hash(hashes, partials, self.combine)
        return _build_responses(
            bucket, totals[ranks] - partials, offsets, np.count_nonzero(totals)
        )

    def totals(self, block: Block, responses: pa.Table) -> Iterator[WindowTotals]:
        for width in self.widths:
            windows, values = self.windows(block, width)
            _, ranks, partials = _aggregate_by_hash(
                windows.hashes(), values, self.combine
            )
            width_responses = responses.filter(
                pc.equal(responses["width"], width)
            ).sort_by("bucket")
            yield WindowTotals(
                windows, ranks, partials + _unpack_numbers(width_responses["others"])[0]
            )


@dataclass(frozen=True)
class WindowTotals:
    """A block's windows, their ``ranks`` by hash in the block, and each rank's corpus-wide total."""

    windows: Windows
    ranks: np.ndarray
    by_rank: np.ndarray

    def by_window(self) -> np.ndarray:
        return self.by_rank[self.ranks]


def _tokenise_blocks(texts: DataFrame, block_bytes: int, lower: bool) -> DataFrame:
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_id = TaskContext.get().partitionId() << 33
        for batch in slice_text_batches(batches, block_bytes):
            tokens = Tokens.of(
                pc.ascii_lower(batch["text"]) if lower else batch["text"]
            )
            yield Block(
                block_id, batch.drop_columns("text").to_struct_array(), tokens
            ).packed()
            block_id += len(batch)

    schema = StructType.fromDDL(_BLOCK_SCHEMA).add(
        "rows", ArrayType(texts.drop("text").schema)
    )
    return texts.mapInArrow(tokenise, schema)


def _resolve_requests(
    requests_df: DataFrame, aggregation: WindowAggregation, route: ShuffleRoute
) -> DataFrame:
    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        return aggregation.answers(bucket)

    def forward_requests(requests: pa.Table) -> pa.Table:
        return pa.table(_Relay(requests, aggregation.combine).questions(route.onward))

    def propagate_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        return _Relay(requests, aggregation.combine).answers(responses)

    by_bucket = requests_df.groupBy("bucket")
    if route.hops == 1:
        return by_bucket.applyInArrow(aggregate_bucket, _RESPONSE_SCHEMA)
    responses_df = _resolve_requests(
        by_bucket.applyInArrow(forward_requests, _REQUEST_SCHEMA),
        aggregation,
        route.onward,
    )
    return by_bucket.cogroup(responses_df.groupBy("block")).applyInArrow(
        propagate_responses, _RESPONSE_SCHEMA
    )


def _run_aggregation_pass(
    blocks: DataFrame,
    aggregation: WindowAggregation,
    width: int,
    route: ShuffleRoute,
    pass_index: int,
) -> DataFrame:
    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in Block.unpacked(batch):
                yield aggregation.questions(block, width, route, pass_index)

    responses_df = _resolve_requests(
        blocks.mapInArrow(build_requests, _REQUEST_SCHEMA), aggregation, route
    )
    return responses_df.withColumn("width", lit(width))


class CountedCorpus:
    """Tokenised texts and their window totals, valid for the lifetime of ``scratch``.

    If ``lower`` is set, A-Z are lowercased. All columns except ``text`` are stored in ``Block.rows``.
    """

    def __init__(
        self,
        texts: DataFrame,
        aggregation: WindowAggregation,
        scratch: ScratchFolder,
        block_bytes: int,
        *,
        lower: bool,
    ):
        self._tally = aggregation
        self._blocks = scratch.keep(_tokenise_blocks(texts, block_bytes, lower))
        num_words = self._blocks.agg(F.sum("words")).first()[0] or 0
        num_tasks = aggregation.sweeps * get_shuffle_partitions(texts.sparkSession)
        min_buckets = max(num_words * _BLOCK_BYTES_PER_WINDOW // block_bytes, num_tasks)
        max_fan = max(block_bytes // _BLOCK_BYTES_PER_ARRAY, _MIN_FAN)
        self.route = ShuffleRoute.to(min_buckets, max_fan, aggregation.sweeps)
        self._answers = union_all(
            scratch.keep(
                _run_aggregation_pass(
                    self._blocks, aggregation, width, self.route, pass_index
                )
            )
            for width in aggregation.widths
            for pass_index in range(aggregation.sweeps)
        )

    def lengths(self) -> DataFrame:
        """Return each text's ``length`` in words, along with its other columns."""
        zipped = self._blocks.select(inline(arrays_zip("rows", "lengths")))
        return zipped.select("rows.*", col("lengths").alias("length"))

    def distinct_windows(self, width: int) -> int:
        """Count the distinct windows of the given width that have a nonzero total."""
        return (
            self._answers.filter(col("width") == width).agg(F.sum("nonzero")).first()[0]
            or 0
        )

    def map_blocks(
        self, func: Callable[[Block, Iterator[WindowTotals]], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and its totals (one per width) and return the resulting rows."""
        aggregation = self._tally

        def process_block(packed: pa.Table, responses: pa.Table) -> pa.Table:
            (block,) = Block.unpacked(packed)
            return func(block, aggregation.totals(block, responses))

        by_block = self._blocks.groupBy("block").cogroup(self._answers.groupBy("block"))
        return by_block.applyInArrow(process_block, schema)
