"""A deterministic shuffle into shards whose row counts differ by at most one.

Rows are numbered in id order. A keyed Feistel network permutes the row numbers, and cycle walking
keeps the results below the row count (Black and Rogaway, "Ciphers with Arbitrary Finite Domains",
2002). Shard and slot are the remainder and quotient of dividing by the shard count. The mapping
between row numbers and positions can be computed in either direction from the row count and the
seed alone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, struct, xxhash64

from playlog.llm.frames import workspace
from playlog.operators.ranking import assign_row_numbers

_ROUNDS = 8


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the output function of the SplitMix64 generator."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


@dataclass(frozen=True)
class Permutation:
    """An invertible pseudo-random permutation of the integers from 0 to ``size`` - 1."""

    size: int
    seed: int = 0

    def positions(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to shuffled positions, where a position is ``slot * n_shards + shard``."""
        return self._walk(row_numbers, range(_ROUNDS))

    def numbers(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers."""
        return self._walk(positions, range(_ROUNDS)[::-1])

    def _network(self, rounds: range) -> Callable[[np.ndarray], np.ndarray]:
        half_bits = (max(self.size - 1, 1).bit_length() + 1) // 2
        mask = np.uint64(2**half_bits - 1)
        round_keys = [
            xxhash.xxh3_64_intdigest(f"{self.seed}/{index}".encode())
            for index in rounds
        ]

        def permute(values: np.ndarray) -> np.ndarray:
            left, right = values >> half_bits, values & mask
            for key in round_keys:
                left, right = right, left ^ _splitmix64(right + np.uint64(key)) & mask
            return right << half_bits | left

        return permute

    def _walk(self, values: np.ndarray, rounds: range) -> np.ndarray:
        values = np.array(values, np.int64).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only numbers from 0 to {self.size - 1} are permuted.")
        # The network's domain is at most four times the size, so cycle walking needs few iterations.
        permute = self._network(rounds)
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)


def assign_shards(
    df: DataFrame, n_shards: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it.

    The result depends on the rows and the seed, not on input order or partitioning. Rows with the
    same ``key`` are ordered by a hash of all columns, null keys sort first, and each duplicate row
    gets its own slot. Texts pass through unchanged, even if null, empty or very long. Existing
    ``shard`` and ``slot`` columns are replaced, all others are preserved, and empty input yields
    an empty result.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    df = df.drop("shard", "slot")
    row_structs = df.select(struct("*").alias("row"))
    ordered = row_structs.orderBy(col("row")[key], xxhash64(col("row").cast("string")))
    with workspace(df.sparkSession):
        numbered = assign_row_numbers(ordered, "number")
    permutation = Permutation(numbered.count(), seed)

    @arrow_udf("long")
    def compute_positions(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.positions(row_numbers.to_numpy()))

    passthrough_cols = [col("row")[name].alias(name) for name in df.columns]
    return numbered.withColumn("position", compute_positions("number")).select(
        *passthrough_cols,
        (col("position") % n_shards).cast("int").alias("shard"),
        expr(f"position div {int(n_shards)}").alias("slot"),
    )


def write_shards(df: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned into ``shard=N`` subdirectories.

    Reading a shard's files in name order yields its rows in slot order. A large shard is written
    by multiple tasks, each handling one range of slots.
    """
    partitioned = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    partitioned.write.partitionBy("shard").parquet(output_dir)
