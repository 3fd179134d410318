"""Executor-side step of the top-k similarity search: count overlaps and prune candidate pairs.

Pairs are stored as one array per column of ``OVERLAP_COLUMNS``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SET_COLUMNS = ("set_id", "size", "common")
OTHER_SET_COLUMNS = ("other_id", "other_size", "other_common")
OVERLAP_COLUMNS = (*SET_COLUMNS, *OTHER_SET_COLUMNS, "shared")

_ROWS_PER_STEP = 1000
# Candidates for large sets are buffered for this many steps, then pruned before being emitted.
_STEPS_PER_FLUSH = 32


def count_top_k_candidates(
    postings_df: DataFrame, k: int, max_small_size: int, num_partitions: int
) -> DataFrame:
    """Return the pairs that could rank in a set's top ``k``, with their ``shared`` member count.

    ``postings_df`` has a row per small set and member, in which ``OTHER_SET_COLUMNS`` list the sets
    containing that member. Sets larger than ``max_small_size`` have no such rows, and get their
    small candidates by reversing the pairs counted for small sets. A set's ``common`` members are
    not counted yet, so a pair is kept if sharing them could put it in the top ``k``.
    """

    # These functions are nested so they are pickled by value and executors do not need the package.
    def find_group_boundaries(sorted_keys: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.diff(sorted_keys, prepend=-1, append=-1))

    def rebatch_by_set(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_STEP):
                buffer.append(batch.slice(start, _ROWS_PER_STEP))
                [combined] = pa.Table.from_batches(buffer).combine_chunks().to_batches()
                last_set_start = int(
                    find_group_boundaries(combined["set_id"].to_numpy())[-2]
                )
                buffer = [combined.slice(last_set_start)]
                if last_set_start:
                    yield combined.slice(0, last_set_start)
        yield from buffer

    def count_overlaps(batch: pa.RecordBatch) -> list[np.ndarray]:
        left = [batch[name].to_numpy() for name in SET_COLUMNS]
        right = [batch[name].flatten().to_numpy() for name in OTHER_SET_COLUMNS]
        left_idx = np.repeat(
            np.arange(len(batch)), batch["other_id"].value_lengths().to_numpy()
        )
        pair_keys = (
            np.unique(left[0], return_inverse=True)[1][left_idx] * (right[0].max() + 1)
            + right[0]
        )
        order = np.argsort(pair_keys)
        boundaries = find_group_boundaries(pair_keys[order])
        right_idx, shared = order[boundaries[:-1]], np.diff(boundaries)
        ids_differ = left[0][left_idx[right_idx]] != right[0][right_idx]
        right_idx, left_idx = right_idx[ids_differ], left_idx[right_idx[ids_differ]]
        return [
            *(col[left_idx] for col in left),
            *(col[right_idx] for col in right),
            shared[ids_differ],
        ]

    def prune_candidates(pairs: list[np.ndarray]) -> pa.RecordBatch:
        set_id, size, common, _, other_size, other_common, shared = pairs
        max_shared = shared + np.minimum(common, other_common)
        min_similarity, max_similarity = (
            overlap / (size + other_size - overlap) for overlap in (shared, max_shared)
        )
        keep_mask = np.ones(len(shared), bool)
        for start, end in pairwise(find_group_boundaries(set_id)):
            if end - start > k:
                lower = min_similarity[start:end]
                upper = max_similarity[start:end]
                threshold = np.partition(lower, -k)[-k]
                # Candidates are sorted by id, so only the first ones can win a tie.
                can_win_tie = np.cumsum(lower >= threshold) <= k
                keep_mask[start:end] = (upper > threshold) | (
                    (upper == threshold) & can_win_tie
                )
        return pa.record_batch([col[keep_mask] for col in pairs], names=OVERLAP_COLUMNS)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(rebatch_by_set(batches), _STEPS_PER_FLUSH):
            reversed_pairs = []
            for pairs in map(count_overlaps, batch_group):
                yield prune_candidates(pairs)
                left, right, shared = pairs[:3], pairs[3:6], pairs[6]
                is_large = right[1] > max_small_size
                reversed_pairs.append(
                    [col[is_large] for col in (*right, *left, shared)]
                )
            candidates = np.concatenate(reversed_pairs, axis=1)
            yield prune_candidates(
                list(candidates[:, np.argsort(candidates[0], kind="stable")])
            )

    partitioned_df = postings_df.repartition(
        num_partitions, "set_id"
    ).sortWithinPartitions("set_id")
    return partitioned_df.mapInArrow(
        process_partition, ", ".join(f"{name} bigint" for name in OVERLAP_COLUMNS)
    )
