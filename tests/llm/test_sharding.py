from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from playlog.llm.queries import document_shards
from playlog.llm.sharding import Permutation, assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    documents,
    read_sample_rows,
)


@given(st.integers(0, 1100), st.integers(-5, 5))
def test_permutation_is_bijective_and_round_trips(size, seed):
    permutation = Permutation(size, seed)
    indices = list(range(size))
    positions = permutation.positions(indices)
    assert sorted(positions) == indices
    assert permutation.numbers(positions).tolist() == indices


def test_large_permutation_supports_random_access():
    permutation = Permutation(10**15 + 37)
    indices = [0, 1, 10**15 + 36]
    assert permutation.numbers(permutation.positions(indices)).tolist() == indices
    with pytest.raises(ValueError):
        permutation.positions([-1])


def test_positions_are_uncorrelated_with_input_order_neighbours_and_other_seeds():
    indices = np.arange(50_000)
    positions, other_positions = (
        Permutation(len(indices), seed).positions(indices) for seed in (0, 1)
    )
    for pair in [
        (indices, positions),
        (positions, other_positions),
        (positions[1:], positions[:-1]),
    ]:
        assert abs(np.corrcoef(*pair)[0, 1]) < 0.02


def test_edge_case_rows_get_contiguous_slots_independent_of_partitioning(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    sharded_df = assign_shards(docs_df.withColumn("slot", lit("replaced")), 5)
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    assert collect_row_counts(sharded_df, "doc_id", "text") == Counter(
        EDGE_CASE_DOCUMENTS
    )
    assert collect_row_counts(sharded_df, "slot", "shard") == Counter(
        divmod(n, 5) for n in range(len(EDGE_CASE_DOCUMENTS))
    )
    columns = ("doc_id", "text", "shard", "slot")
    assert collect_row_counts(
        assign_shards(docs_df.repartition(7), 5), *columns
    ) == collect_row_counts(sharded_df, *columns)


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(100).toDF("doc_id"), 3), str(tmp_path / "out")
    )
    for shard, size in enumerate([34, 33, 33]):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(size))


def test_empty_table(spark):
    assert assign_shards(documents(spark, []), 3).collect() == []


def test_query_shard_assignments_match_permutation(spark, sample_dir):
    rows = sorted(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    positions = Permutation(len(rows)).positions(range(len(rows))).tolist()
    expected = Counter(
        (
            doc_id,
            len(text.encode()) + 8,
            crc32(text.encode()),
            "rows",
            position % 24,
            position // 24,
            None,
        )
        for (doc_id, text), position in zip(rows, positions)
    )
    assert collect_row_counts(document_shards(spark, sample_dir), "*") == expected
