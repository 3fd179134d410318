from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest
from pyspark.sql.functions import lit, xxhash64

from playlog.llm.mixing import cyclic_weights, plan_mix
from playlog.llm.queries import source_mix, training_mix
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    documents,
    generate_text,
    read_sample_rows,
    words_of,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def allocate_by_water_filling(sizes, weights, share, epochs):
    """Allocate the budget by weight, redistributing any excess until no source exceeds its capacity."""
    targets, budget = {}, share * sum(sizes.values())
    while remaining := [source for source in sizes if source not in targets]:
        level = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capacities = {source: epochs * sizes[source] for source in remaining}
        capped = {
            source: capacity
            for source, capacity in capacities.items()
            if level * weights[source] > capacity
        }
        targets |= capped or {source: level * weights[source] for source in remaining}
    return targets


def test_schedule_matches_sequential_fair_queueing(spark):
    sources = ["hot", "hot", "hot", "mid", None]
    rows = [(n, generate_text(n, 1 + n % 17), sources[n % 5]) for n in range(300)]
    weights = {"hot": 1.0, "mid": 1.5, None: 5.0}
    weights_df = spark.createDataFrame(
        list(weights.items()), "source string, weight double"
    )
    mix = plan_mix(
        documents(spark, rows, DOCUMENTS_SCHEMA),
        weights_df,
        share=0.9,
        epochs=2,
        seed=4,
    )

    sizes = Counter(source for _, text, source in rows for _ in words_of(text))
    targets = allocate_by_water_filling(sizes, weights, 0.9, 2)
    scheduled_words = Counter()
    queue = []
    for epoch in (1, 2):
        for row in mix.entries.orderBy(xxhash64(lit(4), lit(epoch), "entry")).collect():
            if scheduled_words[source := row.entry.source] <= targets[source]:
                scheduled_words[source] += row.words
                queue.append(
                    (
                        scheduled_words[source] / targets[source],
                        epoch,
                        row.entry.doc_id,
                        row.words,
                    )
                )
    running_totals = accumulate(words for *_, words in sorted(queue))
    expected = [
        (*entry[1:3], total) for entry, total in zip(sorted(queue), running_totals)
    ]
    actual = collect_row_counts(mix.schedule, "epoch", "entry.doc_id", "mixed")
    assert actual == Counter(
        entry for entry in expected if entry[-1] <= 0.9 * sizes.total()
    )
    assert dict(mix.sources.select("source", "target").collect()) == pytest.approx(
        targets
    )


def test_budget_above_capacity_selects_all_edge_case_rows_in_each_epoch(spark):
    rows = [
        (doc_id, text, None if doc_id == 7 else "")
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    docs_df = documents(spark, rows, DOCUMENTS_SCHEMA)
    mix = plan_mix(docs_df, cyclic_weights(docs_df, [1, 2]), share=9, epochs=2)
    assert mix.apply(docs_df).columns == docs_df.columns
    assert collect_row_counts(
        mix.apply(docs_df), "doc_id", "text", "source"
    ) == Counter(rows * 2)
    expected = Counter((doc_id, 2 * len(words_of(text))) for doc_id, text, _ in rows)
    assert collect_row_counts(mix.report(), "doc_id", "taken") == expected


def test_sources_without_words_or_positive_weight_are_not_sampled(spark):
    rows = [
        (1, "a b", "kept"),
        (2, None, "silent"),
        (3, "c", "unweighted"),
        (4, "d", "negative"),
    ]
    weights = [("kept", 1), ("silent", 5), ("negative", -1), ("absent", 3)]
    weights_df = spark.createDataFrame(weights, "source string, weight int")
    report_df = plan_mix(documents(spark, rows, DOCUMENTS_SCHEMA), weights_df).report()
    expected = [(1, 2, 2), (2, 0, 0), (3, 0, 0), (4, 0, 0)]
    assert collect_row_counts(report_df, "doc_id", "target", "taken") == Counter(
        expected
    )


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    rows = [(1, "", source) for source in ["b", None, "😀", "B", "￿", "b"]]
    weights = dict(
        cyclic_weights(documents(spark, rows, DOCUMENTS_SCHEMA), (3, 1, 2)).collect()
    )
    assert weights == {"B": 3, "b": 1, "￿": 2, "😀": 3, None: 1}


def test_empty_table(spark):
    assert training_mix(documents(spark, [], DOCUMENTS_SCHEMA)).report().count() == 0


def test_query_meets_targets_and_is_independent_of_partitioning(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text", "source")
    report = {row.doc_id: row for row in source_mix(spark, sample_dir).collect()}
    rows_by_source = defaultdict(list)
    for doc_id, text, source in rows:
        row, size = report[doc_id], len(words_of(text))
        assert row.size == size and row.taken in (0, size, 2 * size)
        rows_by_source[source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    targets = allocate_by_water_filling(
        sizes, dict(zip(sorted(sizes), cycle([3, 1, 2]))), 1.5, 2
    )
    for source, source_rows in rows_by_source.items():
        (actual,) = {(row.source_size, row.target) for row in source_rows}
        assert actual == pytest.approx((sizes[source], targets[source]))
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= max(
            row.size for row in source_rows
        )

    recomputed_df = training_mix(documents(spark, rows, DOCUMENTS_SCHEMA)).report()
    assert {row.doc_id: row for row in recomputed_df.collect()} == report
