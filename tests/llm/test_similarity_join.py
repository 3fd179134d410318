import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from playlog.llm.queries import near_duplicates
from playlog.llm.similarity_join import (
    SimilaritySettings,
    choose_prefix_matches,
    drop_near_duplicates,
    near_duplicate_groups,
    near_duplicate_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    documents,
    tokenize_lowercase,
    generate_text,
    read_sample_rows,
)

COLUMNS = ("doc_id", "n_shingles", "component_id")


def shingles(text, width):
    words = tokenize_lowercase(text)
    return frozenset(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def brute_force_components(rows, width, threshold):
    shingle_sets = [shingles(text, width) for _, text in rows]
    min_jaccard = Fraction(str(threshold))
    components = [{index} for index in range(len(rows))]
    for (left_index, left), (right_index, right) in combinations(
        enumerate(shingle_sets), 2
    ):
        if not left.isdisjoint(right) and len(left & right) >= min_jaccard * len(
            left | right
        ):
            for index in (merged := components[left_index] | components[right_index]):
                components[index] = merged
    member_ids = [
        {rows[index][0] for index in component} - {None} for component in components
    ]
    return Counter(
        (row[0], len(shingle_set), min(ids, default=None))
        for row, shingle_set, ids in zip(rows, shingle_sets, member_ids)
    )


def generate_near_duplicates(seed, count):
    """Generate documents by randomly editing earlier ones, so similarities fall on both sides of a threshold."""
    rng = random.Random(seed)
    texts = [
        generate_text(n, length, 60).split()
        for n, length in enumerate((6, 25, 50, 120))
    ]
    while len(texts) < count:
        words = rng.choice(texts)[:]
        for _ in range(rng.randrange(6)):
            start = rng.randrange(len(words) + 1)
            inserted = generate_text(rng.random(), rng.randrange(3), 60).split()
            words[start : start + rng.randrange(3)] = inserted
        texts.append(words)
    return list(zip(rng.sample(range(10_000), count), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("width", "threshold"), [(4, 0.85), (2, 0.7), (1, 0.9), (3, 1)]
)
def test_near_duplicates_in_small_blocks_and_tiles_match_brute_force(
    spark, width, threshold
):
    rows = generate_near_duplicates(width, 400)
    groups_df = near_duplicate_groups(
        documents(spark, rows), SimilaritySettings(width, threshold), 5000, 300
    )
    assert collect_row_counts(groups_df, *COLUMNS) == brute_force_components(
        rows, width, threshold
    )


def test_returns_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = sorted(generate_near_duplicates(7, 300))
    canonical_ids = {}
    expected_members = [
        (doc_id, canonical_ids.setdefault(shingles(text, 3), doc_id))
        for doc_id, text in rows
    ]
    expected_pairs = Counter(
        (
            canonical_ids[left],
            canonical_ids[right],
            len(left & right) / len(left | right),
        )
        for left, right in combinations(canonical_ids, 2)
        if 4 * len(left & right) >= 3 * len(left | right)
    )
    docs_df = documents(spark, [*rows, (-1, None), (-2, "")])
    pairs_df, members_df = near_duplicate_pairs(
        docs_df, SimilaritySettings(3, 0.75), tile_shingles=300
    )
    assert collect_row_counts(pairs_df, "*") == expected_pairs
    assert collect_row_counts(members_df, "*") == Counter(
        [*expected_members, (-1, -1), (-2, -2)]
    )


def test_handles_skewed_near_duplicate_cluster(spark):
    """Group 20,000 near-duplicates, for which an all-pairs join would need 200 million comparisons."""
    text_expr = f"concat(if(id % 3 = 0, '{generate_text(1, 30)} ', ''), id) as text"
    groups_df = near_duplicate_groups(
        spark.range(60_000).selectExpr("id as doc_id", text_expr)
    )
    assert (
        groups_df.filter("component_id = if(doc_id % 3 = 0, 0, doc_id)").count()
        == 60_000
    )


def test_edge_cases_match_brute_force(spark):
    groups_df = near_duplicate_groups(documents(spark, EDGE_CASE_DOCUMENTS))
    assert collect_row_counts(groups_df, *COLUMNS) == brute_force_components(
        EDGE_CASE_DOCUMENTS, 5, 0.8
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    def make_text(start, end):
        return " ".join(f"w{index}" for index in range(start, end))

    rows = [
        (5, make_text(0, 20)),
        (6, make_text(0, 17)),
        (4, make_text(3, 20)),
        (9, make_text(6, 22)),
    ]
    groups_df = near_duplicate_groups(
        documents(spark, rows), SimilaritySettings(1, 0.85)
    )
    assert collect_row_counts(groups_df, *COLUMNS) == Counter(
        [(5, 20, 4), (6, 17, 4), (4, 17, 4), (9, 16, 9)]
    )


def test_prefixes_are_extended_only_with_low_cost_shingles():
    assert choose_prefix_matches(np.array([9] * 12 + [10_000] * 88), spare=9) == 3
    assert choose_prefix_matches(np.array([1] * 9 + [2] + [10_000] * 90), spare=9) == 1
    assert choose_prefix_matches(np.array([7]), spare=0) == 1


def test_drop_near_duplicates_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(1, 100)
    docs_df = documents(
        spark, [(3, text), *[(2, f"{text} more")] * 2, (5, None), (6, "")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_counts(deduplicated_df, "doc_id") == Counter([(2,), (5,), (6,)])


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert collect_row_counts(
        near_duplicates(spark, sample_dir), *COLUMNS
    ) == brute_force_components(rows, 4, 0.85)
