from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from playlog.llm.exact_dedup import find_exact_duplicates, fold_case_and_space
from playlog.llm.queries import exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    documents,
    read_sample_rows,
)

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def brute_force_exact_dedup(rows, select_id):
    groups, expected = defaultdict(list), Counter()
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    for text, ids in groups.items():
        keep_id, digest = (
            select_id(set(ids) - {None}, default=None),
            sha256(text.encode()).hexdigest(),
        )
        keep_index = ids.index(keep_id)
        expected.update(
            (member_id, keep_id, len(ids), n == keep_index, digest)
            for n, member_id in enumerate(ids)
        )
    return expected


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_edge_cases_and_skewed_text_match_brute_force(spark, keep, best):
    skewed_rows = [
        (doc_id, "the same text " * 9)
        for doc_id in [None, 100, *range(100, 3000), 2999]
    ]
    rows = EDGE_CASE_DOCUMENTS + skewed_rows + [(None, "nameless")] * 2
    assert collect_row_counts(
        find_exact_duplicates(documents(spark, rows), keep=keep), *COLUMNS
    ) == brute_force_exact_dedup(rows, best)


def test_hash_and_prefix_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        F, "xxhash64", lambda column: length(col(column).cast("string"))
    )
    rows = [(doc_id, "x" * 50 + "abc"[doc_id % 3]) for doc_id in range(200)]
    assert collect_row_counts(
        find_exact_duplicates(documents(spark, rows)), *COLUMNS
    ) == brute_force_exact_dedup(rows, min)


def test_deduplicates_on_normalised_text(spark):
    rows = [(1, "Ça  va\n"), (2, "ça VA"), (3, "ça va?"), (4, None), (5, " ")]
    duplicates_df = find_exact_duplicates(documents(spark, rows), fold_case_and_space)
    assert dict(duplicates_df.select("doc_id", "keep_id").collect()) == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
        5: 4,
    }


def test_empty_table(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert collect_row_counts(
        exact_duplicates(spark, sample_dir), *COLUMNS
    ) == brute_force_exact_dedup(rows, max)
