from collections import Counter
from hashlib import sha256

import pytest

from playlog.llm.queries import repeated_passages
from playlog.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    documents,
    generate_text,
    read_sample_rows,
    words_of,
)

COLUMNS = ("doc_id", "n_words", "n_removed", "text")


def brute_force_substring_dedup(rows, window_size):
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[shift:] for shift in range(window_size))))

    ranked_docs = [
        (2**63 if doc_id is None else doc_id, doc_id, words_of(text))
        for doc_id, text in rows
    ]
    min_rank_by_ngram = {}
    for rank, _, words in ranked_docs:
        for _, ngram in enumerate_ngrams(words):
            min_rank_by_ngram[ngram] = min(min_rank_by_ngram.get(ngram, rank), rank)
    for rank, doc_id, words in ranked_docs:
        duplicate_starts = [
            start
            for start, ngram in enumerate_ngrams(words)
            if min_rank_by_ngram[ngram] < rank
        ]
        removed_indices = {
            start + shift for start in duplicate_starts for shift in range(window_size)
        }
        remaining_words = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        yield doc_id, len(words), len(removed_indices), " ".join(remaining_words)


def test_overlapping_and_adjacent_duplicates_merge_into_maximal_spans(spark):
    rows = [(1, "a b c d"), (2, "x y z"), (3, "k a b c d x y z k  X y z\nb c d")]
    result = (
        remove_repeated_passages(documents(spark, rows), 3).filter("doc_id = 3").first()
    )
    assert [tuple(span) for span in result.spans] == [(1, 8), (12, 15)]
    assert (result.text, result.n_words, result.n_removed) == ("k k X y z", 15, 10)


@pytest.mark.parametrize("window", [1, 5])
def test_edge_cases_and_repetitive_rows_across_blocks_match_brute_force(spark, window):
    rows = EDGE_CASE_DOCUMENTS + [
        (100 + 37 * n % 60, generate_text(n, n, vocabulary=3)) for n in range(60)
    ]
    result_df = remove_repeated_passages(
        documents(spark, rows), window, block_bytes=300
    )
    assert collect_row_counts(result_df, *COLUMNS) == Counter(
        brute_force_substring_dedup(rows, window)
    )


def test_empty_table_and_texts_shorter_than_window(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
    result_df = remove_repeated_passages(
        documents(spark, [(1, "a b"), (2, "a b"), (3, None)])
    )
    assert collect_row_counts(result_df, *COLUMNS) == Counter(
        [(1, 2, 0, "a b"), (2, 2, 0, "a b"), (3, 0, 0, "")]
    )


def test_query_matches_brute_force(spark, sample_dir):
    expected = Counter(
        (*fields, sha256(text.encode()).hexdigest())
        for *fields, text in brute_force_substring_dedup(
            read_sample_rows(sample_dir, "documents", "doc_id", "text"), 13
        )
    )
    assert (
        collect_row_counts(
            repeated_passages(spark, sample_dir), *COLUMNS[:3], "kept_sha256"
        )
        == expected
    )
