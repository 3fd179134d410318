import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playlog.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    greedy_tiles,
)
from playlog.llm.queries import benchmark_leaks
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    documents,
    generate_text,
    read_sample_rows,
)

ITEMS_SCHEMA = "item_id long, text string"
COLUMNS = ("doc_id", "item_id", "coverage")


def reference_greedy_tiling(item, text, min_match):
    """Compute tiles by repeatedly marking the longest match of unmarked words, earliest on ties."""
    item, text, tiles = list(item), list(text), []

    def match_length_at(item_start, text_start):
        pairs = zip(item[item_start:], text[text_start : text_start + len(item)])
        return [*(a is not None and a == b for a, b in pairs), False].index(False)

    while True:
        candidates = (
            (i, j) for i, x in enumerate(item) for j, y in enumerate(text) if x == y
        )
        item_start, text_start = max(
            candidates, key=lambda offsets: match_length_at(*offsets), default=(0, 0)
        )
        if (length := match_length_at(item_start, text_start)) < min_match:
            return tiles
        item[item_start : item_start + length] = text[
            text_start : text_start + length
        ] = [None] * length
        tiles.append((item_start, text_start, length))


def brute_force_contamination(rows, items, min_match=4, min_coverage=0.5):
    def tokenize_with_ngrams(records):
        for record_id, text in set(records):
            words = re.findall(r"[^\W_]+", (text or "").lower())
            yield record_id, words, set(
                zip(*(words[shift:] for shift in range(min_match)))
            )

    matches = set()
    items = list(tokenize_with_ngrams(items))
    for doc_id, words, doc_ngrams in tokenize_with_ngrams(rows):
        for item_id, item, item_ngrams in items:
            if not doc_ngrams.isdisjoint(item_ngrams):
                num_covered = sum(
                    tile[2] for tile in reference_greedy_tiling(item, words, min_match)
                )
                matches.add((doc_id, item_id, num_covered / len(item)))
    return Counter(row for row in matches if row[2] >= min_coverage)


words = st.lists(st.integers(0, 2), max_size=30)


@settings(deadline=None)
@given(words, words, st.integers(1, 4))
def test_greedy_tiles_match_reference_implementation(item, text, min_match):
    hashes = np.random.default_rng(0).integers(2**64, size=3, dtype=np.uint64)
    assert greedy_tiles(
        hashes[item], hashes[text], min_match
    ) == reference_greedy_tiling(item, text, min_match)


def test_detects_reordered_and_reformatted_passages_and_keeps_clean_documents(spark):
    first, second, third = (generate_text(seed, 8) for seed in (1, 2, 3))
    rows = [
        (
            1,
            f"{generate_text(7, 50)} {third.upper()}! {generate_text(8, 5)} «{first}»,{generate_text(9, 900)} {second}",
        ),
        (2, f"{first} {generate_text(9, 20)} {first}"),
        (3, " ".join(reversed(f"{first} {second} {third}".split()))),
    ]
    docs = documents(spark, rows)
    items = documents(spark, [(9, f"{first}. {second} {third}")], ITEMS_SCHEMA)
    (leak,) = find_contamination(docs, items).collect()
    assert (leak.doc_id, leak.item_id, leak.coverage) == (1, 9, 1)
    assert [tuple(tile) for tile in leak.tiles] == [
        (0, 63, 8),
        (8, 971, 8),
        (16, 50, 8),
    ]
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns and collect_row_counts(
        clean_docs, "doc_id"
    ) == Counter([(2,), (3,)])


@pytest.mark.parametrize(("min_match", "min_coverage"), [(3, 0.5), (2, 0.8)])
def test_items_with_shared_phrases_match_brute_force(spark, min_match, min_coverage):
    rng = random.Random(5)
    template = "which of the following is true"
    items = [
        (n, f"{template} {generate_text(n, rng.randrange(14), 5)}") for n in range(25)
    ]
    rows = [
        (n, f"{generate_text(99 + n, n % 25, 5)} {template * (n % 2)}")
        for n in range(80)
    ]
    input_dfs = documents(spark, rows), documents(spark, items, ITEMS_SCHEMA)
    result = find_contamination(*input_dfs, min_match, min_coverage)
    assert collect_row_counts(result, *COLUMNS) == brute_force_contamination(
        rows, items, min_match, min_coverage
    )


def test_edge_case_rows_match_brute_force(spark):
    suffix = " ".join(generate_text(4, 60_000).split()[-12:])
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (None, generate_text(1, 9)),
        (5, suffix),
        (5, suffix),
    ]
    items += [(6, "again " * 25)]
    result = find_contamination(
        documents(spark, EDGE_CASE_DOCUMENTS), documents(spark, items, ITEMS_SCHEMA)
    )
    assert collect_row_counts(result, *COLUMNS) == brute_force_contamination(
        EDGE_CASE_DOCUMENTS, items
    )


def test_invalid_utf8_bytes_are_treated_as_word_separators(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    malformed_docs = spark.sql(
        "select 1 as doc_id, concat('one two', string(x'ff'), 'three four') as text"
    )
    items = documents(spark, [(9, "one two three four")], ITEMS_SCHEMA)
    assert collect_row_counts(
        find_contamination(malformed_docs, items), *COLUMNS
    ) == Counter([(1, 9, 1)])


def test_empty_tables(spark):
    rows = [(1, generate_text(1, 10))]
    assert (
        find_contamination(
            documents(spark, []), documents(spark, rows, ITEMS_SCHEMA)
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            documents(spark, rows), documents(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = brute_force_contamination(
        rows, read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    )
    assert (
        expected
        and collect_row_counts(benchmark_leaks(spark, sample_dir), *COLUMNS) == expected
    )
