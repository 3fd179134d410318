from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from playlog.llm import window_counts
from playlog.llm.window_counts import CountedCorpus, ShuffleRoute, WindowAggregation
from playlog.llm.words import Windows, as_lists, lengths_to_offsets
from playlog.scratch import ScratchFolder
from tests.llm.corpus import generate_text, words_of

# All texts except the edge cases share one word, which causes worst-case skew in its bucket.
TEXTS = [(n - 50, f"the {generate_text(n, n % 40, 500)} the") for n in range(300)]
TEXTS += [(900, None), (901, ""), (2**62, "alone"), (-(2**62), "the")]


@pytest.mark.parametrize(("combine", "total"), [(np.add, sum), (np.minimum, min)])
@pytest.mark.parametrize(("fan", "hops"), [(100, 1), (10, 2), (5, 3)])
def test_aggregates_are_exact_for_any_number_of_shuffle_hops(
    spark, monkeypatch, combine, total, fan, hops
):
    def get_window_doc_ids(block, width):
        windows = Windows(block.tokens, width)
        return windows, np.repeat(block.rows.field("doc_id").to_numpy(), windows.counts)

    def build_totals_table(block, totals):
        (word_totals,) = totals
        totals_by_doc = as_lists(
            word_totals.by_window(), lengths_to_offsets(word_totals.windows.counts)
        )
        return pa.table({"doc_id": block.rows.field("doc_id"), "totals": totals_by_doc})

    doc_ids_by_word = defaultdict(list)
    for doc_id, text in TEXTS:
        for word in words_of(text):
            doc_ids_by_word[word].append(doc_id)
    expected = {
        doc_id: [total(doc_ids_by_word[word]) for word in words_of(text)]
        for doc_id, text in TEXTS
    }

    monkeypatch.setattr(window_counts, "_MIN_FAN", fan)
    docs_df = spark.createDataFrame(TEXTS, "doc_id long, text string")
    aggregation = WindowAggregation([1], get_window_doc_ids, combine, sweeps=2)
    with ScratchFolder(spark) as scratch:
        corpus = CountedCorpus(docs_df, aggregation, scratch, 400, lower=False)
        assert corpus.route.hops == hops
        result_df = corpus.map_blocks(
            build_totals_table, "doc_id long, totals array<long>"
        )
        assert dict(result_df.collect()) == expected
        assert corpus.distinct_windows(1) == sum(
            total(ids) != 0 for ids in doc_ids_by_word.values()
        )


def test_hot_key_is_routed_to_its_bucket_with_bounded_fan_in():
    route, senders = ShuffleRoute.to(1000, max_fan=10, sweeps=2), range(1000)
    entry = np.array([567]), np.array([1], np.uint64), np.array([1])
    while route.hops:
        bucket_counts = Counter(
            route.send(sender, sender, *entry)["bucket"][0].as_py()
            for sender in senders
        )
        assert set(bucket_counts.values()) == {10}
        route, senders = route.onward, list(bucket_counts)
    assert senders == [567]
