import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from playlog.llm.frames import slice_text_batches
from playlog.llm.words import Tokens, Windows, normalise_texts, split_words
from tests.llm.corpus import words_of

texts_strategy = st.lists(
    st.none() | st.text("ab é\t\n\x0b\x1c ", max_size=30), max_size=8
)


@given(texts_strategy)
def test_splits_words_on_ascii_whitespace(texts):
    sliced = pa.array(["skipped text", *texts], pa.string()).slice(1)
    assert split_words(sliced).to_pylist() == [words_of(text) for text in texts]


@given(texts_strategy, st.integers(1, 4))
def test_window_hashes_match_if_and_only_if_words_match(texts, width):
    windows = Windows(Tokens.of(pa.array(texts, pa.string())), width)
    expected_windows = [
        (text_index, tuple(words[start : start + width]))
        for text_index, words in enumerate(map(words_of, texts))
        for start in range(len(words) - width + 1)
    ]
    assert windows.owners.tolist() == [text_index for text_index, _ in expected_windows]
    ngrams = [words for _, words in expected_windows]
    hashes = windows.hashes().tolist()
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


@given(texts_strategy, st.integers(1, 40))
def test_batch_slices_contain_each_row_exactly_once(texts, max_bytes):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    slices = list(slice_text_batches([batch], max_bytes))
    assert all(map(len, slices))
    assert [
        text for batch_slice in slices for text in batch_slice["text"].to_pylist()
    ] == texts


def test_padding_marks_text_boundaries():
    padded = Tokens.of(pa.array(["a b", None, "a"])).padded(1, np.array([0, 1, 2]))
    assert padded.codes.tolist() == [2, 0, 1, 2, 2, 2, 0, 2, 2]
    assert padded.lengths.tolist() == [3, 2, 4]


def test_normalisation_lowercases_and_removes_punctuation():
    normalised = normalise_texts(pa.array(["“Ça va?” Oui—TRÈS_bien/42!!", None]))
    assert split_words(normalised).to_pylist() == [
        ["ça", "va", "oui", "très", "bien", "42"],
        [],
    ]


def test_invalid_utf8_tokens_are_hashed_by_raw_bytes():
    # This synthetic text is deliberately invalid UTF-8.
    invalid_utf8 = pa.array([b"caf\xe9 \xff caf\xe9"]).view(pa.string())
    first, second, third = Tokens.of(invalid_utf8).hashes()
    assert first == third != second
