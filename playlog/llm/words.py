"""Words and word windows of many texts at once, as arrays inside a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Odd bases for polynomial hashes modulo 2**64. Together they give a window 128 bits.
FIRST_BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xD1342543DE82EF95

# No word is empty, so the hash of the empty word can mark the edges of a text.
_BOUNDARY_HASH = np.uint64(xxhash.xxh3_64_intdigest(b""))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of the given lengths begin when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows begins, followed by the number of rows."""
    opens = np.ones(len(columns[0]) + 1, bool)
    opens[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(opens)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of one example of each distinct value, ascending, and every value's rank."""
    order = np.argsort(values)
    runs = run_offsets(values[order])
    ranks = np.empty(len(values), np.int32)
    ranks[order] = np.repeat(np.arange(len(runs) - 1, dtype=np.int32), np.diff(runs))
    return order[runs[:-1]], ranks


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Texts in lower case, with a blank for whatever is no letter or digit."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", " ")


def split_words(texts: pa.Array) -> pa.ListArray:
    """The runs of characters between ASCII white space. A null text has none."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    words = pieces.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    return as_lists(
        words.filter(filled), lengths_to_offsets(filled)[pieces.offsets.to_numpy()]
    )


def word_hashes(words: pa.Array) -> np.ndarray:
    spellings = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, spellings), np.uint64)


def rolling_hashes(
    hashes: np.ndarray, width: int, base: int = FIRST_BASE
) -> np.ndarray:
    """The Rabin-Karp hash of every ``width`` consecutive values: their polynomial in ``base``.

    All windows grow together, by doubling, so the cost follows the logarithm of the width.
    """
    rolled, covered = hashes, 1
    for bit in f"{width:b}"[1:]:
        rolled = (
            rolled[:-covered] * np.uint64(pow(base, covered, 2**64)) + rolled[covered:]
        )
        covered *= 2
        if bit == "1":
            rolled = rolled[:-1] * np.uint64(base) + hashes[covered:]
            covered += 1
    return rolled


@dataclass(frozen=True)
class Tokens:
    """The words of several texts laid end to end, as codes into a vocabulary of 64-bit hashes."""

    vocabulary: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        return cls.spelled(texts)[0]

    @classmethod
    def spelled(cls, texts: pa.Array) -> tuple[Tokens, pa.Array]:
        """The tokens, and the words of their vocabulary."""
        words = split_words(texts)
        coded = words.flatten().dictionary_encode()
        spellings = coded.dictionary
        lengths = np.diff(words.offsets.to_numpy()).astype(np.int64)
        return cls(word_hashes(spellings), coded.indices.to_numpy(), lengths), spellings

    def hashes(self) -> np.ndarray:
        return self.vocabulary[self.codes]

    def by_text(self) -> list[np.ndarray]:
        """The word hashes of each text."""
        return np.split(self.hashes(), np.cumsum(self.lengths))[:-1]

    def padded(self, before: int | np.ndarray, after: int | np.ndarray) -> Tokens:
        """The same texts with so many edge marks before and after each."""
        lengths = self.lengths + before + after
        shifts = (lengths_to_offsets(lengths) - lengths_to_offsets(self.lengths))[
            :-1
        ] + before
        codes = np.full(lengths.sum(), len(self.vocabulary), np.int32)
        codes[np.arange(len(self.codes)) + np.repeat(shifts, self.lengths)] = self.codes
        return Tokens(np.append(self.vocabulary, _BOUNDARY_HASH), codes, lengths)


class Windows:
    """Every ``width`` consecutive words that lie within one text, in the order of the texts.

    ``counts`` has the windows per text. ``owners`` has each window's text, and ``starts`` the index
    of its first word among all words.
    """

    def __init__(self, tokens: Tokens, width: int):
        self.tokens, self.width = tokens, width
        self.counts = np.maximum(tokens.lengths - width + 1, 0)
        self.owners = np.repeat(
            np.arange(len(self.counts), dtype=np.int32), self.counts
        )
        skipped = lengths_to_offsets(tokens.lengths - self.counts)[:-1]
        self.starts = np.arange(len(self.owners)) + np.repeat(skipped, self.counts)

    def hashes(self, base: int = FIRST_BASE) -> np.ndarray:
        return rolling_hashes(self.tokens.hashes(), self.width, base)[self.starts]
