"""Vectorized conversion of text batches to code points, word hashes and shingle sets."""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

_WORDS_PER_BATCH = 1 << 14
_UNICODE_PLANE_SIZE = 1 << 16


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, e.g. lengths [2, 3] give [0, 1, 0, 1, 2]."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of code points with a newline after each text, and the offsets of the texts in it."""
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    return codes, np.cumsum([0, *(len(text) + 1 for text in texts)])


def build_lowercase_table(*, digits: bool) -> np.ndarray:
    """Build a code point lookup table mapping letters, marks and optionally digits to lowercase, and the rest to 0."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    lowercase_table = codes * (np.strings.isalnum if digits else np.strings.isalpha)(
        codes.view("U1")
    )
    for code in range(_UNICODE_PLANE_SIZE):
        if lowercase_table[code] or unicodedata.category(chr(code)) in ("Mn", "Mc"):
            lowercase_table[code] = ord(chr(code).lower()[0])
    return lowercase_table


@dataclass(frozen=True)
class Words:
    """Word hashes for a batch of texts. The words of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], alphabet: np.ndarray) -> "Words":
        """Tokenize the texts and hash each word.

        A word is a run of code points that ``alphabet`` maps to nonzero values. ``alphabet`` must map newlines to 0.
        """
        codes, text_offsets = to_code_points(texts)
        codes = alphabet[codes]
        word_boundaries = np.flatnonzero(np.diff(codes != 0, prepend=False))
        starts = word_boundaries[::2]
        ends = word_boundaries[1::2]
        hashes = np.empty(len(starts), np.uint64)
        for batch_start in range(0, len(starts), _WORDS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WORDS_PER_BATCH)
            lengths = ends[batch] - starts[batch]
            batch_codes = codes[starts[batch_start] : ends[batch][-1]]
            positional_codes = (
                positions_within_runs(lengths).astype(np.uint64) << 32
                | batch_codes[batch_codes != 0]
            )
            hashes[batch] = mix64(
                np.add.reduceat(mix64(positional_codes), np.cumsum(lengths) - lengths)
            )
        return cls(hashes, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def where(self, mask: np.ndarray) -> "Words":
        """Filter the words by a boolean mask, preserving all texts."""
        return Words(
            self.hashes[mask], np.searchsorted(np.flatnonzero(mask), self.bounds)
        )

    def chains(self, length: int, stride: int = 1) -> "Words":
        """Hash the shingle starting at each word: ``length`` words, ``stride`` apart, truncated at the text's end."""
        remaining_words = np.repeat(self.bounds[1:], self.counts) - np.arange(
            len(self.hashes)
        )
        shingle_hashes = self.hashes
        for offset in range(stride, length * stride, stride):
            shingle_hashes = mix64(shingle_hashes) + np.roll(self.hashes, -offset) * (
                offset < remaining_words
            )
        return Words(mix64(shingle_hashes), self.bounds)

    def as_sets(self) -> pa.ListArray:
        """Return each text's distinct hashes as an ascending list of signed integers."""
        values = self.hashes.astype(np.int64)
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        distinct = Words(values, self.bounds).where(
            (values != np.roll(values, 1)) | (positions_within_runs(self.counts) == 0)
        )
        return pa.ListArray.from_arrays(
            distinct.bounds.astype(np.int32), distinct.hashes
        )
