"""Streaming byte-pair encoding (BPE) and decoding, with bounded state regardless of text length.

Future input can change a word's tokens only through a chain of merges of increasing rank, each extending one token
further left (Berglund and van der Merwe, 2023). The longest such chain is the merge list's lookahead. Tokens that end
before the lookahead window are stable and are emitted immediately.
"""

import codecs
import heapq
import json
import re
import unicodedata
from array import array
from collections.abc import Sequence
from itertools import pairwise, repeat

import numpy as np

from liftledger.llm.pre_tokens import WHITESPACE_CHARS, PreTokenizer

ID_BYTES = 4

_UP_TO_LAST_WORD_BOUNDARY = re.compile(
    f"(?s)(?:.*[^{WHITESPACE_CHARS}](?=[{WHITESPACE_CHARS}]))?"
)
_FEED_SIZE = 8_192
_CONTEXT_LENGTH = 64
_MAX_CACHED_WORD_LENGTH = 48
_MAX_CACHE_ENTRIES = 690_000


def _build_byte_to_symbol_map() -> dict[int, str]:
    """Map printable bytes to themselves and all other bytes to consecutive characters starting at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = [byte for byte in range(0x100) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {
        byte: chr(0x100 + idx) for idx, byte in enumerate(unprintable)
    }


_BYTE_TO_SYMBOL = _build_byte_to_symbol_map()
_BYTE_SYMBOL_CHARMAP = "".join(map(_BYTE_TO_SYMBOL.get, range(0x100)))


def _to_byte_symbols(word: str) -> str:
    return codecs.charmap_decode(word.encode(), "strict", _BYTE_SYMBOL_CHARMAP)[0]


def compute_required_lookahead(merges: Sequence[Sequence[str]]) -> int:
    """Return the maximum number of trailing symbols whose tokenization can change with further input.

    ``lookahead[token]`` is the maximum length of an unstable suffix starting with that token. A merge extends a suffix
    to its left token if its right token is, or was built from, a token that previously started that suffix.
    """
    left_child, lookahead, used_tokens = {}, {}, set()
    for left, right in merges:
        if left + right in left_child or left + right in used_tokens:
            raise ValueError(
                f"the merges have no bounded lookahead: {left + right!r} is made twice or after its use"
            )
        right_lookahead, prefix = 0, right
        while prefix:
            right_lookahead = max(right_lookahead, lookahead.get(prefix, 0))
            prefix = left_child.get(prefix)
        lookahead[left] = max(lookahead.get(left, 0), len(left) + right_lookahead)
        left_child[left + right] = left
        used_tokens.update((left, right))
    return max(lookahead.values(), default=0)


class Vocabulary:
    """A byte-level BPE vocabulary loaded from the ``tokenizers`` JSON format."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        unsupported = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(map(model.get, unsupported)):
            raise ValueError(
                f"only BPE is supported, and without {', '.join(unsupported)}"
            )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.ids = model["vocab"]
        self.word_end = model.get("end_of_word_suffix") or ""
        self.pre_tokenizer = PreTokenizer(spec)
        self.declares_decoder = spec["decoder"] is not None
        # The last symbol read is also unstable, since it may turn out to end its word.
        self.lookahead = compute_required_lookahead(merges) + 1
        self._ranks = {
            (self.ids[left], self.ids[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._made = [self.ids[left + right] for left, right in merges]

    def merge_short(self, symbols: Sequence[str]) -> list[int]:
        """Return the same ids as ``merge``, without None placeholders. A linear scan beats a heap on short inputs."""
        ids = [None, *map(self.ids.__getitem__, symbols), None]
        get_rank = self._ranks.get
        merged_ids = self._made
        sentinel_rank = len(merged_ids)
        ranks = list(map(get_rank, pairwise(ids), repeat(sentinel_rank)))
        while (rank := min(ranks)) < sentinel_rank:
            idx = ranks.index(rank)
            ids[idx] = token_id = merged_ids[rank]
            del ids[idx + 1], ranks[idx]
            ranks[idx - 1] = get_rank((ids[idx - 1], token_id), sentinel_rank)
            ranks[idx] = get_rank((token_id, ids[idx + 1]), sentinel_rank)
        return ids[1:-1]

    def merge(self, symbols: Sequence[str]) -> list[int | None]:
        """Apply the merges in rank order, breaking ties from left to right.

        The result has each token's id at the index of its first symbol and None everywhere else.
        """
        ids = [self.ids[symbol] for symbol in symbols]
        get_rank = self._ranks.get
        heap = sorted(
            (rank, idx)
            for idx, pair in enumerate(pairwise(ids))
            if (rank := get_rank(pair)) is not None
        )
        ids.append(None)
        prev_idx = list(range(-1, len(ids)))
        next_idx = list(range(1, len(ids)))
        while heap:
            rank, idx = heapq.heappop(heap)
            right = next_idx[idx]
            if get_rank((ids[idx], ids[right])) != rank:
                continue
            ids[idx], ids[right] = self._made[rank], None
            next_idx[idx] = next_idx[right]
            prev_idx[next_idx[right]] = idx
            for left, right in ((prev_idx[idx], idx), (idx, next_idx[idx])):
                if (rank := get_rank((ids[left], ids[right]))) is not None:
                    heapq.heappush(heap, (rank, left))
        return ids[:-1]


def _pack_token_ids(ids: Sequence[int | None]) -> bytes:
    return array("i", [token_id for token_id in ids if token_id is not None]).tobytes()


class _WordTokenCache(dict):
    """Cache of packed token ids by word. Only short words are stored, and the whole cache is cleared when full."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def encode(self, word: str | int, prefix: str = "") -> bytes:
        """Encode a special token id, or a word preceded by the byte symbols in ``prefix``."""
        if isinstance(word, int):
            return _pack_token_ids([word])
        symbols = list(prefix + _to_byte_symbols(word))
        symbols[-1] += self.vocabulary.word_end
        if len(symbols) > _MAX_CACHED_WORD_LENGTH:
            return _pack_token_ids(self.vocabulary.merge(symbols))
        return array("i", self.vocabulary.merge_short(symbols)).tobytes()

    def __missing__(self, word: str | int) -> bytes:
        packed_ids = self.encode(word)
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        if isinstance(word, int) or len(word) <= _CONTEXT_LENGTH:
            self[word] = packed_ids
        return packed_ids


class StreamEncoder:
    """Incremental encoder that accepts text chunks of any size and emits packed 32-bit ids once they are stable."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.unread = ""
        self.open_word = ""
        self._words = _WordTokenCache(vocabulary)

    def feed(self, text: str) -> bytes:
        """Consume the next chunk of text and return any ids that are now stable."""
        text = self.unread + text
        split_idx = _UP_TO_LAST_WORD_BOUNDARY.match(text).end()
        self.unread = text[split_idx:]
        encoded = self._whole_words(
            self.vocabulary.pre_tokenizer.split(text[:split_idx])
        )
        return (
            encoded + self._read_into_word()
            if len(self.unread) > _FEED_SIZE
            else encoded
        )

    def finish(self, text: str = "") -> bytes:
        """Flush the buffer with an optional final chunk and reset the encoder for the next text."""
        remaining, self.unread = self.unread + text, ""
        return self._whole_words(self.vocabulary.pre_tokenizer.split(remaining))

    def encode(self, text: str) -> bytes:
        """Encode a complete text in chunks."""
        *chunks, last_chunk = (
            text[start : start + _FEED_SIZE]
            for start in range(0, len(text) + 1, _FEED_SIZE)
        )
        return b"".join([*map(self.feed, chunks), self.finish(last_chunk)])

    def _whole_words(self, words: list[str | int]) -> bytes:
        flushed_ids = b""
        if words and self.open_word:
            flushed_ids, self.open_word = (
                self._words.encode(words.pop(0), self.open_word),
                "",
            )
        return flushed_ids + b"".join(map(self._words.__getitem__, words))

    def _stable_tokens(self, fragment: str) -> bytes:
        """Append ``fragment`` to the partial word and emit the tokens that end before the lookahead window."""
        self.open_word += _to_byte_symbols(fragment)
        window_start = len(self.open_word) - self.vocabulary.lookahead
        if window_start < self.vocabulary.lookahead:
            return b""
        ids = self.vocabulary.merge(self.open_word)
        stable_end = next(
            idx for idx in range(window_start, -1, -1) if ids[idx] is not None
        )
        self.open_word = self.open_word[stable_end:]
        return _pack_token_ids(ids[:stable_end])

    def _read_into_word(self) -> bytes:
        """Consume most of a buffer with no whitespace boundary, splitting where pre-tokenization is unaffected."""
        split = self.vocabulary.pre_tokenizer.split
        pre_tokens = split(self.unread)
        for split_idx in range(
            len(self.unread) - _CONTEXT_LENGTH,
            len(self.unread) - 2 * _CONTEXT_LENGTH,
            -1,
        ):
            if unicodedata.combining(self.unread[split_idx]):
                continue
            head = split(self.unread[:split_idx])
            tail = split(self.unread[split_idx:])
            if pre_tokens == head + tail:
                self.unread = self.unread[split_idx:]
                return self._whole_words(head)
            if (
                head
                and tail
                and pre_tokens == [*head[:-1], f"{head[-1]}{tail[0]}", *tail[1:]]
            ):
                self.unread = self.unread[split_idx:]
                return self._whole_words(head[:-1]) + self._stable_tokens(head[-1])
        return b""


class StreamDecoder:
    """Incremental decoder for id chunks of any size. It buffers only an incomplete character and a pending space.

    If ``readable`` is set or the vocabulary declares a decoder, tokens are decoded to their bytes and end-of-word
    suffixes become spaces. Otherwise, tokens are emitted as they appear in the vocabulary, separated by spaces.
    """

    def __init__(self, vocabulary: Vocabulary, *, readable: bool = False):
        special = vocabulary.pre_tokenizer.special
        byte_map = {symbol: byte for byte, symbol in _BYTE_TO_SYMBOL.items()}
        token_to_id = vocabulary.ids | special
        self._spellings = np.full(max(token_to_id.values()) + 1, b"", object)
        self._spaced = np.zeros(len(self._spellings), bool)
        for token, token_id in token_to_id.items():
            if not (readable or vocabulary.declares_decoder):
                token_bytes, add_space = token.encode(), True
            elif token in special:
                token_bytes = token.encode()
                add_space = bool(vocabulary.word_end)
            else:
                symbols = token.removesuffix(vocabulary.word_end)
                token_bytes = bytes(byte_map[symbol] for symbol in symbols)
                add_space = symbols != token
            self._spellings[token_id], self._spaced[token_id] = (
                token_bytes + b" " * add_space,
                add_space,
            )
        self.unfinished, self.owes_space = b"", False

    def feed(self, ids: np.ndarray) -> str:
        """Decode the next chunk of ids. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        ids = ids[(ids >= 0) & (ids < len(self._spellings))]
        if not len(ids):
            return ""
        data = b"".join(
            [self.unfinished, b" " * self.owes_space, *self._spellings[ids].tolist()]
        )
        self.owes_space = bool(self._spaced[ids[-1]])
        data = data[:-1] if self.owes_space else data
        text, consumed = codecs.utf_8_decode(data, "replace", False)
        self.unfinished = data[consumed:]
        return text

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for the next text."""
        remaining, self.unfinished, self.owes_space = self.unfinished, b"", False
        return remaining.decode(errors="replace")

    def decode(self, ids: np.ndarray) -> str:
        """Decode the ids of a complete text in chunks."""
        decoded = [
            self.feed(ids[start : start + _FEED_SIZE])
            for start in range(0, len(ids), _FEED_SIZE)
        ]
        return "".join([*decoded, self.finish()])
