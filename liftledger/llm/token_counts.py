"""Incremental token counting that avoids re-encoding a whole document after each edit.

Each document has a segment tree. Its leaves are runs of whole pre-tokens, and every node stores the character and token
counts of its subtree. An edit re-encodes the affected leaves and updates their ancestors. The tree is an ordinary
column, so it can be stored with the corpus and reused across rounds of edits.
"""

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from liftledger.llm.pre_tokens import WHITESPACE_CHARS
from liftledger.llm.tasks import sanitize_text, with_kernel
from liftledger.llm.transducer import ID_BYTES, StreamEncoder, Vocabulary

LEAF_CHARS = 256

_TREE_SCHEMA = "struct<chars:array<int>,tokens:array<int>,checksum:bigint>"
# A leaf ends where whitespace follows non-whitespace, because no pre-token spans that boundary.
_LEAF = re.compile(
    f"(?s).{{1,{LEAF_CHARS}}}+(?:(?<=[{WHITESPACE_CHARS}])[{WHITESPACE_CHARS}]*+)?[^{WHITESPACE_CHARS}]*+"
)


@dataclass
class SegmentTree:
    """Subtree sums in heap order: node 1 is the root, node n has children 2n and 2n + 1, leaves fill the last half."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: Sequence[tuple[int, int]]) -> "SegmentTree":
        """Build a tree from (character count, token count) pairs, padded with empty leaves to a power of two."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        chars, tokens = map(
            list,
            zip(
                *[(0, 0)] * width,
                *leaves,
                *[(0, 0)] * (width - len(leaves)),
                strict=True,
            ),
        )
        for node in range(width - 1, 0, -1):
            chars[node] = chars[2 * node] + chars[2 * node + 1]
            tokens[node] = tokens[2 * node] + tokens[2 * node + 1]
        return cls(chars, tokens)

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing ``position`` and its start offset. Negative positions map to the first leaf."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def replace(self, first: int, last: int, leaves: Sequence[tuple[int, int]]) -> None:
        """Replace leaves ``first`` through ``last``, rebuilding the tree if the new leaves do not fit."""
        if len(leaves) > last - first + 1:
            old = list(zip(self.chars, self.tokens, strict=True))
            rebuilt = self.over(
                [
                    leaf
                    for leaf in (*old[len(old) // 2 : first], *leaves, *old[last + 1 :])
                    if leaf[0]
                ]
            )
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens
            return
        for node, (chars, tokens) in zip_longest(
            range(first, last + 1), leaves, fillvalue=(0, 0)
        ):
            char_delta = chars - self.chars[node]
            token_delta = tokens - self.tokens[node]
            while node:
                self.chars[node] += char_delta
                self.tokens[node] += token_delta
                node //= 2


def _compute_leaf_counts(
    encoder: StreamEncoder, chunks: Sequence[str]
) -> list[tuple[int, int]]:
    return [(len(chunk), len(encoder.encode(chunk)) // ID_BYTES) for chunk in chunks]


def build_tree(encoder: StreamEncoder, text: str) -> SegmentTree:
    """Build the segment tree for ``text`` by encoding each leaf."""
    return SegmentTree.over(_compute_leaf_counts(encoder, _LEAF.findall(text)))


def apply_edit(
    encoder: StreamEncoder,
    tree: SegmentTree,
    text: str,
    start: int,
    end: int,
    replacement: str,
) -> tuple[str, int]:
    """Replace ``text[start:end]`` and update ``tree``. Return the new text and the number of re-encoded characters.

    The affected range includes one character on either side, since the edit may join or split words there.
    """
    first, region_start = tree.leaf_at(min(max(start - 1, 0), len(text) - 1))
    last, last_start = tree.leaf_at(min(end, len(text) - 1))
    region = (
        text[region_start:start]
        + replacement
        + text[end : last_start + tree.chars[last]]
    )
    chunks = _LEAF.findall(region)
    capacity = last - first + 1
    # A leaf may grow to about twice its size before it is split.
    if len(chunks) == capacity + 1:
        chunks[-2:] = ["".join(chunks[-2:])]
    tree.replace(first, last, _compute_leaf_counts(encoder, chunks))
    return text[:start] + replacement + text[end:], len(region)


def _serialize_tree(tree: SegmentTree, text: str) -> dict:
    return {**vars(tree), "checksum": zlib.crc32(text.encode())}


def _deserialize_tree(
    encoder: StreamEncoder, stored_tree: pa.StructScalar, text: str
) -> SegmentTree:
    if not stored_tree.is_valid or stored_tree["checksum"].as_py() != zlib.crc32(
        text.encode()
    ):
        return build_tree(encoder, text)
    return SegmentTree(
        *(
            stored_tree[field].values.to_numpy().tolist()
            for field in ("chars", "tokens")
        )
    )


def _count_tokens_batch(encoder: StreamEncoder, texts: pa.Array) -> tuple:
    trees = [
        _serialize_tree(build_tree(encoder, text), text) for text in texts.to_pylist()
    ]
    return trees, [tree["tokens"][1] for tree in trees]


def _apply_edits_batch(
    encoder: StreamEncoder, texts: pa.Array, trees: pa.Array, edit_lists: pa.Array
) -> tuple:
    results = []
    for text, stored_tree, edits in zip(
        texts.to_pylist(), trees, edit_lists.to_pylist(), strict=True
    ):
        tree = _deserialize_tree(encoder, stored_tree, text)
        n_tokens_before = tree.tokens[1]
        reencoded_chars = 0
        for edit in edits or ():
            if edit is None or edit["start"] is None:
                continue
            start = min(max(edit["start"], 0), len(text))
            end = min(max(edit["end"] or 0, start), len(text))
            text, n_chars = apply_edit(
                encoder, tree, text, start, end, edit["replacement"] or ""
            )
            reencoded_chars += n_chars
        results.append(
            (
                text,
                _serialize_tree(tree, text),
                n_tokens_before,
                tree.tokens[1],
                reencoded_chars,
            )
        )
    return tuple(zip(*results, strict=True))


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text"
) -> DataFrame:
    """Add each text's token count as ``n_tokens``, along with the ``token_tree`` that ``apply_edits`` maintains.

    Null and empty texts have 0 tokens. All rows are preserved, including duplicates, and existing columns with the
    output names are overwritten.
    """
    output_schema = f"token_tree {_TREE_SCHEMA}, n_tokens long"
    return with_kernel(
        docs,
        _count_tokens_batch,
        [sanitize_text(text)],
        output_schema,
        StreamEncoder(vocabulary),
    )


def apply_edits(
    docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text", edits: str = "edits"
) -> DataFrame:
    """Edit the texts and update ``token_tree`` and ``n_tokens``. Add ``n_tokens_before`` and ``reencoded_chars``.

    ``edits`` is an array of (``start``, ``end``, ``replacement``) with offsets in code points. Edits are applied in
    order, each to the result of the previous one. Offsets are clamped to the text bounds. An ``end`` that is null or
    before ``start`` is an insertion, and a null ``replacement`` is a deletion. Null arrays, null edits and edits with a
    null ``start`` are no-ops, and a null text becomes an empty string.

    A tree that is missing or fails its checksum is rebuilt first. All rows are preserved, and existing columns with
    the output names are overwritten.
    """
    has_trees = dict(docs.dtypes).get("token_tree") == _TREE_SCHEMA
    inputs = [
        sanitize_text(text),
        col("token_tree") if has_trees else lit(None).cast(_TREE_SCHEMA),
        col(edits),
    ]
    output_schema = f"`{text}` string, token_tree {_TREE_SCHEMA}, n_tokens_before long, n_tokens long, reencoded_chars long"
    return with_kernel(
        docs, _apply_edits_batch, inputs, output_schema, StreamEncoder(vocabulary)
    )
