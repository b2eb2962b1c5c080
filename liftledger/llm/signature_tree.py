"""Set matching within a tile by dual-tree traversal of signature trees.

Each leaf stores one set's bitmap. Each internal node stores the bitwise OR of its children and their size range. The
bits shared by two nodes give an upper bound on the overlap of any two sets below them. A node pair is pruned if this
bound is too low for its set sizes, or if all of its sets are already connected.
"""

from dataclasses import dataclass, fields

import numpy as np

from liftledger.llm.tiles import Tile

FAN_OUT = 4

_BITS_PER_TILE = 1 << 26
_WORDS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class Level:
    """The nodes at one tree height. ``hidden`` is the maximum number of bit collisions in any set below a node."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    shareable: np.ndarray
    hidden: np.ndarray

    def __getitem__(self, nodes: np.ndarray) -> "Level":
        return Level(*(getattr(self, field.name)[nodes] for field in fields(self)))

    def parents(self) -> "Level":
        """Build the parent level by merging every ``FAN_OUT`` consecutive nodes."""
        starts = np.arange(0, len(self.bitmaps), FAN_OUT)
        maxima = (
            np.maximum.reduceat(values, starts)
            for values in (self.largest, self.shareable, self.hidden)
        )
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, starts),
            np.minimum.reduceat(self.smallest, starts),
            *maxima
        )


@dataclass(frozen=True)
class Tree:
    """A signature tree. ``rows`` maps each leaf to its tile row, and ``levels`` runs from the leaves to the root."""

    rows: np.ndarray
    levels: list[Level]

    @classmethod
    def over(cls, signatures: Level, rows: np.ndarray, height: int) -> "Tree":
        """Build a tree over ``rows``, sorting leaves by size bucket and shared token count to keep the bounds tight."""
        rows = rows[
            np.lexsort(
                (
                    -signatures.shareable[rows],
                    np.log2(signatures.smallest[rows]) // 0.25,
                )
            )
        ]
        levels = [signatures[rows]]
        for _ in range(height):
            levels.append(levels[-1].parents())
        return cls(rows, levels)

    def group_range(
        self, groups: np.ndarray, height: int, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum group id below each of the given nodes."""
        leaf_groups = groups[self.rows]
        starts = np.arange(0, len(self.rows), FAN_OUT**height)
        return (
            np.minimum.reduceat(leaf_groups, starts)[nodes],
            np.maximum.reduceat(leaf_groups, starts)[nodes],
        )


def build_leaf_signatures(tile: Tile) -> Level:
    """Build one leaf per tile row. Only tokens in two or more sets get a bit; bits are reused if they run out."""
    _, token_ids, token_counts = np.unique(
        tile.tokens, return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    n_rows = len(tile.sizes)
    n_words = min(is_shared.sum(), _BITS_PER_TILE // n_rows) // 64 + 1
    rows = np.repeat(np.arange(n_rows), tile.lengths)[is_shared[token_ids]]
    bits = np.cumsum(is_shared)[token_ids[is_shared[token_ids]]] % (64 * n_words)
    bitmaps = np.zeros((n_rows, n_words), np.uint64)
    np.bitwise_or.at(
        bitmaps.reshape(-1),
        rows * n_words + bits // 64,
        np.uint64(1) << (bits % 64).astype(np.uint64),
    )
    shared_counts = np.bincount(rows, minlength=n_rows)
    return Level(
        bitmaps,
        tile.sizes,
        tile.sizes,
        shared_counts,
        shared_counts - _bit_counts(bitmaps),
    )


def _bit_counts(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def may_link(left: Level, right: Level, percent: int) -> np.ndarray:
    """Return a mask of the node pairs whose upper bound on Jaccard similarity is at least ``percent``."""
    bitmap_bound = _bit_counts(left.bitmaps & right.bitmaps) + np.minimum(
        left.hidden, right.hidden
    )
    max_overlap = np.minimum.reduce(
        [bitmap_bound, left.shareable, right.shareable, left.largest, right.largest]
    )
    union_size = (
        np.maximum(left.smallest, max_overlap)
        + np.maximum(right.smallest, max_overlap)
        - max_overlap
    )
    return 100 * max_overlap >= percent * union_size


def match_by_signature_trees(tile: Tile) -> None:
    """Record the tile's similar pairs. Leaf pairs that are not pruned are verified by exact token intersection."""
    root_height = 0
    while FAN_OUT**root_height < max(len(tile.left), len(tile.right)):
        root_height += 1
    signatures = build_leaf_signatures(tile)
    left = Tree.over(signatures, tile.left, root_height)
    right = (
        left if tile.is_self_join else Tree.over(signatures, tile.right, root_height)
    )
    batch_size = max(_WORDS_PER_BATCH // signatures.bitmaps.shape[1], 1)
    child_offsets = np.indices((FAN_OUT, FAN_OUT)).reshape(2, -1).T

    stack = [(root_height, np.zeros((1, 2), np.int64))]
    while stack:
        height, pairs = stack.pop()
        left_min, left_max = left.group_range(tile.groups, height, pairs[:, 0])
        right_min, right_max = right.group_range(tile.groups, height, pairs[:, 1])
        pairs = pairs[(left_min != right_max) | (left_max != right_min)]
        pairs = pairs[
            may_link(
                left.levels[height][pairs[:, 0]],
                right.levels[height][pairs[:, 1]],
                tile.percent,
            )
        ]
        if height == 0:
            for i, j in zip(
                left.rows[pairs[:, 0]].tolist(),
                right.rows[pairs[:, 1]].tolist(),
                strict=True,
            ):
                if tile.groups[i] != tile.groups[j]:
                    tile.record(
                        i,
                        j,
                        len(
                            np.intersect1d(
                                tile.sets[i], tile.sets[j], assume_unique=True
                            )
                        ),
                    )
            continue
        children = (pairs[:, None] * FAN_OUT + child_offsets).reshape(-1, 2)
        in_bounds = (
            children < [len(tree.levels[height - 1].bitmaps) for tree in (left, right)]
        ).all(axis=1)
        children = children[
            (
                in_bounds & (children[:, 0] <= children[:, 1])
                if tile.is_self_join
                else in_bounds
            )
        ]
        stack.extend(
            (height - 1, children[k : k + batch_size])
            for k in reversed(range(0, len(children), batch_size))
        )
