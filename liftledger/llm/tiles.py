"""Tiles for set similarity joins. Each tile is a bounded block of sets compared within one task."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from liftledger.llm.tasks import group_batches_by_key

MATCH_SCHEMA = (
    "id long, joins_first boolean, links array<struct<other: long, similarity: double>>"
)
_LINKS_ARROW_TYPE = pa.list_(
    pa.struct([("other", pa.int64()), ("similarity", pa.float64())])
)


class Tile:
    """A block of sets in which the ``left`` rows are compared with the ``right`` rows.

    Rows flagged as ``guest`` form the right side. If there are none, the tile is a self-join. Each row carries the
    full size of its set, but only the tokens that may also occur in another set.
    """

    def __init__(self, rows: pa.RecordBatch, percent: int, every_pair: bool):
        self.percent = percent
        self.every_pair = every_pair
        self.ids = rows["id"].to_numpy()
        self.sizes = rows["size"].to_numpy()
        self.tokens = rows["shared"].flatten().to_numpy()
        self.lengths = rows["shared"].value_lengths().to_numpy()
        self.sets = np.split(self.tokens, np.cumsum(self.lengths)[:-1])
        is_right_side = rows["guest"].to_numpy(zero_copy_only=False)
        self.is_self_join = not is_right_side.any()
        self.left = np.flatnonzero(~is_right_side)
        self.right = self.left if self.is_self_join else np.flatnonzero(is_right_side)
        # Connected component labels. Rows in the same component need no further comparison.
        self.groups = self.ids.copy()
        self._pairs = [[] for _ in self.ids]

    def record(self, row_idx: int, other_idx: int, overlap: int) -> None:
        """Link two rows if their Jaccard similarity meets the threshold. ``overlap`` must be exact."""
        union_size = int(self.sizes[row_idx] + self.sizes[other_idx]) - overlap
        if 100 * overlap < self.percent * union_size:
            return
        if self.every_pair:
            self._pairs[row_idx].append(
                (int(self.ids[other_idx]), overlap / union_size)
            )
        else:
            min_label, max_label = sorted(self.groups[[row_idx, other_idx]])
            self.groups[self.groups == max_label] = min_label

    def links(self) -> list[list[tuple]]:
        """Return each row's recorded pairs if ``every_pair`` is set, else a link to the lowest id in its component."""
        if self.every_pair:
            return self._pairs
        memberships = zip(self.ids.tolist(), self.groups.tolist(), strict=True)
        return [
            [] if component_id == row_id else [(component_id, None)]
            for row_id, component_id in memberships
        ]


def match_tiles(
    matcher: Callable[[Tile], None],
    percent: int,
    every_pair: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run ``matcher`` on each tile of a partition sorted by ``tile``, yielding batches with ``MATCH_SCHEMA``."""
    for tile_batches in group_batches_by_key(batches, "tile"):
        tile = Tile(pa.concat_batches(list(tile_batches)), percent, every_pair)
        if len(tile.left) and len(tile.ids) > 1:
            matcher(tile)
        links = pa.array(tile.links(), _LINKS_ARROW_TYPE)
        yield pa.record_batch(
            {
                "id": tile.ids,
                "joins_first": tile.groups == tile.groups[0],
                "links": links,
            }
        )
