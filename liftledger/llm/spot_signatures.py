"""Document fingerprints from spot signatures (Theobald et al., 2008).

Stop words are frequent in prose but rare in menus and advertisements. A signature is a stop word (the anchor) plus the
chain of content words that follows it, so a fingerprint captures a page's main content rather than its boilerplate.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    floor,
    greatest,
    least,
    lit,
    log,
    transform,
    when,
)

from liftledger.llm.set_join import SetJoin
from liftledger.llm.tasks import sanitize_text, with_kernel
from liftledger.llm.tiles import Tile
from liftledger.llm.words import (
    Words,
    build_lowercase_table,
    mix64,
    positions_within_runs,
)

# Articles, auxiliaries, prepositions and conjunctions of English, German, French and Spanish, one language per line.
STOP_WORDS = """
    a an the is are was were be been has have had can will and or of to in on at by for from with as it that this
    der die das den dem des ein eine ist sind war hat und oder zu von mit auf für als auch nicht sich im
    le la les un une du de est sont et ou à au aux en dans par pour sur avec que qui pas ce
    el los las una es son y o del al con por para se su no lo
""".split()


@dataclass(frozen=True)
class SpotSigs:
    """Spot signature extractor: each stop word anchors a chain of ``chain_length`` content words, ``distance`` apart.

    A content word also starts a chain if none of the preceding ``max_gap`` words is an anchor. This keeps lists and
    texts in other languages distinguishable.
    """

    common_words: Sequence[str] = tuple(STOP_WORDS)
    chain_length: int = 2
    distance: int = 1
    max_gap: int = 16

    @cached_property
    def _alphabet(self) -> np.ndarray:
        return build_lowercase_table(digits=True)

    def __call__(self, texts: Sequence[str]) -> pa.ListArray:
        """Return each text's distinct signatures as 64-bit hashes in ascending order."""
        words = Words.of(texts, self._alphabet)
        is_anchor = np.isin(
            words.hashes, Words.of(self.common_words, self._alphabet).hashes
        )
        chains = words.where(~is_anchor).chains(self.chain_length, self.distance)
        next_content_index = np.cumsum(~is_anchor) - ~is_anchor
        in_same_text = next_content_index < chains.bounds[1:][words.owners]
        chain_hashes = (
            np.append(chains.hashes, np.uint64(0))[next_content_index] * in_same_text
        )

        positions = np.arange(len(is_anchor))
        anchor_distance = positions - np.maximum.accumulate(
            np.where(is_anchor, positions, -1)
        )
        is_unanchored = anchor_distance > np.minimum(
            positions_within_runs(words.counts), self.max_gap
        )
        return (
            Words(mix64(mix64(words.hashes) + chain_hashes), words.bounds)
            .where(is_anchor | is_unanchored)
            .as_sets()
        )


def _compute_fingerprints(spots: SpotSigs, *columns: pa.Array) -> list[pa.ListArray]:
    return [spots(texts.to_pylist()) for texts in columns]


def with_fingerprints(
    docs: DataFrame, spots: SpotSigs = SpotSigs(), **text_cols: str
) -> DataFrame:
    """Add a signature set column for each ``new_column="text_column"`` argument (default: ``fingerprint="text"``).

    A fingerprint covers the full text and depends only on its words, ignoring case and punctuation, so identical texts
    and duplicate rows get the same one. It is empty if and only if the text is null or has no words. All rows are
    preserved, and existing columns with the same names are replaced.
    """
    text_cols = text_cols or {"fingerprint": "text"}
    output_ddl = ", ".join(f"`{name}` array<long>" for name in text_cols)
    return with_kernel(
        docs,
        _compute_fingerprints,
        list(map(sanitize_text, text_cols.values())),
        output_ddl,
        spots,
    )


def length_partition(fingerprint: Column, percent: int) -> Column:
    """Bucket fingerprints by length so that sets with similarity of at least ``percent`` are at most one bucket apart."""
    return floor(log(greatest(F.size(fingerprint), lit(1))) / _partition_width(percent))


def _partition_width(percent: int) -> float:
    return math.log(101 / percent) if percent else math.inf


def jaccard_similarity(left: Column, right: Column, percent: int = 0) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if it is below ``percent``.

    Pairs that cannot reach the threshold given their length partitions or lengths are pruned before intersection.
    Returns 1 if both fingerprints are empty, and null if either is null.
    """
    min_size = least(F.size(left), F.size(right))
    max_size = greatest(F.size(left), F.size(right))
    partitions_too_far = (
        F.abs(length_partition(left, percent) - length_partition(right, percent)) > 1
    )

    def score_overlap(overlap: Column) -> Column:
        union_size = min_size + max_size - overlap
        return when(
            100 * overlap >= percent * union_size, overlap / union_size
        ).otherwise(0.0)

    return (
        when(left.isNull() | right.isNull(), None)
        .when(max_size == 0, 1.0)
        .when(partitions_too_far | (100.0 * min_size < float(percent) * max_size), 0.0)
        .otherwise(
            transform(
                array(F.size(array_intersect(left, right)).cast("long")), score_overlap
            )[0]
        )
    )


def match_by_length_partitions(tile: Tile) -> None:
    """Record a tile's similar pairs using one inverted index per length partition."""
    partitions = np.log(tile.sizes) // _partition_width(tile.percent)
    for partition in np.unique(partitions[tile.right]):
        indexed_rows = tile.right[partitions[tile.right] == partition]
        tokens = np.concatenate([tile.sets[row] for row in indexed_rows])
        order = np.argsort(tokens)
        tokens, postings = (
            tokens[order],
            np.repeat(indexed_rows, tile.lengths[indexed_rows])[order],
        )
        for row in tile.left[abs(partitions[tile.left] - partition) <= 1]:
            size = tile.sizes[row]
            sizes = tile.sizes[indexed_rows]
            passes_size_filter = 100 * np.minimum(
                size, sizes
            ) >= tile.percent * np.maximum(size, sizes)
            candidates = indexed_rows[
                passes_size_filter & (tile.groups[indexed_rows] != tile.groups[row])
            ]
            if not len(candidates):
                continue
            starts, ends = (
                np.searchsorted(tokens, tile.sets[row], side)
                for side in ("left", "right")
            )
            matched_rows = postings[
                np.repeat(starts, ends - starts) + positions_within_runs(ends - starts)
            ]
            overlaps = np.bincount(matched_rows, minlength=len(tile.ids))
            for candidate in candidates[
                100 * overlaps[candidates] >= tile.percent * size
            ]:
                tile.record(row, candidate, int(overlaps[candidate]))


def group_by_fingerprint(
    docs: DataFrame,
    spots: SpotSigs = SpotSigs(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    percent: int = 80,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_signatures`` and ``component_id`` for each document.

    Documents are connected if their fingerprints have a Jaccard similarity of at least ``percent``, and
    ``component_id`` is the lowest id in the connected component. Empty fingerprints never match. Rows with a null id
    are dropped, duplicate rows count once, and an id with multiple texts uses the one with the lowest SHA-256. Other
    columns are ignored, and empty input gives an empty result.
    """
    groups = SetJoin(spots, match_by_length_partitions, percent).groups(
        docs, doc_id, text
    )
    return groups.select("id", "size", "component").toDF(
        "doc_id", "n_signatures", "component_id"
    )
