"""Near-duplicate detection by Jaccard similarity of word shingles, using signature trees."""

import sys
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2, struct, unhex

from liftledger.llm.set_join import SETS_PER_BLOCK, SetJoin
from liftledger.llm.signature_tree import match_by_signature_trees
from liftledger.llm.tasks import sanitize_text
from liftledger.llm.words import Words, positions_within_runs
from liftledger.plans.ordering import first_per_key

_WHITE_SPACE = " \t\n\v\f\r"


def _build_ascii_fold_table() -> np.ndarray:
    fold_table = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    fold_table[ord("A") : ord("Z") + 1] = fold_table[ord("a") : ord("z") + 1]
    fold_table[list(map(ord, _WHITE_SPACE))] = 0
    return fold_table


def _build_shingle_sets(
    alphabet: np.ndarray, width: int, texts: Sequence[str]
) -> pa.ListArray:
    words = Words.of(texts, alphabet)
    n_shingles = np.maximum(words.counts - width + 1, 1)
    return (
        words.chains(width)
        .where(
            positions_within_runs(words.counts) < np.repeat(n_shingles, words.counts)
        )
        .as_sets()
    )


def _build_shingle_join(width: int, percent: int, sets_per_block: int) -> SetJoin:
    return SetJoin(
        partial(_build_shingle_sets, _build_ascii_fold_table(), width),
        match_by_signature_trees,
        percent,
        sets_per_block,
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    width: int = 5,
    percent: int = 80,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``original_id``.

    Texts are split on ASCII whitespace, and A-Z is lowercased. Each document is represented by the distinct
    ``width``-word shingles of its full text, identified by 64-bit hashes; a shorter text is a single shingle. Two
    documents match when their Jaccard similarity is at least ``percent`` percent. ``component_id`` is the minimum id in
    the connected component of matches, and ``original_id`` is the minimum id with identical text.

    A text that is null or has no words has no shingles and never matches, even with another such text. Rows with a null
    id are dropped. Duplicate rows count once, and if an id has several texts, the one with the lowest SHA-256 is used.
    Other columns are ignored, and an empty input returns an empty result.
    """
    groups = _build_shingle_join(width, percent, sets_per_block).groups(
        docs, doc_id, text
    )
    return groups.toDF("doc_id", "n_shingles", "component_id", "original_id")


def find_similar_pairs(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    width: int = 5,
    percent: int = 80,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return the matching pairs that define the groups of ``find_near_duplicate_groups``.

    The columns are ``left_id`` < ``right_id``, ``similarity`` and ``is_copy``. Each match between distinct texts is
    listed once, under their minimum ids, and each exact duplicate is paired only with its original. The number of pairs
    is still quadratic in the number of near duplicates of a text; use the groups for a more compact result.
    """
    return _build_shingle_join(width, percent, sets_per_block).pairs(docs, doc_id, text)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Keep the row with the minimum id in each group from ``find_near_duplicate_groups``, preserving all columns."""
    groups = find_near_duplicate_groups(
        docs, doc_id=doc_id, text=text, width=width, percent=percent
    )
    canonical_ids = groups.where(col("doc_id") == col("component_id")).select("doc_id")
    digest = unhex(sha2(sanitize_text(text), 256)).alias("digest")
    rows = docs.select(
        col(doc_id).cast("long").alias("doc_id"), digest, struct("*").alias("row")
    )
    return (
        first_per_key(rows, ["doc_id"], ["digest"])
        .join(canonical_ids, "doc_id", "left_semi")
        .select("row.*")
    )
