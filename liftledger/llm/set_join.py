"""Exact Jaccard similarity self-join of documents, with pluggable set construction and tile matching.

Spark reduces the corpus to bounded-size tiles in four steps, none of which introduces false negatives:

1. Prune documents with too many unique tokens (found in no other document) to match anything. A sample of the tokens
   proves this for most documents, so their sets are never materialized. Deduplicate identical texts, keeping the first.
2. Apply prefix filtering, with tokens sorted by ascending frequency. Similar sets must share a token within a short
   prefix, with enough tokens remaining for their sizes. Boilerplate shared by many documents stays out of the prefixes.
3. Group sets into neighbourhoods by their lowest candidate id. Large neighbourhoods are split into blocks, with the
   representative (``typical``) set replicated to each, so near-duplicate groups of any size connect in linear time.
4. Compare across blocks only for sets that have candidates outside their neighbourhood or did not connect to its
   representative.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from liftledger.llm.components import connected_components
from liftledger.llm.tasks import sanitize_text, with_kernel
from liftledger.llm.tiles import MATCH_SCHEMA, Tile, match_tiles
from liftledger.plans.joins import lookup_join
from liftledger.plans.scratch import materialize, materialize_steps

SETS_PER_BLOCK = 1_000
# Larger sets count as multiple sets, which limits a block to about a million tokens.
_TOKENS_PER_SET = 1_000
# Step 1 samples this multiple of the maximum fraction of unique tokens that a matching set can have.
_PREFIX_FRACTION_FACTOR = 1.5


def _compute_set_prefixes(model: tuple, texts: pa.Array) -> tuple:
    """Return each text's full set size and its tokens up to a maximum hash value."""
    make_sets, max_hash = model
    sets = make_sets(texts.to_pylist())
    indices = np.flatnonzero(sets.values.to_numpy() <= max_hash)
    bounds = np.searchsorted(indices, sets.offsets.to_numpy()).astype(np.int32)
    return sets.value_lengths().to_numpy().astype(np.int64), pa.ListArray.from_arrays(
        bounds, sets.values.take(indices)
    )


def _size_weight() -> Column:
    return greatest(ceil(col("size") / _TOKENS_PER_SET), lit(1))


def _size_bound_aggregates() -> list[Column]:
    """Return the aggregate size bounds that ``_passes_size_filter`` checks each posting against."""
    return [F.min("size").alias("other_size"), F.max("largest").alias("other_largest")]


def _passes_size_filter() -> Column:
    return (col("other_size") <= col("largest")) & (col("size") <= col("other_largest"))


def _hash_block_id() -> Column:
    return pmod(xxhash64("id"), col("blocks"))


@dataclass(frozen=True)
class SetJoin:
    """Self-join that matches documents whose token sets have a Jaccard similarity of at least ``percent``.

    ``make_sets`` converts texts to lists of distinct, uniformly distributed 64-bit hashes. ``matcher`` records the
    similar pairs in a tile.
    """

    make_sets: Callable[[Sequence[str]], pa.ListArray]
    matcher: Callable[[Tile], None]
    percent: int
    sets_per_block: int = SETS_PER_BLOCK

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")

    def groups(self, docs: DataFrame, doc_id: str, text: str) -> DataFrame:
        """Return each document's ``id``, set ``size``, connected ``component`` and canonical id (``original``)."""

        def build_groups() -> DataFrame:
            members, sets = self._members_and_sets(docs, doc_id, text)
            components = connected_components(
                self._links(sets, every_pair=False), "id", "other"
            )
            components = components.withColumnRenamed("id", "original")
            joined = lookup_join(
                members, components, ["original"], spread=["id"], how="left"
            )
            return joined.select(
                "id",
                "size",
                coalesce("component", "original").alias("component"),
                "original",
            )

        return materialize_steps(docs.sparkSession, build_groups)

    def pairs(self, docs: DataFrame, doc_id: str, text: str) -> DataFrame:
        """Return matching pairs as ``left_id``, ``right_id``, ``similarity`` and ``is_copy``.

        Includes all similar pairs of canonical documents, and each exact duplicate paired with its canonical document.
        """

        def build_pairs() -> DataFrame:
            members, sets = self._members_and_sets(docs, doc_id, text)
            edges = self._links(sets, every_pair=True)
            edges = edges.select(
                least("id", "other"), greatest("id", "other"), "similarity", lit(False)
            )
            dupes = members.where(col("id") != col("original")).select(
                "original", "id", lit(1.0), lit(True)
            )
            return (
                edges.distinct()
                .union(dupes)
                .toDF("left_id", "right_id", "similarity", "is_copy")
            )

        return materialize_steps(docs.sparkSession, build_pairs)

    def _sets(self, texts: DataFrame, sample_fraction: float = 1.0) -> DataFrame:
        max_hash = int(min(sample_fraction, 1.0) * 2**64) - 2**63 - 1
        output_ddl = "size long, tokens array<long>"
        sets = with_kernel(
            texts,
            _compute_set_prefixes,
            [col("text")],
            output_ddl,
            (self.make_sets, max_hash),
        )
        return sets.select("id", "size", "tokens")

    def _can_match(self, max_overlap: Column) -> Column:
        return max_overlap.cast("long") * 100 >= self.percent * col("size")

    def _loners(self, texts: DataFrame) -> DataFrame:
        """Return the ``id`` and ``size`` of sets whose token sample already has too many unique tokens to match."""
        sampled_sets = self._sets(
            texts, _PREFIX_FRACTION_FACTOR * (100 - self.percent) / 100
        )
        return (
            sampled_sets.select("id", "size", explode("tokens").alias("token"))
            .groupBy("token")
            .agg(
                count("*").alias("holders"),
                F.min("id").alias("id"),
                F.min("size").alias("size"),
            )
            .where(col("holders") == 1)
            .groupBy("id")
            .agg(F.min("size").alias("size"), count("*").alias("private"))
            .where(~self._can_match(col("size") - col("private")))
            .select("id", "size")
        )

    def _members_and_sets(
        self, docs: DataFrame, doc_id: str, text: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return all documents with ``size`` and ``original``, and the sets of canonical documents that may match."""
        texts = docs.select(
            col(doc_id).cast("long").alias("id"), sanitize_text(text).alias("text")
        ).dropna()
        texts = texts.withColumn("version", xxhash64("text"))
        # Pruning by unique token count is not valid for an id that appears in multiple rows.
        doc_metadata = materialize(
            texts.select("id", "version", unhex(sha2("text", 256)).alias("digest"))
            .groupBy("id")
            .agg(
                count("*").alias("rows"),
                F.min("digest").alias("digest"),
                min_by("version", "digest").alias("version"),
            )
            .join(self._loners(texts), "id", "left")
            .select(
                "id",
                "digest",
                "version",
                when(col("rows") == 1, col("size")).alias("lone_size"),
            )
        )
        canonical_docs = materialize(
            doc_metadata.where(col("lone_size").isNull())
            .groupBy("digest")
            .agg(F.min("id").alias("id"), F.min("version").alias("version"))
        )
        sets = materialize(
            self._sets(
                lookup_join(
                    texts, canonical_docs.select("id", "version"), ["id", "version"]
                )
            )
        )
        sizes = sets.groupBy("id").agg(F.min("size").alias("size"))
        digest_lookup = canonical_docs.join(sizes, "id").select(
            "digest", col("id").alias("first_id"), "size"
        )
        members = lookup_join(
            doc_metadata, digest_lookup, ["digest"], spread=["id"], how="left"
        ).select(
            "id",
            coalesce("lone_size", "size").alias("size"),
            when(col("size") > 0, col("first_id"))
            .otherwise(col("id"))
            .alias("original"),
        )
        return members, sets

    def _ranked(self, sets: DataFrame) -> DataFrame:
        """Return the sets that can still match, with their non-unique tokens in ``shared`` by ascending frequency."""
        tokens = sets.select("id", "size", explode("tokens").alias("token"))
        shared_token_counts = (
            tokens.groupBy("token")
            .agg(count("*").alias("holders"))
            .where(col("holders") > 1)
        )
        tokens_by_frequency = array_distinct(
            sort_array(collect_list(struct("holders", "token")))["token"]
        )
        return (
            lookup_join(tokens, shared_token_counts, ["token"], spread=["id"])
            .repartition("id")
            .groupBy("id", "size")
            .agg(tokens_by_frequency.alias("shared"))
            .where(self._can_match(size("shared")))
        )

    def _postings(self, ranked: DataFrame) -> DataFrame:
        """Return one posting per prefix token of each set.

        ``largest`` is the maximum size of a matching set if this is the first token the two have in common.
        """
        min_overlap = expr(f"(size * {self.percent} + 99) div 100")
        prefix = F.slice("shared", 1, (size("shared") - min_overlap + 1).cast("int"))
        prefixes = ranked.select(
            "id",
            "size",
            size("shared").cast("long").alias("length"),
            prefix.alias("prefix"),
        )
        return prefixes.select(
            "*", posexplode("prefix").alias("place", "token")
        ).select(
            "id",
            "size",
            (col("length") / col("size")).alias("typicality"),
            "token",
            expr(
                f"((length - place) * {100 + self.percent}) div {self.percent} - size"
            ).alias("largest"),
        )

    def _blocks(self) -> Column:
        return ceil(F.sum(_size_weight()) / self.sets_per_block).alias("blocks")

    def _neighbourhoods(self, postings: DataFrame) -> DataFrame:
        """Return candidate sets with their neighbourhood's ``leader``, ``typical`` set and number of ``blocks``."""
        # The smaller set of a similar pair always passes the size filter against its own size.
        leader = F.min(when(col("size") <= col("largest"), col("id")))
        leaders = (
            postings.groupBy("token")
            .agg(
                leader.alias("leader"),
                count("*").alias("holders"),
                *_size_bound_aggregates(),
            )
            .where(col("leader").isNotNull() & (col("holders") > 1))
            .drop("holders")
        )
        members = lookup_join(postings, leaders, ["token"], spread=["id"]).where(
            _passes_size_filter()
        )
        members = materialize(
            members.groupBy("id", "size", "typicality").agg(
                F.min("leader").alias("leader")
            )
        )
        typical_id = F.max(struct("typicality", "id"))["id"].alias("typical")
        return lookup_join(
            members,
            members.groupBy("leader").agg(typical_id, self._blocks()),
            ["leader"],
            spread=["id"],
        )

    def _match(
        self, assignments: DataFrame, ranked: DataFrame, every_pair: bool
    ) -> DataFrame:
        """Shuffle sets to their assigned ``tile``, with their ``guest`` and ``first`` flags, and run the matcher."""
        tiles = (
            assignments.join(ranked, "id")
            .repartition("tile")
            .sortWithinPartitions("tile", desc("first"), "id")
        )
        return tiles.mapInArrow(
            partial(match_tiles, self.matcher, self.percent, every_pair), MATCH_SCHEMA
        )

    def _visits(self, postings: DataFrame, sides: DataFrame) -> DataFrame:
        """Return tile assignments pairing each set with every block of each side where it has unresolved candidates."""
        side_blocks = lookup_join(
            sides, sides.groupBy("side").agg(self._blocks()), ["side"], spread=["id"]
        )
        probes = postings.drop("typicality").join(
            side_blocks.select("id", "leader", "side", "done", "blocks"), "id"
        )
        # Most tokens occur only within a single resolved side and produce no new candidates.
        is_resolved = (F.min("leader") == F.max("leader")) & bool_and("done")
        unresolved = (
            probes.groupBy("token")
            .agg(is_resolved.alias("settled"))
            .where(~col("settled"))
            .select("token")
        )
        probes = materialize(
            lookup_join(probes.drop("leader"), unresolved, ["token"], spread=["id"])
        )
        other_side_cols = col("side").alias("other"), col("blocks").alias(
            "other_blocks"
        )
        candidate_sides = probes.groupBy("token", *other_side_cols).agg(
            *_size_bound_aggregates()
        )
        source = col("home")
        target = concat_ws(":", "other", "other_block")
        return (
            lookup_join(probes, candidate_sides, ["token"], spread=["id"])
            .where(
                _passes_size_filter() & ((col("side") != col("other")) | ~col("done"))
            )
            .select(
                "id",
                concat_ws(":", "side", _hash_block_id()).alias("home"),
                "other",
                "other_blocks",
            )
            .distinct()
            .withColumn(
                "other_block", explode(sequence(lit(0), col("other_blocks") - 1))
            )
            .select(
                "id",
                concat_ws("/", least(source, target), greatest(source, target)).alias(
                    "tile"
                ),
                (source > target).alias("guest"),
                lit(False).alias("first"),
            )
        )

    def _links(self, sets: DataFrame, *, every_pair: bool) -> DataFrame:
        """Return the edges of the similarity graph as ``id``, ``other`` and ``similarity``.

        Unless ``every_pair`` is set, return only enough edges to preserve the connected components.
        """
        ranked = materialize(self._ranked(sets))
        postings = self._postings(ranked)
        neighbours = self._neighbourhoods(postings).withColumn(
            "first", col("id") == col("typical")
        )
        block_ids = when(col("first"), sequence(lit(0), col("blocks") - 1)).otherwise(
            array(_hash_block_id())
        )
        assignments = neighbours.withColumn("block", explode(block_ids)).select(
            "id",
            concat_ws(":", "leader", "block").alias("tile"),
            lit(False).alias("guest"),
            "first",
        )
        in_block_matches = materialize(self._match(assignments, ranked, every_pair))

        # Split each neighbourhood into two sides: sets that need no further comparison with each other, and the rest.
        is_done = (col("blocks") == 1) | (col("joins_first") & lit(not every_pair))
        sides = materialize(
            neighbours.join(
                in_block_matches.groupBy("id").agg(
                    F.max("joins_first").alias("joins_first")
                ),
                "id",
            ).select(
                "id",
                "size",
                "leader",
                is_done.alias("done"),
                concat_ws(":", "leader", is_done.cast("int")).alias("side"),
            )
        )
        cross_block_matches = self._match(
            self._visits(postings, sides), ranked, every_pair
        )
        return in_block_matches.unionByName(cross_block_matches).select(
            "id", inline("links")
        )
