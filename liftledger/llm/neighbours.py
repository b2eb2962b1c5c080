"""Approximate nearest neighbour search by cosine similarity, using balanced posting lists (after Chen et al., 2021).

Only the centroid graph is broadcast. Vectors and queries are shuffled to their posting lists, and oversized lists are
split into shards, so a task never holds more than one shard in memory. Among duplicate vectors, only the few that can
win a tie-break are searched, so the cost of duplicates is at most linear in their row count.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from liftledger.llm.centroid_graph import CentroidGraph, normalize_rows
from liftledger.llm.storage import read_arrays, write_arrays
from liftledger.llm.tasks import (
    iter_block_slices,
    bounded_sample,
    group_batches_by_key,
    broadcast_model,
    with_kernel,
)
from liftledger.llm.words import positions_within_runs
from liftledger.plans.joins import lookup_join
from liftledger.plans.ordering import first_per_key, top_per_key
from liftledger.plans.scratch import materialize

_HITS_SCHEMA = "query_id long, vec_id long, score double"
_SHARD_SIZE_FACTOR = 4
_CELLS_PER_BATCH = 1 << 20
_MIN_BEAM_WIDTH = 16
# Allow for rounding error in single-precision centroid distances.
_ROUNDING_MARGIN = 1.0001


@dataclass(frozen=True)
class VectorIndex:
    """Index of ``size`` vectors. ``entries`` has one row per vector, with ``digest`` and ``lists`` (nearest first)."""

    entries: DataFrame
    graph: CentroidGraph | None
    size: int
    shard_size: int


@dataclass(frozen=True)
class ProbeConfig:
    """Per-query probe limits: up to ``width`` nearest lists, within ``ratio`` times the distance to the nearest."""

    width: int
    ratio: float


def _filter_valid_vectors(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    rows = vectors.select(
        col(vec_id).cast("long").alias("id"), col(vector).alias("vector")
    )
    is_finite = forall("vector", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return rows.where(
        col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to float64 rows, scaled by powers of two to keep squares in range without changing cosines."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _search_top_k(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, count: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``count`` candidates for each query.

    Candidates are shortlisted with a matrix product, then rescored so that identical vectors get identical scores.
    """
    ids = candidates["id"].to_numpy()
    vectors = _to_scaled_matrix(candidates["vector"])
    candidate_norms = np.linalg.norm(vectors, axis=1)
    batch_size = max(_CELLS_PER_BATCH // len(ids), 1)
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        query_ids, query_vectors = batch["id"].to_numpy(), _to_scaled_matrix(
            batch["vector"]
        )
        norms = np.outer(np.linalg.norm(query_vectors, axis=1), candidate_norms)
        not_self = query_ids[:, None] != ids
        approx_scores = np.where(not_self, query_vectors @ vectors.T / norms, -np.inf)
        kth = max(len(ids) - count, 0)
        rows, columns = np.nonzero(
            not_self
            & (
                approx_scores
                >= np.partition(approx_scores, kth, axis=1)[:, kth, None] - 1e-12
            )
        )
        chunks = np.array_split(
            np.arange(len(rows)), len(rows) * vectors.shape[1] // _CELLS_PER_BATCH + 1
        )
        dot_products = np.concatenate(
            [
                (query_vectors[rows[chunk]] * vectors[columns[chunk]]).sum(axis=1)
                for chunk in chunks
            ]
        )
        scores = dot_products / norms[rows, columns]
        top_k = np.lexsort((ids[columns], -scores, rows))[
            positions_within_runs(np.bincount(rows)) < count
        ]
        yield pa.record_batch(
            {
                "query_id": query_ids[rows[top_k]],
                "vec_id": ids[columns[top_k]],
                "score": scores[top_k],
            }
        )


def _ranked(hits: DataFrame, count: int) -> DataFrame:
    top_hits = top_per_key(hits, ["query_id"], [desc("score"), "vec_id"], count, "rank")
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _select_nodes(nodes: np.ndarray, mask: np.ndarray) -> list[np.ndarray]:
    return [
        row[row_mask].astype(np.int32)
        for row, row_mask in zip(nodes, mask, strict=True)
    ]


def _assign_to_lists(model: tuple, vectors: pa.Array) -> tuple:
    graph, replicas, ratio = model
    return (
        _select_nodes(
            *graph.closure(normalize_rows(_to_scaled_matrix(vectors)), replicas, ratio)
        ),
    )


def build_index(
    vectors: DataFrame,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    list_size: int = 128,
    replicas: int = 3,
    boundary_ratio: float = 1.3,
    sample_size: int = 131_072,
) -> VectorIndex:
    """Index each valid vector in up to ``replicas`` posting lists, with about ``list_size`` primary entries per list.

    Centroids are fitted on at most ``sample_size`` vectors, with at most one centroid per eight sampled vectors. Past
    that limit, lists grow and are split into more shards. Rows with a null id are skipped, as are vectors that are
    null, empty or zero, contain a null or non-finite component, or differ from the most common dimension. Duplicate ids
    keep the vector that sorts first. Other columns are ignored. The index is empty if there are no valid vectors.
    """
    valid_vectors = _filter_valid_vectors(vectors, vec_id, vector)
    shard_size = _SHARD_SIZE_FACTOR * replicas * list_size
    most_common_dim = (
        valid_vectors.groupBy(F.size("vector").alias("size"))
        .count()
        .orderBy(desc("count"), "size")
        .first()
    )
    if most_common_dim is None:
        return VectorIndex(valid_vectors, None, 0, shard_size)
    rows = valid_vectors.where(F.size("vector") == most_common_dim["size"])
    sample = bounded_sample(rows, col("id"), sample_size, most_common_dim["count"])[
        "vector"
    ].combine_chunks()
    num_clusters = max(min(most_common_dim["count"] // list_size, len(sample) // 8), 1)
    graph = CentroidGraph.fit(
        np.concatenate(
            [
                normalize_rows(_to_scaled_matrix(sample[block]))
                for block in iter_block_slices(sample)
            ]
        ),
        num_clusters,
    )

    deduplicated = first_per_key(rows, ["id"], ["vector"]).withColumn(
        "digest", xxhash64("vector")
    )
    model = graph, replicas, boundary_ratio
    entries = materialize(
        with_kernel(
            deduplicated, _assign_to_lists, [col("vector")], "lists array<int>", model
        )
    )
    return VectorIndex(entries, graph, entries.count(), shard_size)


def save_index(index: VectorIndex, path: str) -> None:
    """Save an index to a new directory. The graph is written last, so a partially written index cannot be loaded."""
    index.entries.write.parquet(f"{path}/entries")
    graph = vars(index.graph) if index.graph else {}
    write_arrays(
        index.entries.sparkSession,
        f"{path}/graph",
        size=index.size,
        shard_size=index.shard_size,
        **graph,
    )


def load_index(spark: SparkSession, path: str) -> VectorIndex:
    """Load an index written by ``save_index``. Entries are read lazily from their Parquet files."""
    graph = read_arrays(spark, f"{path}/graph")
    sizes = graph.pop("size"), graph.pop("shard_size")
    return VectorIndex(
        spark.read.parquet(f"{path}/entries"),
        CentroidGraph(**graph) if graph else None,
        *sizes,
    )


def get_candidate_entries(index: VectorIndex, count: int) -> DataFrame:
    """Return the index entries, excluding duplicates that cannot rank in any query's top ``count``.

    Identical vectors have equal scores and ties go to the smaller id. One duplicate may be the query itself, so a
    vector with ``count`` + 1 duplicates of smaller id is never returned and can be pruned without affecting results.
    """
    ranked_copies = top_per_key(
        index.entries.select("digest", "id"), ["digest"], ["id"], count + 1, "copy"
    )
    cutoffs = ranked_copies.where(col("copy") > count).select(
        "digest", col("id").alias("last_id")
    )
    with_cutoffs = lookup_join(
        index.entries, cutoffs, ["digest"], spread=["id"], how="left"
    )
    return with_cutoffs.where(col("id") <= coalesce("last_id", "id")).drop("last_id")


def list_sizes(index: VectorIndex, entries: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return each posting list's primary (nearest-centroid) entry count and the shards needed for all its entries."""
    postings = entries.select(posexplode("lists").alias("place", "list"))
    primary_counts, total_counts = np.zeros((2, len(index.graph.centroids)), np.int64)
    for list_id, primary, total in (
        postings.groupBy("list")
        .agg(count_if(col("place") == 0), F.count("*"))
        .collect()
    ):
        primary_counts[list_id], total_counts[list_id] = primary, total
    return primary_counts, -(-total_counts // index.shard_size)


def _scan_partition(
    queries: Broadcast, count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _search_top_k(queries.value, batch, count)


def find_exact_neighbours(
    index: VectorIndex, queries: pa.RecordBatch, count: int
) -> DataFrame:
    """Find the exact neighbours of a small batch of queries (``id``, ``vector``) by brute force over all vectors."""
    broadcast_queries = broadcast_model(index.entries.sparkSession, queries)
    return _ranked(
        index.entries.select("id", "vector").mapInArrow(
            partial(_scan_partition, broadcast_queries, count), _HITS_SCHEMA
        ),
        count,
    )


def calibrate_probing(
    index: VectorIndex, count: int, *, recall: float = 0.97, trials: int = 256
) -> ProbeConfig:
    """Find the tightest probe limits that reach the target ``recall``, using ``trials`` indexed vectors as queries.

    The allowed miss rate is split evenly between the width and ratio limits.
    """
    trial_key = struct("id", lit("trial"))
    sample = bounded_sample(
        index.entries.select("id", "vector"), trial_key, trials, index.size
    )
    (queries,) = sample.combine_chunks().to_batches()
    ground_truth = broadcast(find_exact_neighbours(index, queries, count))
    neighbour_lists = (
        index.entries.join(ground_truth, col("id") == col("vec_id"))
        .select("query_id", "lists")
        .collect()
    )
    if not neighbour_lists:
        return ProbeConfig(len(index.graph.centroids), math.inf)
    distances = (
        1
        - normalize_rows(_to_scaled_matrix(queries["vector"])) @ index.graph.centroids.T
    ).clip(1e-6)
    distances_by_query = dict(zip(queries["id"].to_pylist(), distances, strict=True))
    required_limits = []
    for query_id, lists in neighbour_lists:
        query_distances = distances_by_query[query_id]
        required_limits.append(
            (
                (query_distances <= query_distances[lists].min()).sum(),
                query_distances[lists].min() / query_distances.min(),
            )
        )
    width, ratio = np.quantile(
        required_limits, (1 + recall) / 2, axis=0, method="higher"
    )
    return ProbeConfig(
        max(int(width), _MIN_BEAM_WIDTH), float(ratio) * _ROUNDING_MARGIN
    )


def _prepare_queries(
    index: VectorIndex, queries: DataFrame, vec_id: str, vector: str
) -> DataFrame:
    valid_queries = _filter_valid_vectors(queries, vec_id, vector).where(
        F.size("vector") == index.graph.centroids.shape[1]
    )
    return first_per_key(valid_queries, ["id"], ["vector"])


def _route_queries(model: tuple, vectors: pa.Array) -> tuple:
    """Select the posting lists to probe for each query, adding more if pruning could leave too few candidates."""
    graph, primary_counts, probing, count = model
    queries = normalize_rows(_to_scaled_matrix(vectors))
    nodes, distances = graph.search(queries, probing.width)
    probe_lists = _select_nodes(nodes, distances <= probing.ratio * distances[:, :1])
    for row, lists in enumerate(probe_lists):
        if primary_counts[lists].sum() <= count:
            by_distance = np.argsort(-(graph.centroids @ queries[row])).astype(np.int32)
            num_lists = (
                np.searchsorted(np.cumsum(primary_counts[by_distance]), count + 1) + 1
            )
            probe_lists[row] = np.union1d(lists, by_distance[:num_lists])
    return (probe_lists,)


def _search_shards(
    count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer each shard's vectors and stream its queries against them. Vectors must precede queries within a shard."""
    for shard_batches in group_batches_by_key(batches, "shard"):
        vector_batches = []
        for batch in shard_batches:
            num_vectors = len(batch) - batch["is_query"].true_count
            if num_vectors:
                vector_batches.append(batch[:num_vectors])
            if vector_batches and num_vectors < len(batch):
                yield from _search_top_k(
                    batch[num_vectors:], pa.concat_batches(vector_batches), count
                )


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    count: int = 5,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    probing: ProbeConfig | None = None,
) -> DataFrame:
    """Find the ``count`` approximate nearest neighbours of each query.

    Returns ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``, the double-precision cosine similarity of the
    original vectors. Ties go to the smaller id. A query never matches its own id, and returns fewer than ``count`` rows
    only if the index is too small. Queries are validated and deduplicated by the same rules as indexed vectors. If
    ``probing`` is omitted, it is calibrated against brute-force search.
    """
    spark = queries.sparkSession
    if index.graph is None:
        return _ranked(spark.createDataFrame([], _HITS_SCHEMA), count)
    valid_queries = _prepare_queries(index, queries, vec_id, vector)
    candidates = get_candidate_entries(index, count)
    primary_counts, shard_counts = list_sizes(index, candidates)
    model = (
        index.graph,
        primary_counts,
        probing or calibrate_probing(index, count),
        count,
    )
    routed_queries = with_kernel(
        valid_queries, _route_queries, [col("vector")], "lists array<int>", model
    )

    shard_offsets = np.cumsum(shard_counts) - shard_counts
    layout_columns = {
        "list": np.arange(len(shard_offsets)),
        "first": shard_offsets,
        "shards": shard_counts,
    }
    shard_layout = broadcast(
        spark.createDataFrame(pa.table(layout_columns)).where(col("shards") > 0)
    )

    def assign_shards(rows: DataFrame, *, is_query: bool) -> DataFrame:
        offset = col("first")
        num_shards = col("shards")
        all_shards = sequence(offset, offset + num_shards - 1)
        hashed_shard = offset + pmod(xxhash64("id"), num_shards)
        shard = explode(all_shards) if is_query else hashed_shard
        postings = rows.withColumn("list", explode("lists")).join(shard_layout, "list")
        return postings.select(
            "id", "vector", lit(is_query).alias("is_query"), shard.alias("shard")
        )

    combined = assign_shards(candidates, is_query=False).union(
        assign_shards(routed_queries, is_query=True)
    )
    shards = combined.repartition("shard").sortWithinPartitions("shard", "is_query")
    return _ranked(
        shards.mapInArrow(partial(_search_shards, count), _HITS_SCHEMA).distinct(),
        count,
    )


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    results: DataFrame,
    count: int = 5,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    sample_size: int = 2_000,
) -> float:
    """Measure the recall of ``results`` on up to ``sample_size`` queries. Return 1 if they have no true neighbours."""
    if index.graph is None:
        return 1.0
    valid_queries = _prepare_queries(index, queries, vec_id, vector)
    for sample in (
        bounded_sample(valid_queries, col("id"), sample_size, valid_queries.count())
        .combine_chunks()
        .to_batches()
    ):
        ground_truth = materialize(find_exact_neighbours(index, sample, count))
        if num_expected := ground_truth.count():
            return (
                results.join(
                    broadcast(ground_truth), ["query_id", "vec_id"], "left_semi"
                ).count()
                / num_expected
            )
    return 1.0
