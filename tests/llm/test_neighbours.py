import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, lit, size

from liftledger.llm import queries
from liftledger.llm.centroid_graph import CentroidGraph, normalize_rows
from liftledger.llm.neighbours import (
    ProbeConfig,
    build_index,
    calibrate_probing,
    get_candidate_entries,
    list_sizes,
    measure_recall,
    find_nearest_neighbours,
)
from tests.support import assert_same_rows, rows


def make_embeddings_df(spark, vectors, ids=None):
    columns = {"vec_id": pa.array(ids or range(len(vectors)), pa.int64())}
    return spark.createDataFrame(
        pa.table(
            columns | {"embedding": pa.array(list(vectors), pa.list_(pa.float64()))}
        )
    )


def brute_force_neighbours(vectors, query_ids, k=5):
    norms = np.linalg.norm(vectors, axis=1)
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1) / (norms * norms[query_id])
        top_k = [
            int(vec_id)
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(top_k, 1)
        )


def compute_recall(neighbours_df, vectors):
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(
            vectors, range(0, len(vectors), 50)
        )
    }
    actual = rows(neighbours_df, "query_id", "vec_id")
    assert len(actual) == len(expected)
    return len(expected & set(actual)) / len(expected)


def generate_clustered_vectors(count):
    rng = np.random.default_rng(0)
    return rng.standard_normal((60, 24))[
        rng.integers(60, size=count)
    ] + 0.5 * rng.standard_normal((count, 24))


def test_graph_search_finds_nearest_centroids():
    vectors = normalize_rows(generate_clustered_vectors(8_000))
    graph = CentroidGraph.fit(vectors, 500)
    nodes, distances = graph.search(vectors[:1_500], 12)
    assert (
        np.mean(nodes[:, 0] == (vectors[:1_500] @ graph.centroids.T).argmax(axis=1))
        > 0.98
    )
    assert (np.diff(distances) >= 0).all()


def test_clustered_vectors_give_balanced_lists_and_high_recall_with_few_probes(spark):
    embeddings_df = make_embeddings_df(
        spark, vectors := generate_clustered_vectors(12_000)
    )
    index = build_index(embeddings_df, list_size=64, sample_size=4_000)
    vectors_per_list, _ = list_sizes(index, index.entries)
    assert vectors_per_list.sum() == len(vectors)
    assert vectors_per_list.max() < 4 * 64
    assert 1 < index.entries.agg(avg(size("lists"))).first()[0] <= 3
    probe_config = calibrate_probing(index, 5)
    assert probe_config.width < len(vectors_per_list) / 8
    assert (
        compute_recall(
            find_nearest_neighbours(
                index, embeddings_df.where("vec_id % 50 = 0"), probing=probe_config
            ),
            vectors,
        )
        >= 0.9
    )
    single_probe_df = find_nearest_neighbours(
        index, embeddings_df.where("vec_id % 50 = 0"), probing=ProbeConfig(1, 1)
    )
    assert (
        measure_recall(index, embeddings_df.where("vec_id % 50 = 0"), single_probe_df)
        == compute_recall(single_probe_df, vectors)
        < 0.9
    )


def test_duplicate_candidates_are_capped_and_full_probing_is_exact(spark):
    vectors = generate_clustered_vectors(1_500)
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spark, vectors)
    index = build_index(embeddings_df, list_size=16)
    assert list_sizes(index, index.entries)[1].max() > 1
    assert (index.size, get_candidate_entries(index, 5).count()) == (1_500, 1_000 + 6)
    neighbours_df = find_nearest_neighbours(
        index,
        embeddings_df.where("vec_id % 50 = 0"),
        probing=ProbeConfig(10_000, math.inf),
    )
    assert_same_rows(
        neighbours_df, list(brute_force_neighbours(vectors, range(0, 1_500, 50)))
    )


def test_oversized_list_is_sharded_and_full_probing_is_exact(spark):
    embeddings_df = make_embeddings_df(
        spark, vectors := generate_clustered_vectors(1_500)
    )
    index = build_index(embeddings_df, list_size=16, sample_size=24)
    assert list_sizes(index, get_candidate_entries(index, 5))[1].max() > 1
    neighbours_df = find_nearest_neighbours(
        index,
        embeddings_df.where("vec_id % 50 = 0"),
        probing=ProbeConfig(10_000, math.inf),
    )
    assert_same_rows(
        neighbours_df, list(brute_force_neighbours(vectors, range(0, 1_500, 50)))
    )


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 2, 3],
    ]
    valid_vectors = [[1, 0], [1, 0], [3e200, 4e200], [-1e-200, 0], [1, 1]]
    embeddings_df = make_embeddings_df(
        spark, invalid_vectors + valid_vectors, [*range(10, 17), 0, 0, 1, 2, None]
    )
    embeddings_df = embeddings_df.withColumns(
        {name: lit("mine") for name in ("id", "vector", "lists", "rank", "score")}
    )
    neighbours_df = find_nearest_neighbours(build_index(embeddings_df), embeddings_df)
    expected = [
        (0, 1, 1, 0.6),
        (0, 2, 2, -1.0),
        (1, 1, 0, 0.6),
        (1, 2, 2, -0.6),
        (2, 1, 1, -0.6),
        (2, 2, 0, -1.0),
    ]
    assert_same_rows(neighbours_df, expected)


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, vectors):
    embeddings_df = make_embeddings_df(spark, vectors)
    neighbours_df = find_nearest_neighbours(build_index(embeddings_df), embeddings_df)
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert neighbours_df.count() == 0


def test_recall_on_corpus(spark, large_folder):
    vectors = np.array(
        pq.read_table(f"{large_folder}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        compute_recall(queries.nearest_embeddings(spark, large_folder), vectors) >= 0.9
    )
