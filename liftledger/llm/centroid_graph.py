"""In-memory part of a vector index: a graph of balanced cluster centroids for approximate nearest neighbour search."""

from dataclasses import dataclass

import numpy as np

_NEAR_LINKS, _FAR_LINKS, _ENTRY_POINTS = 20, 3, 8
_SPLIT_ROUNDS, _REFINING_ROUNDS = 4, 4
_ROWS_PER_BATCH = 1_024


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row and cast to float32. Zero rows stay zero."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)


def _balanced_bisecting_kmeans(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return centroids of equal-sized clusters, sizing each side of a 2-means split by its share of the clusters."""
    if n_clusters == 1:
        return [vectors.mean(axis=0)]
    split_idx = len(vectors) * (n_clusters // 2) // n_clusters
    direction = rng.standard_normal(vectors.shape[1], np.float32)
    for _ in range(_SPLIT_ROUNDS):
        left, right = np.split(
            vectors[np.argpartition(vectors @ direction, split_idx)], [split_idx]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _balanced_bisecting_kmeans(
        left, n_clusters // 2, rng
    ) + _balanced_bisecting_kmeans(right, n_clusters - n_clusters // 2, rng)


def _steps(n_rows: int) -> list[slice]:
    return [
        slice(start, start + _ROWS_PER_BATCH)
        for start in range(0, n_rows, _ROWS_PER_BATCH)
    ]


@dataclass(frozen=True)
class CentroidGraph:
    """A fixed-out-degree proximity graph over unit-length centroids, using cosine distance."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_clusters: int, seed: int = 0) -> "CentroidGraph":
        """Cluster a sample of at least ``n_clusters`` unit vectors and build the graph over the centroids."""
        rng = np.random.default_rng(seed)
        centroids = normalize_rows(
            np.array(_balanced_bisecting_kmeans(sample, n_clusters, rng))
        )
        for _ in range(_REFINING_ROUNDS):
            sums = centroids.copy()
            for batch in _steps(len(sample)):
                np.add.at(
                    sums, (sample[batch] @ centroids.T).argmax(axis=1), sample[batch]
                )
            centroids = normalize_rows(sums)
        centroids = np.unique(centroids, axis=0)

        n_nodes, links = len(centroids), []
        degree = min(_NEAR_LINKS + _FAR_LINKS + 1, n_nodes)
        # A ring through all nodes keeps the graph connected, and a few random long-range edges shorten its paths.
        required_links = np.column_stack(
            [
                np.roll(np.arange(n_nodes), -1),
                rng.integers(n_nodes, size=(n_nodes, _FAR_LINKS)),
            ]
        )
        for batch in _steps(n_nodes):
            similarities = centroids[batch] @ centroids.T
            np.fill_diagonal(similarities[:, batch], -np.inf)
            np.put_along_axis(similarities, required_links[batch], np.inf, axis=1)
            links.append(np.argpartition(-similarities, degree - 1, axis=1)[:, :degree])
        return cls(centroids, np.concatenate(links))

    def search(
        self, vectors: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's ``beam_width`` nearest centroids found by beam search, and their distances."""
        results = [
            self._beam(vectors[batch], min(beam_width, len(self.centroids)))
            for batch in _steps(len(vectors))
        ]
        return tuple(np.concatenate(arrays) for arrays in zip(*results, strict=True))

    def _beam(
        self, vectors: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized beam search, expanding each query's nearest open node until none remain."""
        shape = (len(vectors), beam_width)
        n_nodes = len(self.centroids)
        nodes = np.zeros(shape, np.intp)
        distances = np.full(shape, np.inf, np.float32)
        is_open = np.zeros(shape, bool)
        visited = np.zeros((len(vectors), n_nodes), bool)
        active = np.arange(len(vectors))
        candidates = np.tile(
            np.arange(0, n_nodes, -(-n_nodes // _ENTRY_POINTS)), (len(vectors), 1)
        )
        while len(active):
            is_new = ~visited[active[:, None], candidates]
            visited[active[:, None], candidates] = True
            new_distances = np.where(
                is_new,
                1
                - np.einsum("vd,vnd->vn", vectors[active], self.centroids[candidates]),
                np.inf,
            )
            top_k = np.argsort(
                np.hstack([distances[active], new_distances]), axis=1, kind="stable"
            )[:, :beam_width]
            for beam, new_values in (
                (nodes, candidates),
                (distances, new_distances),
                (is_open, is_new),
            ):
                beam[active] = np.take_along_axis(
                    np.hstack([beam[active], new_values]), top_k, axis=1
                )
            active = active[is_open[active].any(axis=1)]
            next_idx = is_open[active].argmax(axis=1)
            is_open[active, next_idx] = False
            candidates = self.links[nodes[active, next_idx]]
        # Clip to keep distance ratios finite when a vector coincides with its centroid.
        return nodes, distances.clip(1e-6)

    def closure(
        self, vectors: np.ndarray, max_replicas: int, max_ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's candidate posting lists, nearest first, and a mask of those it is assigned to.

        A boundary vector is replicated to lists within ``max_ratio`` times the distance to its nearest centroid. A list
        is pruned if it is closer to an already assigned list than to the vector, as searches tend to probe both anyway.
        """
        nodes, distances = self.search(vectors, max(4 * max_replicas, 12))
        assigned = distances <= max_ratio * distances[:, :1]
        for rank in range(1, nodes.shape[1]):
            centroid_distances = 1 - np.einsum(
                "vd,vnd->vn",
                self.centroids[nodes[:, rank]],
                self.centroids[nodes[:, :rank]],
            )
            pruned = (
                assigned[:, :rank] & (centroid_distances < distances[:, rank, None])
            ).any(axis=1)
            assigned[:, rank] &= ~pruned & (
                assigned[:, :rank].sum(axis=1) < max_replicas
            )
        return nodes, assigned
