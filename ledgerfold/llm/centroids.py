"""Balanced clustering of unit vectors and an in-memory graph index for nearest-centroid search."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from ledgerfold.llm.ragged import lengths_to_offsets, segment_indices

SPLIT_PASSES = 5
MAX_DEGREE = 16
ENTRY_POINTS = 8


class CentroidMatches(NamedTuple):
    """Centroid matches for a batch of vectors, sorted by the vector's ``row`` and then by ``distance``."""

    row: np.ndarray
    centroid: np.ndarray
    distance: np.ndarray

    def where(self, selection: np.ndarray) -> CentroidMatches:
        """Select matches by boolean mask or index array."""
        return CentroidMatches(*(values[selection] for values in self))

    def nearest(self) -> np.ndarray:
        """Return, for each match, the index of the first (nearest) match for the same vector."""
        return np.searchsorted(self.row, self.row)


@dataclass(frozen=True)
class CentroidGraph:
    """A CSR graph over unit ``centroids``. The neighbours of node ``i`` are ``links[offsets[i]:offsets[i + 1]]``."""

    centroids: np.ndarray
    offsets: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray) -> CentroidGraph:
        """Build an undirected relative neighbourhood graph, with a ring through all nodes to ensure connectivity."""
        num_centroids = len(centroids)
        similarity = centroids @ centroids.T
        adjacency = np.roll(np.eye(num_centroids, dtype=bool), 1, axis=1)
        for node in range(num_centroids):
            scores = similarity[node].copy()
            scores[node] = -np.inf
            for _ in range(MAX_DEGREE):
                neighbour = scores.argmax()
                if scores[neighbour] == -np.inf:
                    break
                adjacency[node, neighbour] = True
                scores[similarity[neighbour] > scores] = scores[neighbour] = -np.inf
        adjacency |= adjacency.T
        return cls(
            centroids,
            lengths_to_offsets(adjacency.sum(axis=1)),
            np.nonzero(adjacency)[1],
        )

    def search(
        self, vectors: np.ndarray, beam_width: int, max_ratio: float = 1.0
    ) -> CentroidMatches:
        """Find each vector's ``beam_width`` nearest centroids, plus any within ``max_ratio`` times the best distance.

        Runs a batched beam search, expanding the neighbours of each vector's current candidates until all of
        them have been visited.
        """
        num_centroids = len(self.centroids)
        visited = np.zeros(len(vectors) * num_centroids, bool)
        entry_points = np.arange(0, num_centroids, -(-num_centroids // ENTRY_POINTS))
        to_visit = (
            np.arange(len(vectors))[:, None] * num_centroids + entry_points
        ).ravel()
        best_matches = CentroidMatches(
            to_visit[:0], to_visit[:0], np.zeros(0, np.float32)
        )
        while len(to_visit):
            visited[to_visit] = True
            rows, nodes = np.divmod(to_visit, num_centroids)
            deltas = vectors[rows] - self.centroids[nodes]
            new_matches = CentroidMatches(
                rows, nodes, np.sqrt(np.einsum("ij,ij->i", deltas, deltas))
            )
            merged = CentroidMatches(
                *map(np.concatenate, zip(new_matches, best_matches))
            )
            order = np.lexsort((merged.distance, merged.row))
            merged = merged.where(order)
            nearest = merged.nearest()
            keep = (np.arange(len(order)) - nearest < beam_width) | (
                merged.distance <= max_ratio * merged.distance[nearest]
            )
            best_matches = merged.where(keep)
            frontier = merged.where(keep & (order < len(to_visit)))
            degrees = np.diff(self.offsets)[frontier.centroid]
            neighbours = self.links[
                segment_indices(self.offsets[frontier.centroid], degrees)
            ]
            to_visit = np.repeat(frontier.row, degrees) * num_centroids + neighbours
            to_visit = np.unique_counts(to_visit[~visited[to_visit]]).values
        return best_matches

    def closure(
        self, vectors: np.ndarray, max_replicas: int, max_ratio: float
    ) -> np.ndarray:
        """Return each vector's posting lists, padded with -1: the nearest, plus replicas for boundary vectors.

        An additional centroid qualifies if it is within ``max_ratio`` times the nearest distance. It is skipped if it
        is closer to an assigned centroid than to the vector, since a query that probes one list also probes the other.
        """
        matches = self.search(vectors, 2 * max_replicas)
        nearest = matches.nearest()
        rank = np.arange(len(nearest)) - nearest
        is_close = matches.distance <= max_ratio * matches.distance[nearest]
        assignments = np.full((len(vectors), max_replicas), -1)
        replica_counts = np.zeros(len(vectors), int)
        for current_rank in range(2 * max_replicas):
            candidates = matches.where(
                (rank == current_rank)
                & is_close
                & (replica_counts[matches.row] < max_replicas)
            )
            centroid_distances = np.linalg.norm(
                self.centroids[assignments[candidates.row]]
                - self.centroids[candidates.centroid, None],
                axis=2,
            )
            candidates = candidates.where(
                ~(
                    (assignments[candidates.row] >= 0)
                    & (centroid_distances < candidates.distance[:, None])
                ).any(axis=1)
            )
            assignments[candidates.row, replica_counts[candidates.row]] = (
                candidates.centroid
            )
            replica_counts[candidates.row] += 1
        return assignments


def balanced_centroids(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Compute centroids of equal-sized clusters by recursive bisection. Requires at least ``num_clusters`` points."""
    if num_clusters == 1:
        mean = points.mean(axis=0)
        norm = np.linalg.norm(mean)
        return (mean / norm if norm > 1e-6 else points[0])[None]
    split_index = len(points) * (num_clusters // 2) // num_clusters
    direction = rng.normal(size=points.shape[1]).astype(points.dtype)
    for _ in range(SPLIT_PASSES):
        low, high = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split_index]
        )
        direction = high.mean(axis=0) - low.mean(axis=0)
    halves = balanced_centroids(low, num_clusters // 2, rng), balanced_centroids(
        high, num_clusters - num_clusters // 2, rng
    )
    return np.concatenate(halves)
