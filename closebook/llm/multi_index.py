"""An inverted multi-index over unit vectors (Babenko and Lempitsky, 2012).

Each half of a vector has its own codebook, and a pair of codes identifies a cell in their product
grid. A vector is assigned to its nearest cell and probes further cells in order of distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from closebook.llm.ragged import lengths_to_offsets

_LLOYD_STEPS = 10
_CALIBRATION_PAIRS = 20_000
_MATRIX_CELLS = 1 << 20
_PARALLEL_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks and ``slack``, the extra squared distance to probe beyond the nearest cell."""

    codebooks: tuple[np.ndarray, np.ndarray]
    slack: float = 0.0

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        codes: int,
        min_cosine: float,
        recall: float,
        seed: int = 0,
    ) -> MultiIndex:
        """Fit up to ``codes`` centroids per half and calibrate the slack to reach ``recall``.

        Calibration rotates sampled vectors to a cosine similarity of exactly ``min_cosine``, once in
        a random direction and once toward another sampled vector, and uses the larger slack.
        Centroids differ along the data's principal directions, which a random rotation mostly misses
        in high dimensions, so neighbours that vary along those directions change cells far more
        often.
        """
        rng = np.random.default_rng(seed)
        halves = np.array_split(sample, 2, axis=1)
        index = cls(
            tuple(_fit_codebook(half, codes, 1 - min_cosine, rng) for half in halves)
        )

        vectors = sample[rng.integers(len(sample), size=_CALIBRATION_PAIRS)]
        required_slacks = []
        for batch in _parts(vectors, max(codes, index.dimensions)):
            random_dirs = _orthogonal_components(batch, rng.normal(size=batch.shape))
            data_dirs = _orthogonal_components(
                batch, sample[rng.integers(len(sample), size=len(batch))]
            )
            # Collinear vectors (e.g. the vector itself) define no rotation, so use a random direction.
            data_dirs = np.where(
                np.linalg.norm(data_dirs, axis=1)[:, None] > _PARALLEL_TOLERANCE,
                data_dirs,
                random_dirs,
            )
            rotated = (
                _rotate_vectors(batch, dirs, min_cosine)
                for dirs in (random_dirs, data_dirs)
            )
            required_slacks.append(
                [index._slack_to_reach(batch, neighbours) for neighbours in rotated]
            )
        return cls(
            index.codebooks,
            float(np.quantile(np.hstack(required_slacks), recall, axis=1).max()),
        )

    @property
    def dimensions(self) -> int:
        """The dimensionality of the input vectors."""
        return sum(codebook.shape[1] for codebook in self.codebooks)

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened cells probed by each vector, nearest first, and their offsets."""
        cells, counts = zip(*map(self._traverse, self._parts(vectors)))
        return np.concatenate(cells), lengths_to_offsets(np.concatenate(counts))

    def _traverse(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run the multi-sequence algorithm, vectorised over all input vectors.

        With both halves' codes sorted by distance, the visited cells form a prefix of each grid row.
        The next nearest cell is therefore always the first unvisited cell in one of the rows.
        """
        distances = self._distances(vectors)
        row_codes, col_codes = (
            np.argsort(dists, axis=1, kind="stable") for dists in distances
        )
        row_dists, col_dists = (np.sort(dists, axis=1) for dists in distances)
        max_dists = row_dists[:, 0] + col_dists[:, 0] + self.slack
        col_dists = np.pad(col_dists, ((0, 0), (0, 1)), constant_values=np.inf)

        next_cols = np.zeros(row_dists.shape, np.intp)
        n_cols = col_codes.shape[1]
        active = np.arange(len(vectors))
        vector_ids = []
        cells = []
        while len(active):
            n_rows = len(cells) + 1
            frontier = (
                row_dists[active, :n_rows]
                + col_dists[active[:, None], next_cols[active, :n_rows]]
            )
            within_slack = frontier.min(axis=1) <= max_dists[active]
            active = active[within_slack]
            row = frontier.argmin(axis=1)[within_slack]
            col = next_cols[active, row]
            next_cols[active, row] += 1
            vector_ids.append(active)
            cells.append(row_codes[active, row] * n_cols + col_codes[active, col])
        vector_ids = np.concatenate(vector_ids)
        return np.concatenate(cells)[
            np.argsort(vector_ids, kind="stable")
        ], np.bincount(vector_ids)

    def _slack_to_reach(
        self, vectors: np.ndarray, neighbours: np.ndarray
    ) -> np.ndarray:
        rows = np.arange(len(vectors))
        halves = zip(self._distances(vectors), self._distances(neighbours))
        return sum(
            dists[rows, neighbour_dists.argmin(axis=1)] - dists.min(axis=1)
            for dists, neighbour_dists in halves
        )

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return list(
            map(_squared_distances, np.array_split(vectors, 2, axis=1), self.codebooks)
        )

    def _parts(self, vectors: np.ndarray) -> list[np.ndarray]:
        return _parts(vectors, max(map(len, self.codebooks)))


def _fit_codebook(
    points: np.ndarray, codes: int, min_sq_distance: float, rng: np.random.Generator
) -> np.ndarray:
    """Fit k-means centroids, dropping any within ``min_sq_distance`` of an earlier centroid.

    Close centroids would only split a cluster of near-duplicates, which must be compared anyway.
    """
    centroids = points[rng.permutation(len(points))[:codes]]
    for _ in range(_LLOYD_STEPS):
        batches = _parts(points, len(centroids))
        labels = np.concatenate(
            [_squared_distances(b, centroids).argmin(axis=1) for b in batches]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids = sums[counts > 0] / counts[counts > 0, None]
    is_redundant = np.triu(
        _squared_distances(centroids, centroids) <= min_sq_distance, 1
    ).any(axis=0)
    return centroids[~is_redundant]


def _orthogonal_components(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    return directions - vectors * np.sum(directions * vectors, axis=1, keepdims=True)


def _rotate_vectors(
    vectors: np.ndarray, orthogonal_dirs: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal_dirs = orthogonal_dirs / np.linalg.norm(
        orthogonal_dirs, axis=1, keepdims=True
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal_dirs


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        np.sum(points**2, axis=1)[:, None]
        - 2 * points @ centroids.T
        + np.sum(centroids**2, 1)
    )


def _parts(points: np.ndarray, codes: int) -> list[np.ndarray]:
    """Split rows into batches to bound the size of the distance matrix to ``codes`` centroids."""
    return np.array_split(points, 1 + len(points) * codes // _MATRIX_CELLS)
