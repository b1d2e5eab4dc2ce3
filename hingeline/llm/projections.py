"""Random 1-D projections of unit vectors, calibrated for recall at a given cosine similarity."""

import math
from dataclasses import dataclass

import numpy as np

# Window half-width, as a multiple of the distance between vectors at the minimum cosine similarity.
WINDOW_RADIUS = 1.6
N_PROJECTIONS = 64
# Each extra level more than doubles the cells needed per vector, so use many directions per level.
MAX_DIRECTIONS = 2048
TRIAL_PAIRS = 1024


@dataclass(frozen=True)
class CollisionCounter:
    """Finds candidate neighbours by counting projection collisions (Huang et al., VLDB 2015)."""

    half_window: float
    min_collisions: int
    seed: int

    @classmethod
    def calibrated(
        cls, min_cosine: float, miss_rate: float, seed: int
    ) -> "CollisionCounter":
        """Return the strictest counter that misses at most `miss_rate` of pairs at `min_cosine`.

        Projected onto a Gaussian direction, a pair's difference is normally distributed with
        standard deviation equal to the pair's distance, so its collision count is binomial.
        """
        p = math.erf(WINDOW_RADIUS / math.sqrt(2))
        n = N_PROJECTIONS
        pmf = [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        min_collisions = int(np.searchsorted(np.cumsum(pmf), miss_rate, side="right"))
        return cls(
            WINDOW_RADIUS * math.sqrt(2 - 2 * min_cosine) + 1e-6, min_collisions, seed
        )

    def candidates(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Return a mask of the (query, vector) pairs with at least `min_collisions` collisions."""
        directions = np.random.default_rng(self.seed).standard_normal(
            (N_PROJECTIONS, queries.shape[1])
        )
        rank_dtype = np.min_scalar_type(2 * len(vectors))
        collision_counts = np.zeros((len(queries), len(vectors)), np.uint8)
        for centres, values in zip(
            directions @ queries.T, directions @ vectors.T, strict=True
        ):
            order = values.argsort()
            ranks = order.argsort().astype(rank_dtype)
            bounds = [centres - self.half_window, centres + self.half_window]
            starts, ends = (
                values[order].searchsorted(bounds).astype(rank_dtype)[:, :, None]
            )
            # Unsigned subtraction wraps around, so one comparison checks both window bounds.
            collision_counts += (ranks - starts < ends - starts).view(np.uint8)
        return collision_counts >= self.min_collisions


@dataclass(frozen=True)
class Router:
    """Assigns each vector to the top-k cells (buckets) by projection score.

    A window covers a fixed fraction of all vectors, so counting collisions over a whole table would
    be quadratic. Similar vectors score highest on the same directions, so only vectors that share
    a cell are compared. A cell combines one direction from each level, which yields many cells
    from few directions (Becker et al., SODA 2016).
    """

    n_levels: int
    n_directions: int
    n_cells_each: int
    seed: int

    @classmethod
    def calibrated(
        cls,
        n_vectors: int,
        rows_per_cell: int,
        min_cosine: float,
        miss_rate: float,
        seed: int,
    ) -> "Router":
        """Return a router with cells of about `rows_per_cell` that meets `miss_rate` at `min_cosine`."""
        cells_per_vector = 1
        while True:
            n_cells = max(
                cells_per_vector,
                math.ceil(n_vectors * cells_per_vector / rows_per_cell),
            )
            n_levels = max(1, math.ceil(math.log(n_cells, MAX_DIRECTIONS)))
            router = cls(
                n_levels, math.ceil(n_cells ** (1 / n_levels)), cells_per_vector, seed
            )
            if n_cells == cells_per_vector or router._parts_at_most(
                miss_rate, min_cosine
            ):
                return router
            cells_per_vector += 1 + cells_per_vector // 4

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cell ids for each unit vector."""
        shape = (self.n_levels, unit_vectors.shape[1], self.n_directions)
        directions = np.random.default_rng([self.seed, 1]).standard_normal(shape)
        return self._best_cells(unit_vectors @ directions)

    def _best_cells(self, projections: np.ndarray) -> np.ndarray:
        """Return the top cells by summed projection. The input shape is (level, vector, direction)."""
        n_rows = projections.shape[1]
        scores = np.zeros((n_rows, 1))
        cells = np.zeros((n_rows, 1), np.int64)
        for level in projections:
            values, directions = self._greatest(level)
            scores, top_indices = self._greatest(
                (scores[:, :, None] + values[:, None]).reshape(n_rows, -1)
            )
            candidate_cells = (
                cells[:, :, None] * self.n_directions + directions[:, None]
            )
            cells = np.take_along_axis(
                candidate_cells.reshape(n_rows, -1), top_indices, axis=1
            )
        return cells

    def _greatest(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        k = min(self.n_cells_each, values.shape[1])
        top_indices = values.argpartition(-k, axis=1)[:, -k:]
        return np.take_along_axis(values, top_indices, axis=1), top_indices

    def _parts_at_most(self, miss_rate: float, cosine: float) -> bool:
        """Check by Monte Carlo simulation that at most `miss_rate` of pairs share no cell.

        A pair's projections are normally distributed with correlation `cosine`.
        """
        rng = np.random.default_rng([self.seed, 2])
        n_trials = math.ceil(10 / miss_rate / TRIAL_PAIRS)
        n_missed = 0
        for _ in range(n_trials):
            left, noise = rng.standard_normal(
                (2, self.n_levels, TRIAL_PAIRS, self.n_directions)
            )
            right = cosine * left + math.sqrt(1 - cosine**2) * noise
            cell_matches = (
                self._best_cells(left)[:, :, None] == self._best_cells(right)[:, None]
            )
            n_missed += np.count_nonzero(~cell_matches.any(axis=(1, 2)))
            if n_missed > miss_rate * n_trials * TRIAL_PAIRS:
                return False
        return True
