"""Locality-sensitive hashing on the E8 lattice.

Each hash table randomly projects a unit vector into a few eight-dimensional blocks and decodes each
block to its nearest lattice point. Together those points identify the vector's *home cell*. A
multi-probe lookup also checks the neighbouring cells with the nearest boundaries.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

from partkin.llm.arrays import hash_longs

# Parameter search grid: the standard deviation, along each projected axis, of the difference
# between a pair at the threshold, and the number of blocks per cell.
_SPREADS = (0.2, 0.25, 0.3, 0.35, 0.4)
_BLOCK_COUNTS = (1, 2, 3, 4)
# Approximate number of within-cell comparisons that cost as much as shuffling one lookup.
_COMPARISONS_PER_LOOKUP = 100
_TRIALS = 2_000
# Per-axis variance of the points in an E8 Voronoi cell.
_CELL_VARIANCE = 929 / 12960


def _shortest_vectors() -> np.ndarray:
    integer_vectors = []
    for axes, signs in product(combinations(range(8), 2), product((1, -1), repeat=2)):
        integer_vectors.append(np.zeros(8))
        integer_vectors[-1][list(axes)] = signs
    half_integer_vectors = [
        signs for signs in product((0.5, -0.5), repeat=8) if sum(signs) % 2 == 0
    ]
    return np.vstack([integer_vectors, half_integer_vectors])


# Offsets from a lattice point to the 240 points whose Voronoi cells share a facet with its own.
NEIGHBOURS = _shortest_vectors()


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Decode each eight-dimensional row to its nearest E8 point (Conway and Sloane, 1982)."""
    integers = _nearest_of_even_sum(points)
    half_integers = _nearest_of_even_sum(points - 0.5) + 0.5
    use_integers = ((points - integers) ** 2).sum(axis=1) <= (
        (points - half_integers) ** 2
    ).sum(axis=1)
    return np.where(use_integers[:, None], integers, half_integers)


def _nearest_of_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    errors = points[odd_rows] - rounded[odd_rows]
    max_error_axis = np.abs(errors).argmax(axis=1)
    rounded[odd_rows, max_error_axis] += np.where(
        errors[np.arange(len(odd_rows)), max_error_axis] < 0, -1, 1
    )
    return rounded


def compute_cell_keys(projected: np.ndarray, probes: int, salt: int = 0) -> np.ndarray:
    """For each row of 8-D blocks, return the keys of its home cell and ``probes`` adjacent cells."""
    num_rows = len(projected)
    num_blocks = projected.shape[1] // 8
    points = nearest_points(projected.reshape(-1, 8))
    # Keys are linear in the coordinates, so moving to a neighbour adds a constant offset.
    coefficients = hash_longs(np.arange(8 * num_blocks), salt)
    home_keys = (
        (2 * points).astype(np.int64).reshape(num_rows, -1) @ coefficients + salt
    )[:, None]
    if not probes:
        return home_keys
    key_offsets = (
        coefficients.reshape(num_blocks, 8) @ (2 * NEIGHBOURS).astype(np.int64).T
    ).ravel()
    probe_scores = ((projected.reshape(-1, 8) - points) @ NEIGHBOURS.T).reshape(
        num_rows, -1
    )
    nearest = np.argpartition(probe_scores, -probes, axis=1)[:, -probes:]
    return np.hstack([home_keys, home_keys + key_offsets[nearest]])


@dataclass(frozen=True)
class LatticeHash:
    """A family of hash tables. Projections are derived from the seed, so nothing is broadcast."""

    scale: float
    blocks: int
    tables: int
    probes: int
    seed: int

    @classmethod
    def design(
        cls, num_vectors: int, threshold: float, recall: float, probes: int, seed: int
    ) -> LatticeHash:
        """Return the lowest-cost family for ``num_vectors`` that achieves ``recall`` at ``threshold``.

        After a Gaussian projection, collision probability depends only on the distance between two
        vectors, so an estimate from random points holds for any data. ``probes`` is per block.
        """
        rng, candidates = np.random.default_rng(seed), []
        for spread, blocks in product(_SPREADS, _BLOCK_COUNTS):
            first = rng.uniform(0, 2, (_TRIALS, 8 * blocks))
            second = first + rng.normal(0, spread, first.shape)
            collisions = (
                (
                    compute_cell_keys(first, probes * blocks)
                    == compute_cell_keys(second, 0)
                )
                .any(axis=1)
                .sum()
            )
            # Subtract one standard error so that no candidate is chosen because of sampling noise.
            collision_prob = max(collisions - math.sqrt(collisions), 0.01) / _TRIALS
            tables = math.ceil(math.log(1 - recall, 1 - collision_prob))
            scale = spread / math.sqrt(2 - 2 * threshold)
            vectors_per_cell = num_vectors * (
                4 * math.pi * (scale**2 + _CELL_VARIANCE)
            ) ** (-4 * blocks)
            cost = (
                tables
                * (probes * blocks + 1)
                * (_COMPARISONS_PER_LOOKUP + vectors_per_cell)
            )
            candidates.append((cost, scale, blocks, tables, probes * blocks))
        return cls(*min(candidates)[1:], seed)

    def keys(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return the cell keys of unit vectors in one table. Keys differ by vector dimension."""
        rng = np.random.default_rng(
            [self.seed, unit_vectors.shape[1], self.blocks, table]
        )
        projection = rng.normal(0, self.scale, (unit_vectors.shape[1], 8 * self.blocks))
        shifted = unit_vectors @ projection + rng.uniform(0, 2, 8 * self.blocks)
        return compute_cell_keys(shifted, self.probes, int(rng.integers(1 << 62)))
