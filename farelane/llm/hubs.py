"""Detection of hubs: dense clusters of near-identical vectors that need no pairwise comparison.

By the triangle inequality, any two vectors within half the threshold angle of a centre are linked.
Likewise, only vectors within 1.5 times the threshold angle of the centre can link to them.
"""

import math
from dataclasses import dataclass

import numpy as np

from farelane.llm.multi_index import unit_vectors

MAX_HUBS = 512

_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Hubs:
    """Hub centres, as unit vectors, and the cosine similarity threshold for linking two vectors."""

    centres: np.ndarray
    threshold: float

    @classmethod
    def find(cls, sample: np.ndarray, threshold: float, min_size: float) -> "Hubs":
        """Find hubs of at least ``min_size`` vectors in a shuffled sample, using its first ``MAX_HUBS`` as seeds."""
        centres, unassigned = sample[:0], sample
        for seed in sample[:MAX_HUBS]:
            neighbours = unassigned[unassigned @ seed >= threshold]
            if len(neighbours) >= min_size:
                centre = unit_vectors(neighbours.sum(axis=0, keepdims=True))
                in_hub = cls(centre, threshold).membership(unassigned) == 0
                if in_hub.sum() >= min_size:
                    centres = np.vstack([centres, centre])
                    unassigned = unassigned[~in_hub]
        return cls(centres, threshold)

    def membership(self, unit_vecs: np.ndarray) -> np.ndarray:
        """Return the index of the first hub containing each vector, or -1 if there is none."""
        in_hub = (
            unit_vecs @ self.centres.T
            >= math.cos(math.acos(self.threshold) / 2) + _ROUNDING_TOLERANCE
        )
        return np.pad(in_hub, ((0, 0), (1, 0))).argmax(axis=1) - 1

    def within_reach(self, unit_vecs: np.ndarray) -> np.ndarray:
        """Return a vector-by-hub mask of whether the vector could link to a member of the hub."""
        return (
            unit_vecs @ self.centres.T
            >= math.cos(1.5 * math.acos(self.threshold)) - _ROUNDING_TOLERANCE
        )
