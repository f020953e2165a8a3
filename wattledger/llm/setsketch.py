"""SetSketch (Ertl, VLDB 2021): a MinHash variant whose minima are quantized to one byte on a logarithmic scale.

Each element is hashed to an exponentially distributed value per register. A register stores the negated, rounded
logarithm of its minimum value. The sketch of a union is therefore the register-wise maximum, and two sets
match in a register with a probability of at least their Jaccard similarity.
"""

import numpy as np

from wattledger.llm.arrays import GOLDEN, mix, run_ids

# With this base and rate, the 256 register values cover the minima of sets with 1 to 10 ** 9 elements.
BASE, RATE = 1.125, 20.0
_SEARCH_STEPS = 16


def sketch_sets(
    elements: np.ndarray, sizes: np.ndarray, n_registers: int
) -> np.ndarray:
    """Compute one row of registers per set, given the sets' concatenated 64-bit `elements` and their `sizes`.

    Each element generates ascending points with exponential spacing, each assigned to a random register. It stops
    early once a point can no longer update any register of its set, which in a large set is usually the first point.
    """
    minima = np.full((len(sizes), n_registers), np.inf)
    set_ids = run_ids(sizes)
    last_points = np.zeros(len(elements))
    n_drawn = 0
    while len(elements):
        draw_ids = np.arange(
            n_drawn, n_drawn + min(n_drawn // 2 + 1, 64), dtype=np.uint64
        )
        hashes = mix(elements[:, None] + GOLDEN * (draw_ids + np.uint64(1)))
        uniform = ((hashes >> np.uint64(24)).view(np.int64) + 0.5) / (1 << 40)
        register_ids = (hashes & np.uint64(0xFFFFFF)).view(np.int64) * n_registers >> 24
        points = last_points[:, None] - np.log(uniform).cumsum(axis=1) / (
            RATE * n_registers
        )
        np.minimum.at(
            minima.ravel(),
            (set_ids[:, None] * n_registers + register_ids).ravel(),
            points.ravel(),
        )
        active = points[:, -1] < minima.max(axis=1)[set_ids]
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[active, -1]
        n_drawn = n_drawn + len(draw_ids)
    return np.floor(1 - np.log(minima) / np.log(BASE)).clip(0, 255).astype(np.uint8)


class JointLikelihood:
    """Likelihood of the Jaccard similarity of pairs of sets, given their sketches and cardinalities."""

    def __init__(
        self,
        first: np.ndarray,
        second: np.ndarray,
        first_size: np.ndarray,
        second_size: np.ndarray,
    ):
        self.above = (first > second).sum(axis=1)
        self.below = (first < second).sum(axis=1)
        self.equal = first.shape[1] - self.above - self.below
        self.share = first_size / (first_size + second_size)
        self.highest = np.minimum(first_size, second_size) / np.maximum(
            first_size, second_size
        )

    def at(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of `similarity` for each pair."""

        def prob_register_greater(relative_size: np.ndarray) -> np.ndarray:
            exclusive_fraction = np.maximum(
                relative_size - (1 - relative_size) * similarity, 1e-12
            )
            return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE)

        p_above = prob_register_greater(self.share)
        p_below = prob_register_greater(1 - self.share)
        return (
            self.above * np.log(p_above)
            + self.below * np.log(p_below)
            + self.equal * np.log1p(-p_above - p_below)
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarity, found by bisecting on the slope of the concave log-likelihood."""
        midpoint = self.highest / 2
        step = self.highest / 4
        for _ in range(_SEARCH_STEPS):
            is_increasing = self.at(midpoint + step / 64) > self.at(midpoint)
            midpoint = np.where(is_increasing, midpoint + step, midpoint - step)
            step = step / 2
        return midpoint

    def may_reach(self, threshold: float, sigmas: float = 5.0) -> np.ndarray:
        """Return a mask of the pairs for which a likelihood-ratio test cannot reject similarity >= `threshold`."""
        estimate = self.estimate()
        return (estimate >= threshold) | (
            2 * (self.at(estimate) - self.at(threshold)) <= sigmas**2
        )
