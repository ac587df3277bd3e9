"""Hamming search on 64-bit fingerprints using the generalised pigeonhole principle (Qin et al., 2018).

The bits are split into m parts, with thresholds of at least -1 that sum to d - m + 1. Two fingerprints within
distance d must then be within the threshold on at least one part. Any such allocation finds every neighbour,
so thresholds are chosen per fingerprint to minimise the estimated number of candidates.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np

BITS = 64
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 50
_CHUNK_BITS = 11


def choose_part_count(num_fingerprints: int, distance: int) -> int:
    """Choose three parts, or two if the corpus is large enough for wider keys to offset the many extra probes."""

    def estimate_cost(num_parts: int) -> float:
        width = BITS // num_parts
        thresholds = [
            (distance + 1 + part_idx) // num_parts - 1 for part_idx in range(num_parts)
        ]
        num_probes = sum(
            comb(width, radius)
            for threshold in thresholds
            for radius in range(threshold + 1)
        )
        return num_probes * (PROBE_COST + num_fingerprints / 2**width)

    return min((3, 2), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, num_fingerprints: int, num_parts: int
) -> list[list[int]]:
    """Split the bits into parts of equal size, with correlated bits in the same part.

    `cooccurrence[i, j]` counts the fingerprints with both bits i and j set. Grouping correlated bits concentrates
    skew in a few parts, where the affected fingerprints can use a low threshold.
    """
    bit_frequencies = np.diag(cooccurrence) / max(num_fingerprints, 1)
    abs_covariance = np.abs(
        cooccurrence / max(num_fingerprints, 1)
        - np.outer(bit_frequencies, bit_frequencies)
    )
    np.fill_diagonal(abs_covariance, 0)
    unassigned, groups = list(range(BITS)), []
    for remaining_parts in range(num_parts, 0, -1):
        group = []
        for _ in range(len(unassigned) // remaining_parts):
            group.append(
                unassigned.pop(
                    abs_covariance[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(group)
    return groups


def split_into_chunks(part: Sequence[int]) -> list[Sequence[int]]:
    """Split a part's bits into chunks narrow enough for a full histogram."""
    return [
        part[start : start + _CHUNK_BITS] for start in range(0, len(part), _CHUNK_BITS)
    ]


def extract_bits(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """Extract the given bits of each fingerprint and pack them into an integer."""
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )


def flip_masks(width: int, num_flips: int) -> np.ndarray:
    """Return all `width`-bit masks with exactly `num_flips` bits set."""
    return np.array(
        [
            sum(1 << bit for bit in bits)
            for bits in combinations(range(width), num_flips)
        ],
        np.int64,
    )


def allocate_thresholds(costs: np.ndarray, distance: int) -> np.ndarray:
    """Find the minimum-cost thresholds, with shape (part, fingerprint), by dynamic programming over the parts.

    `costs[part, fingerprint, threshold + 1]` is the cost of using that threshold for the part and fingerprint.
    """
    num_parts, num_fingerprints, num_choices = costs.shape
    budget = distance + 1
    min_costs = np.full((num_fingerprints, budget + 1), np.inf)
    min_costs[:, 0] = 0
    backpointers = []
    for part_costs in costs:
        choice_costs = np.full((num_choices, num_fingerprints, budget + 1), np.inf)
        for allocation in range(min(num_choices, budget + 1)):
            choice_costs[allocation, :, allocation:] = (
                min_costs[:, : budget + 1 - allocation]
                + part_costs[:, allocation, None]
            )
        min_costs = choice_costs.min(axis=0)
        backpointers.append(choice_costs.argmin(axis=0))

    thresholds = np.empty((num_parts, num_fingerprints), np.int64)
    remaining_budget = np.full(num_fingerprints, budget)
    for part_idx in reversed(range(num_parts)):
        allocation = backpointers[part_idx][
            np.arange(num_fingerprints), remaining_budget
        ]
        thresholds[part_idx], remaining_budget = (
            allocation - 1,
            remaining_budget - allocation,
        )
    return thresholds


@dataclass(frozen=True)
class SearchPlan:
    """A partitioning of the bits, with the statistics used to estimate candidate counts.

    `nearby[part][chunk][value, d]` is the fraction of fingerprints whose chunk is at Hamming distance d from value.
    """

    distance: int
    count: int
    parts: list[list[int]]
    nearby: list[list[np.ndarray]]

    @classmethod
    def of(
        cls,
        distance: int,
        num_fingerprints: int,
        parts: list[list[int]],
        histograms: Iterator[np.ndarray],
    ) -> "SearchPlan":
        """Build a plan from one value histogram per chunk, ordered by part and then by chunk."""
        # Cap at one above an even allocation. Higher thresholds are never needed and require thousands of probes.
        max_threshold = -(-(distance + 1) // len(parts))

        def compute_selectivity(width: int) -> np.ndarray:
            histogram = next(histograms)
            values = np.arange(1 << width)[:, None]
            counts_by_distance = [
                histogram[values ^ flip_masks(width, radius)].sum(axis=1)
                for radius in range(max_threshold + 1)
            ]
            return np.column_stack(counts_by_distance) / max(num_fingerprints, 1)

        return cls(
            distance,
            num_fingerprints,
            parts,
            [
                [compute_selectivity(len(chunk)) for chunk in split_into_chunks(part)]
                for part in parts
            ],
        )

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the threshold for each part and fingerprint."""
        return allocate_thresholds(
            np.stack(
                [
                    self._costs(fingerprints, part_idx)
                    for part_idx in range(len(self.parts))
                ]
            ),
            self.distance,
        )

    def visits(self, fingerprints: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
        """Yield member and probe records for each fingerprint, keyed by `cell` (a part index and that part's value)."""
        for part_idx, (bits, thresholds) in enumerate(
            zip(self.parts, self.thresholds(fingerprints))
        ):
            cells = part_idx << 32 | extract_bits(fingerprints, bits)
            yield {
                "cell": cells,
                "is_member": np.ones(len(cells), bool),
                "fingerprint": fingerprints,
            }
            for radius in range(thresholds.max() + 1):
                masks = flip_masks(len(bits), radius)
                should_probe = thresholds >= radius
                probe_cells = (cells[should_probe, None] ^ masks).ravel()
                probe_fingerprints = np.repeat(fingerprints[should_probe], len(masks))
                yield {
                    "cell": probe_cells,
                    "is_member": np.zeros(len(probe_cells), bool),
                    "fingerprint": probe_fingerprints,
                }

    def _costs(self, fingerprints: np.ndarray, part_idx: int) -> np.ndarray:
        """Estimate probe plus candidate cost for each threshold from -1 up, assuming independent chunks."""
        bits = self.parts[part_idx]
        num_radii = self.nearby[part_idx][0].shape[1]
        candidate_counts = np.zeros((len(fingerprints), num_radii))
        candidate_counts[:, 0] = self.count
        for chunk, selectivity_table in zip(
            split_into_chunks(bits), self.nearby[part_idx]
        ):
            selectivity = selectivity_table[extract_bits(fingerprints, chunk)]
            convolution_terms = (
                candidate_counts[:, : radius + 1] * selectivity[:, radius::-1]
                for radius in range(num_radii)
            )
            candidate_counts = np.column_stack(
                [terms.sum(axis=1) for terms in convolution_terms]
            )
        probe_counts = np.array(
            [comb(len(bits), radius) for radius in range(num_radii)]
        )
        return np.pad(
            np.cumsum(candidate_counts + PROBE_COST * probe_counts, axis=1),
            ((0, 0), (1, 0)),
        )
