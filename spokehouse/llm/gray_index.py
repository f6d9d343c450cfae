"""A hierarchical index for Hamming distance search over 64-bit fingerprints.

Fingerprints that are adjacent in Gray code order differ in few bits. At each level, the bits common to a group of
siblings are stored in their parent, so each bit of a fingerprint belongs to exactly one node on its path. A search
accumulates the distance top-down and prunes a subtree once it exceeds the threshold (Tang et al., "Efficient processing
of Hamming-distance-based similarity-search queries over MapReduce", 2015).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_FANOUT = 4
_NODE_VISITS_PER_BATCH = 1 << 14


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each uint64 value in the reflected Gray code sequence."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> shift
    return ranks


def _group_by_parent(values: np.ndarray) -> np.ndarray:
    return np.pad(values, (0, -len(values) % _FANOUT), "edge").reshape(-1, _FANOUT)


class GrayIndex:
    """An index over a non-empty array of unsigned fingerprints.

    ``fingerprints`` is sorted in Gray code order. ``levels`` is ordered from root to leaves and stores, for each
    parent, its children's bit patterns and the masks of the bits that belong to each child.
    """

    def __init__(self, fingerprints: np.ndarray) -> None:
        self.fingerprints = fingerprints[np.argsort(gray_rank(fingerprints))]
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        patterns = _group_by_parent(self.fingerprints)
        masks = ~np.zeros_like(patterns)
        while len(patterns) > 1:
            shared_masks = np.bitwise_and.reduce(
                masks & ~(patterns ^ patterns[:, :1]), axis=1
            )
            self.levels.insert(0, (patterns, masks & ~shared_masks[:, None]))
            patterns = _group_by_parent(patterns[:, 0])
            masks = _group_by_parent(shared_masks)
        self.levels.insert(0, (patterns, masks))

    def links(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of index pairs within ``max_distance``. Each pair appears once, larger index first."""
        stack: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]] = []

        def push_batches(depth: int, *columns: np.ndarray) -> None:
            for start in range(0, len(columns[0]), _NODE_VISITS_PER_BATCH):
                stack.append(
                    (
                        depth,
                        *(
                            column[start : start + _NODE_VISITS_PER_BATCH]
                            for column in columns
                        ),
                    )
                )

        all_indices = np.arange(len(self.fingerprints))
        push_batches(
            0,
            all_indices,
            np.zeros_like(all_indices),
            np.zeros(len(all_indices), np.uint8),
        )
        while stack:
            depth, queries, parents, parent_distances = stack.pop()
            patterns, masks = (
                np.take(values, parents, axis=0) for values in self.levels[depth]
            )
            differences = np.bitwise_count(
                (patterns ^ self.fingerprints[queries, None]) & masks
            )
            distances = (parent_distances[:, None] + differences).ravel()
            candidates = np.flatnonzero(distances <= max_distance)
            batch_indices, child_offsets = np.divmod(candidates, _FANOUT)
            queries = queries[batch_indices]
            nodes = parents[batch_indices] * _FANOUT + child_offsets

            levels_below = len(self.levels) - 1 - depth
            precedes_query = nodes * _FANOUT**levels_below < queries
            if levels_below:
                push_batches(
                    depth + 1,
                    queries[precedes_query],
                    nodes[precedes_query],
                    distances[candidates[precedes_query]],
                )
            elif precedes_query.any():
                yield queries[precedes_query], nodes[precedes_query]
