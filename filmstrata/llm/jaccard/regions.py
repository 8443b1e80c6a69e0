"""Pivot-based partitioning for the metric-space similarity join, applied recursively within a task.

A cell is a table of ``doc_id``, ``shingles``, ``typicality`` and two role flags that mark the sides of the join.
Joining a cell finds the edges between ``home`` and ``guest`` rows. Either all home rows are also guests, or none are.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIVOTS = 16

# A total ordering, so a retried task selects the same pivots and produces the same edges.
_PIVOTS_FIRST = [
    ("home", "descending"),
    ("typicality", "descending"),
    ("doc_id", "ascending"),
]

# Documents beyond this distance from every region centre form one outer region instead of lying on all boundaries.
_REACH = 0.6

# Tolerance added to distance windows so rounding never drops a pair. The match test itself uses integer arithmetic.
_SLACK = 1e-9


@dataclass(frozen=True)
class RegionJoin:
    """Find pairs with similarity at least ``threshold`` or, if ``spanning``, fewer edges with the same components."""

    threshold: Fraction
    spanning: bool

    def links_within(self, cell: pa.Table) -> np.ndarray:
        """Join a cell that fits in memory and return its edges as rows of two document ids."""
        edges = [np.empty((0, 2), np.int64)]
        pending = [cell] if _has_candidate_pairs(cell) else []
        while pending:
            cell = _swap_smaller_side_to_home(pending.pop()).sort_by(_PIVOTS_FIRST)
            num_pivots = min(PIVOTS, _get_mask(cell, "home").sum())
            pivot_edges, regions = self.divide(cell[num_pivots:], cell[:num_pivots])
            edges.append(pivot_edges)
            pending += (region for _, region in regions if _has_candidate_pairs(region))
        return self._reduced(np.concatenate(edges))

    def divide(
        self, non_pivots: pa.Table, pivots: pa.Table
    ) -> tuple[np.ndarray, Iterator[tuple[int, pa.Table]]]:
        """Return the pivots' edges and the remaining documents partitioned into numbered regions.

        The pivots need no further processing. A document's assignment depends only on the pivots, so a large
        cell can be partitioned in chunks.
        """
        num_pivots = len(pivots)
        all_docs = pa.concat_tables(
            [table.select(["doc_id", "shingles"]) for table in (pivots, non_pivots)]
        )
        intersection, union = _overlaps(
            all_docs["shingles"].combine_chunks(), num_pivots
        )
        is_match = (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )
        edges = self._reduced(
            all_docs["doc_id"].to_numpy()[np.argwhere(np.tril(is_match, -1))]
        )
        return edges, (
            self._regions(non_pivots, 1 - intersection / union, is_match)
            if len(non_pivots)
            else iter(())
        )

    def _regions(
        self, non_pivots: pa.Table, distances: np.ndarray, is_match: np.ndarray
    ) -> Iterator[tuple[int, pa.Table]]:
        num_pivots = distances.shape[1]
        radius = float(1 - self.threshold) + _SLACK
        home = _get_mask(non_pivots, "home")
        guest = _get_mask(non_pivots, "guest")

        # Documents matching the core (a connected set of pivots) are already connected, so skip comparing them.
        core = is_match[is_match[:num_pivots].sum(axis=1).argmax()] & self.spanning
        matches_core = is_match[num_pivots:, core].any(axis=1)
        near_core = (distances[num_pivots:, core] <= 2 * radius).any(axis=1)
        yield -1, _with_roles(
            non_pivots, home & matches_core, guest & ~home & ~matches_core & near_core
        )

        # Model the outer region as a virtual centre that is equidistant from every document.
        center_distances = np.pad(
            distances[num_pivots:, _select_separated_pivots(distances[:num_pivots])],
            [(0, 0), (0, 1)],
            constant_values=_REACH,
        )
        nearest = center_distances.argmin(axis=1)
        # A match assigned to another region is closer to that centre than to this document's, and within _REACH.
        in_window = (
            center_distances
            <= np.minimum(center_distances.min(axis=1) + 2 * radius, _REACH + radius)[
                :, None
            ]
        )
        remaining_home = home & ~matches_core
        for region_id in range(center_distances.shape[1]):
            # Two home rows from different regions only need to be compared in one of them.
            compared_elsewhere = remaining_home & (nearest > region_id)
            yield region_id, _with_roles(
                non_pivots,
                remaining_home & (nearest == region_id),
                guest & in_window[:, region_id] & ~compared_elsewhere,
            )

    def _reduced(self, edges: np.ndarray) -> np.ndarray:
        return (
            _build_star_edges(edges)
            if self.spanning
            else edges[edges[:, 0] != edges[:, 1]]
        )


def _overlaps(sets: pa.ListArray, pivots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's intersection and union sizes with the first ``pivots`` sets. Sets must be non-empty."""
    pivot_shingles = sets[:pivots].flatten().dictionary_encode()
    membership = np.zeros((len(pivot_shingles.dictionary) + 1, pivots), np.uint8)
    membership[
        pivot_shingles.indices.to_numpy(),
        sets[:pivots].value_parent_indices().to_numpy(),
    ] = 1
    indices = (
        pc.index_in(sets.flatten(), pivot_shingles.dictionary)
        .fill_null(len(pivot_shingles.dictionary))
        .to_numpy()
    )
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    intersection = np.add.reduceat(
        membership[indices], np.cumsum(sizes) - sizes, dtype=np.int32
    ).astype(np.int64)
    return intersection, sizes[:, None] + sizes[:pivots] - intersection


def _select_separated_pivots(pivot_distances: np.ndarray) -> list[int]:
    """Select pivots more than ``_REACH`` apart. Closer ones would put nearly every document in the boundary window."""
    centers: list[int] = []
    for pivot, distances in enumerate(pivot_distances):
        if (distances[centers] > _REACH).all():
            centers.append(pivot)
    return centers


def _build_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each id to the minimum id in its connected component, excluding self-loops."""
    ids, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(ids))
    while np.diff(roots := parent[endpoints]).any():
        np.minimum.at(parent, roots.max(axis=1), roots.min(axis=1))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return np.column_stack([ids, ids[parent]])[ids != ids[parent]]


def _swap_smaller_side_to_home(cell: pa.Table) -> pa.Table:
    """Make the smaller side ``home`` when the roles are disjoint, since pivots are drawn from the home rows."""
    home = _get_mask(cell, "home")
    guest = _get_mask(cell, "guest")
    return _with_roles(cell, guest, home) if 0 < guest.sum() < home.sum() else cell


def _has_candidate_pairs(cell: pa.Table) -> bool:
    return (
        len(cell) > 1
        and _get_mask(cell, "home").any()
        and _get_mask(cell, "guest").any()
    )


def _with_roles(cell: pa.Table, home: np.ndarray, guest: np.ndarray) -> pa.Table:
    updated = (
        cell.drop_columns(["home", "guest"])
        .append_column("home", [home])
        .append_column("guest", [guest])
    )
    return updated.filter(home | guest)


def _get_mask(cell: pa.Table, name: str) -> np.ndarray:
    return cell[name].to_numpy()
