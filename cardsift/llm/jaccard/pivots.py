"""Voronoi partitioning by Jaccard distance, and an exact in-memory similarity join for one region.

Sets are sorted arrays of shingle hashes. Two sets match if their distance is at most the radius
`1 - percent / 100`. Matching always uses integer arithmetic; distances are only for partitioning.
"""

from collections import Counter
from collections.abc import Sequence

import numpy as np

NUM_PIVOT_CANDIDATES = 16

# Split a region only if that leaves less than this fraction of the pairs to compare.
MAX_SPLIT_COST_RATIO = 0.75

# Cell 0 has a virtual pivot at this distance from every document. It collects the outliers that
# are far from all real pivots, which would otherwise lie on the boundary of every cell.
OUTER_DISTANCE = 0.6

_COLUMN_BATCH_SIZE = 2048
_EPSILON = 1e-9


def compare(
    sets: Sequence[np.ndarray], pivot_indices: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Jaccard distance from every set to each pivot, and a mask of the matches."""
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    intersection = _compute_intersection_sizes(sets, sizes, pivot_indices)
    union = sizes[:, None] + sizes[pivot_indices] - intersection
    return 1 - intersection / union, 100 * intersection >= percent * union


def select_pivots(distances: np.ndarray, percent: int) -> list[int]:
    """Greedily select pivots more than two radii apart, given the candidates' pairwise distances.

    The most central candidate (the medoid) comes first.
    """
    selected: list[int] = []
    for candidate in np.argsort(distances.sum(axis=1), kind="stable"):
        if (distances[candidate, selected] > _window(percent)).all():
            selected.append(candidate)
    return selected


def assign_voronoi_cells(distances: np.ndarray, percent: int) -> np.ndarray:
    """Return a document-by-cell membership mask, given the documents' distances to the pivots.

    Each document is assigned to its nearest pivot. By the triangle inequality, it can only have a
    match in another cell if that cell's pivot is at most two radii further away, in which case it
    is replicated there. Replicating one side of a pair is enough, so replicas only go to cells
    with a lower index.
    """
    distances = np.column_stack([np.full(len(distances), OUTER_DISTANCE), distances])
    nearest_cell = distances.argmin(axis=1)[:, None]
    in_window = distances - distances.min(axis=1, keepdims=True) <= _window(percent)
    return in_window & (np.arange(distances.shape[1]) <= nearest_cell)


def find_region_edges(
    sets: Sequence[np.ndarray], percent: int, every_pair: bool = False
) -> tuple[np.ndarray, Counter[str]]:
    """Return index pairs that span the similarity graph's connected components, and join stats.

    With `every_pair`, return all matching pairs instead. Each set is compared with a few pivots,
    which finds all of the pivots' matches. The remaining sets are partitioned into Voronoi cells by
    those distances, and each cell is joined recursively. Only regions that the pivots cannot split
    fall back to an all-pairs comparison.
    """
    adjacency = np.eye(len(sets), dtype=bool)
    stats = Counter(regions=1, documents=len(sets))
    stack = [(np.arange(len(sets)), 1)] if len(sets) > 1 else []
    while stack:
        region, depth = stack.pop()
        n_pivots = min(NUM_PIVOT_CANDIDATES, len(region) // 2)
        pivots = np.arange(n_pivots) * len(region) // n_pivots
        distances, pivot_matches = compare(
            [sets[index] for index in region], pivots, percent
        )
        adjacency[np.ix_(region, region[pivots])] = pivot_matches
        cells = assign_voronoi_cells(
            distances[:, select_pivots(distances[pivots], percent)], percent
        )
        stats[f"cells at depth {depth}"] += int(cells.any(axis=0).sum())
        cells[pivots] = False
        if (cells.sum(axis=0) ** 2).sum() < MAX_SPLIT_COST_RATIO * len(region) ** 2:
            stack += [(region[cell], depth + 1) for cell in cells.T if cell.sum() > 1]
            stats["window copies"] += int(cells.sum()) - (len(region) - n_pivots)
        else:
            _, matches = compare(
                [sets[index] for index in region], np.arange(len(region)), percent
            )
            adjacency[np.ix_(region, region)] = matches
            stats["documents in undivided crowds"] += len(region)
    adjacency |= adjacency.T
    return (
        np.argwhere(np.triu(adjacency, 1))
        if every_pair
        else _build_star_edges(adjacency)
    ), stats


def _build_star_edges(adjacency: np.ndarray) -> np.ndarray:
    """Return edges that connect each node to the lowest-indexed node of its component."""
    nodes = np.arange(len(adjacency))
    roots = np.arange(len(adjacency))
    unvisited = adjacency.sum(axis=1) > 1
    while unvisited.any():
        component = find_reachable_nodes(adjacency, root := unvisited.argmax())
        roots[component] = root
        unvisited &= ~component
    return np.column_stack([roots, nodes])[roots != nodes]


def find_reachable_nodes(adjacency: np.ndarray, start: int) -> np.ndarray:
    """Return a mask of the nodes reachable from `start`, using breadth-first search."""
    visited = frontier = adjacency[start]
    while frontier.any():
        frontier = adjacency[frontier].any(axis=0) & ~visited
        visited = visited | frontier
    return visited


def _window(percent: int) -> float:
    return 2 * (1 - percent / 100) + _EPSILON


def _compute_intersection_sizes(
    sets: Sequence[np.ndarray], sizes: np.ndarray, pivot_indices: np.ndarray
) -> np.ndarray:
    """Compute set-to-pivot intersection sizes from a 0/1 incidence matrix of shared shingles."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_run_start = np.concatenate([[True], np.diff(shingles[order]) != 0, [True]])
    is_shared = ~(is_run_start[:-1] & is_run_start[1:])
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(is_run_start[:-1][is_shared]) - 1
    n_columns = columns[-1] + 1 if len(columns) else 0

    intersections = np.zeros((len(sets), len(pivot_indices)), np.int64)
    for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, n_columns - start)), np.float32
        )
        incidence[rows[batch], columns[batch] - start] = 1
        intersections += (incidence @ incidence[pivot_indices].T).astype(np.int32)
    intersections[pivot_indices, np.arange(len(pivot_indices))] = sizes[pivot_indices]
    return intersections
