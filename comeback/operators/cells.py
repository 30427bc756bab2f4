"""NumPy routines for the nearest-neighbour join: assigning points to k-d tree cells and searching within a cell."""

import heapq
import itertools
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of pairwise distances per block, sized to fit in the CPU cache.
BLOCK_SIZE = 200_000

# For coordinates below this magnitude, squared distances computed by matrix multiplication are exact in float64.
EXACT_PRODUCT_LIMIT = 2**20

# For squared norms below this limit, the distances are also exact in float32.
FLOAT32_EXACT_LIMIT = 2**22


@dataclass
class Region:
    """A k-d tree node over integer points: a leaf cell, or a split on ``axis`` into ``<= limit`` and ``> limit``."""

    cell: int = 0
    axis: int = 0
    limit: float = 0.0
    halves: tuple["Region", "Region"] | None = None


def as_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(points), dtype=float).reshape(len(points), -1)


def partition_space(sample: np.ndarray, n_cells: int) -> Region:
    """Build a k-d tree of up to ``n_cells`` cells by repeatedly splitting the cell with the most sample points."""
    root, cell_ids = Region(), itertools.count(1)
    heap = [(-len(sample), 0, root, sample)]
    while heap and n_cells > 1:
        _, _, region, points = heapq.heappop(heap)
        axis = int(points.var(axis=0).argmax())
        values = points[:, axis]
        if values.min() == values.max():
            continue
        split_value = min(
            np.floor(np.median(values)), values[values < values.max()].max()
        )
        region.axis, region.limit = axis, float(split_value)
        region.halves = (Region(region.cell), Region(next(cell_ids)))
        for child, mask in zip(
            region.halves, (values <= split_value, values > split_value), strict=True
        ):
            heapq.heappush(heap, (-int(mask.sum()), child.cell, child, points[mask]))
        n_cells -= 1
    return root


def find_cells_in_range(
    root: Region, points: np.ndarray, sq_radii: np.ndarray
) -> pa.Array:
    """Return the cells within each point's squared search radius. A radius of 0 gives only the point's own cell."""
    rows, cells = [], []
    # ``axis_distances`` holds the per-axis squared distance from each point to the region's bounding box.
    stack = [(root, np.arange(len(points)), np.zeros_like(points))]
    while stack:
        region, indices, axis_distances = stack.pop()
        if region.halves is None:
            rows.append(indices)
            cells.append(np.full(len(indices), region.cell, np.int32))
            continue
        split_delta = points[indices, region.axis] - region.limit
        for child, delta in zip(
            region.halves, (split_delta, 1 - split_delta), strict=True
        ):
            child_distances = axis_distances.copy()
            child_distances[:, region.axis] = np.maximum(
                axis_distances[:, region.axis], np.maximum(delta, 0) ** 2
            )
            in_range = child_distances.sum(axis=1) <= sq_radii[indices]
            if in_range.any():
                stack.append((child, indices[in_range], child_distances[in_range]))
    rows = np.concatenate(rows)
    cells = np.concatenate(cells)
    offsets = np.concatenate([[0], np.bincount(rows, minlength=len(points)).cumsum()])
    return pa.ListArray.from_arrays(offsets, cells[rows.argsort(kind="stable")])


def _squared_distances(
    points: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each block of ``points``, yield the row indices and their squared distances to all ``candidates``."""
    rows_per_block = max(1, BLOCK_SIZE // len(candidates))
    blocks = np.split(
        np.arange(len(points)), range(rows_per_block, len(points), rows_per_block)
    )
    if max(np.abs(points).max(), np.abs(candidates).max()) >= EXACT_PRODUCT_LIMIT:
        axes = range(points.shape[1])
        return (
            (
                rows,
                sum(
                    (points[rows, axis, None] - candidates[:, axis]) ** 2
                    for axis in axes
                ),
            )
            for rows in blocks
        )
    point_sq_norms = (points**2).sum(axis=1)
    candidate_sq_norms = (candidates**2).sum(axis=1)
    dtype = (
        np.float32
        if max(point_sq_norms.max(), candidate_sq_norms.max()) < FLOAT32_EXACT_LIMIT
        else np.float64
    )
    # Append the squared norms as two extra dimensions so that one matrix product gives the full squared distance.
    left = np.column_stack([-2 * points, point_sq_norms, np.ones(len(points))]).astype(
        dtype
    )
    right = np.vstack(
        [candidates.T, np.ones(len(candidates)), candidate_sq_norms]
    ).astype(dtype)
    return ((rows, left[rows] @ right) for rows in blocks)


def _find_nearest_in_range(
    points: np.ndarray, sq_radii: np.ndarray, candidates: np.ndarray, k: int
) -> Iterator[tuple]:
    """Yield point indices, candidate indices and squared distances for up to ``k`` nearest neighbours per point.

    A point is pruned as soon as no candidate remains within its search radius.
    """
    bbox_deltas = points - points.clip(candidates.min(axis=0), candidates.max(axis=0))
    # Sum axis by axis, as for large distances, so rounding never puts the bounding box farther than a candidate in it.
    active_rows = np.flatnonzero(sum(bbox_deltas.T**2) <= sq_radii)
    for block, distances in (
        _squared_distances(points[active_rows], candidates) if len(active_rows) else ()
    ):
        rows = active_rows[block]
        for _ in range(min(k, len(candidates))):
            nearest = distances.argmin(axis=1)
            min_distances = distances[np.arange(len(rows)), nearest]
            in_range = min_distances <= sq_radii[rows]
            if not in_range.any():
                break
            if not in_range.all():
                rows, nearest, min_distances, distances = (
                    arr[in_range] for arr in (rows, nearest, min_distances, distances)
                )
            distances[np.arange(len(rows)), nearest] = np.inf
            yield rows, nearest, min_distances


def find_nearest_in_cell(queries: pa.Table, donors: pa.Table, k: int) -> pa.Table:
    """Match each query ``point`` to its ``k`` nearest donors within the squared search radius ``reach``.

    Ties are broken by ascending ``donor_id``.
    """
    donors = donors.sort_by("donor_id")
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    if queries.num_rows and donors.num_rows:
        query_points = as_matrix(queries["point"])
        donor_points = as_matrix(donors["point"])
        matches += _find_nearest_in_range(
            query_points, queries["reach"].to_numpy(), donor_points, k
        )
    query_indices, donor_indices, distances = map(
        np.concatenate, zip(*matches, strict=True)
    )
    matched_points = queries["point"].take(query_indices).cast(donors["point"].type)
    matched_donors = donors.drop_columns("point").take(donor_indices)
    return matched_donors.append_column("point", matched_points).append_column(
        "gap", pa.array(distances)
    )
