"""Detect straight road segments in the weighted points around a grid cell.

Points vote for the narrow bands that contain them (a Hough transform). A line is fitted to the
strongest band, its inliers are removed, and voting repeats until too few points remain. Junctions
and parallel streets therefore yield separate lines, where a single fit would match none of them.

A band is accepted as a road if its own inliers support enough stretches (bins along its length),
regardless of the traffic on neighbouring roads. Position noise beside a road is rejected because
its band overlaps that road, so points already assigned to the road outweigh its own inliers.

The computation is vectorised across all cells of an Arrow batch. Positions are complex numbers:
metres east and north of the cell centre. A line is an ``anchor`` point and a unit ``heading``.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialise this module with the task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A road needs points on this many stretches, which filters out the noise around a parked car.
MIN_STRETCHES = 4
STRETCH_METRES = 30
HALF_WIDTH_METRES = 25
# Adjacent cells overlap so that a street on their shared boundary is not missed by both.
_OVERLAP_METRES = 2
# Lines whose headings differ by less than this angle are treated as parallel.
_PARALLEL_MIN_COSINE = np.cos(np.radians(30))

_COORDINATES = ["start_east", "start_north", "end_east", "end_north"]
SEGMENTS_SCHEMA = (
    "array<struct<" + ", ".join(f"{name}: double" for name in _COORDINATES) + ">>"
)

_HEADINGS = np.exp(1j * np.radians(np.arange(0, 180, 7.5)))
# A band spans three lanes (Hough offset bins). Lanes extend past the neighbouring cells' corners.
_LANE_METRES = 10
_NUM_LANES = 44
_FIT_ITERATIONS = 3


def _find_strongest_bands(
    cell, position, weight, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's line with the most weighted votes, to the nearest lane and heading."""
    max_votes = np.zeros(n_cells)
    anchor = np.zeros(n_cells, complex)
    heading = np.ones(n_cells, complex)
    for candidate in _HEADINGS:
        lane = (
            (position * candidate.conjugate()).imag / _LANE_METRES + _NUM_LANES / 2
        ).astype(int)
        votes = np.bincount(
            cell * _NUM_LANES + lane, weight, n_cells * _NUM_LANES
        ).reshape(n_cells, _NUM_LANES)
        band_votes = votes[:, :-2] + votes[:, 1:-1] + votes[:, 2:]
        is_better = band_votes.max(axis=1) > max_votes
        offset = (
            band_votes[is_better].argmax(axis=1) + 1.5 - _NUM_LANES / 2
        ) * _LANE_METRES
        max_votes[is_better] = band_votes[is_better].max(axis=1)
        anchor[is_better], heading[is_better] = offset * 1j * candidate, candidate
    return anchor, heading


def _fit_principal_axes(
    cell, position, weight, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a line to each cell's points by weighted total least squares."""

    def sum_by_cell(values: np.ndarray) -> np.ndarray:
        return np.bincount(cell, values.real, n_cells) + 1j * np.bincount(
            cell, values.imag, n_cells
        )

    anchor = sum_by_cell(weight * position) / np.bincount(cell, weight, n_cells).clip(1)
    return anchor, np.exp(
        0.5j * np.angle(sum_by_cell(weight * (position - anchor[cell]) ** 2))
    )


def _clip_to_cell(anchor, heading, corner) -> tuple[np.ndarray, np.ndarray]:
    """Return the entry and exit distances along each line, valid only if it intersects its cell."""
    t_enter, t_exit = -np.inf, np.inf
    for component in (np.real, np.imag):
        # Treat a line parallel to a boundary as intersecting it very far away.
        step = np.where(component(heading) == 0, 1e-12, component(heading))
        crossings = [
            (side * component(corner) - component(anchor)) / step for side in (-1, 1)
        ]
        t_enter = np.maximum(t_enter, np.minimum(*crossings))
        t_exit = np.minimum(t_exit, np.maximum(*crossings))
    return t_enter, t_exit


def _count_supported_stretches(
    cell, projection, net_weight, n_cells: int
) -> np.ndarray:
    """Count the stretches of each cell's line whose total ``net_weight`` is positive."""
    stretch = (projection // STRETCH_METRES).astype(int) % _NUM_LANES
    totals = np.bincount(cell * _NUM_LANES + stretch, net_weight, n_cells * _NUM_LANES)
    return (totals.reshape(n_cells, _NUM_LANES) > 0).sum(axis=1)


def road_pieces(
    spots: pa.Array, half_width: pa.Array, half_height: pa.Array
) -> pa.Array:
    """Return the road segments inside each cell, as ``SEGMENTS_SCHEMA``.

    ``spots`` holds one list of ``east``, ``north`` and ``weight`` structs per cell.
    """
    row_ids = np.arange(len(spots))
    points = spots.flatten()
    cell = np.repeat(row_ids, spots.value_lengths().to_numpy())
    position = points.field("east").to_numpy() + 1j * points.field("north").to_numpy()
    weight = points.field("weight").to_numpy()
    corner = (
        half_width.to_numpy() + 1j * half_height.to_numpy() + (1 + 1j) * _OVERLAP_METRES
    )
    # Heading of the line each point is assigned to, or zero while it is unassigned.
    assigned = np.zeros(len(position), complex)

    segment_rows, endpoints = [row_ids[:0]], [np.zeros((2, 0), complex)]
    while (
        is_active := np.bincount(cell[assigned == 0], minlength=len(row_ids))
        >= MIN_STRETCHES
    ).any():
        cell, position, weight, assigned = (
            arr[is_active[cell]] for arr in (cell, position, weight, assigned)
        )
        row_ids, cell, unassigned = (
            row_ids[is_active],
            np.cumsum(is_active)[cell] - 1,
            assigned == 0,
        )
        n_cells = len(row_ids)

        anchor, heading = _find_strongest_bands(
            cell[unassigned], position[unassigned], weight[unassigned], n_cells
        )
        # Cross streets bias the fit towards the band centre, so re-centre the band and refit.
        for _ in range(_FIT_ITERATIONS):
            in_band = (
                abs(((position - anchor[cell]) / heading[cell]).imag)
                <= HALF_WIDTH_METRES
            )
            anchor, heading = _fit_principal_axes(
                cell, position, weight * (in_band & unassigned), n_cells
            )
        line_coords = (position - anchor[cell]) / heading[cell]
        in_band = abs(line_coords.imag) <= HALF_WIDTH_METRES
        projection = line_coords.real
        is_inlier = in_band & unassigned
        on_parallel_line = in_band & (
            abs((assigned / heading[cell]).real) > _PARALLEL_MIN_COSINE
        )
        n_stretches = _count_supported_stretches(
            cell, projection, weight * is_inlier - weight * on_parallel_line, n_cells
        )
        min_projection, max_projection = np.zeros((2, n_cells))
        np.minimum.at(min_projection, cell[is_inlier], projection[is_inlier])
        np.maximum.at(max_projection, cell[is_inlier], projection[is_inlier])

        # Extend past the inliers so a side street reaches the road assigned its junction points.
        t_enter, t_exit = _clip_to_cell(anchor, heading, corner[row_ids])
        start = np.maximum(t_enter, min_projection - HALF_WIDTH_METRES)
        end = np.minimum(t_exit, max_projection + HALF_WIDTH_METRES)
        is_road = (n_stretches >= MIN_STRETCHES) & (start < end)
        segment_rows.append(row_ids[is_road])
        endpoints.append((anchor + heading * [start, end])[:, is_road])
        assigned[is_inlier] = heading[cell[is_inlier]]

    segment_rows, endpoints = np.concatenate(segment_rows), np.concatenate(
        endpoints, axis=1
    )
    order = np.argsort(segment_rows, kind="stable")
    coordinates = [
        component(end[order]) for end in endpoints for component in (np.real, np.imag)
    ]
    offsets = np.searchsorted(segment_rows[order], np.arange(len(spots) + 1)).astype(
        "int32"
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(coordinates, _COORDINATES)
    )
