"""Downsample a series for charts using polyline simplification.

The retained points form a shortest path over the line segments that stay within the tolerance (Imai and
Iri, 1988). A segment can be arbitrarily long, so the search runs over a tree of chunks. The bottom-up pass
reduces each section to its *portals* (points from which a segment can leave the section), the segment count
between each pair of portals, and the convex hulls of the other points, which are used to validate segments
that span them. The top-down pass finds each section's path between the portals chosen by the parent level.
A section spanned by a single segment retains no points, and no task processes more than one section.

Each row constrains a segment to pass between its ``floor`` and ``ceiling``. For graph nodes (rows that may
be retained), ``reaches`` and ``costs`` list later portals and the segment count to each. Both are null for
hull-only points.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servocast.operators.chunks import (
    CHUNK,
    CHUNK_ROWS,
    map_chunks,
    overlapping_chunks,
    drop_context_rows,
)
from servocast.storage.scratch import materialize

SECTIONS_PER_LEVEL = 16

_GLANCE = 32
_STARTS_AT_ONCE = 64
_VALUE_LEVELS = 12
_HULL_POINTS = 48
_GEOMETRY_COLUMNS = ("seq", "total", "floor", "ceiling")


def _to_geometry_array(section: pa.Table) -> np.ndarray:
    return np.array([section[name].to_numpy() for name in _GEOMETRY_COLUMNS], float)


def _compute_visibility(
    geometry: np.ndarray, starts: np.ndarray, lookahead: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each start, flag which of the next ``lookahead`` rows are valid segment endpoints.

    Also return each start's aperture: the width of the feasible value range after those rows.
    """
    seq, total, floor, ceiling = geometry
    ends = np.minimum(starts[:, None] + np.arange(1, lookahead + 1), len(seq) - 1)
    start_total = total[starts, None]
    dx = np.maximum(seq[ends] - seq[starts, None], 1)
    with np.errstate(all="ignore"):
        slope = (total[ends] - start_total) / dx
        min_slope = np.maximum.accumulate((floor[ends] - start_total) / dx, axis=1)
        max_slope = np.minimum.accumulate((ceiling[ends] - start_total) / dx, axis=1)
        is_visible = (
            (min_slope <= slope)
            & (slope <= max_slope)
            & (floor[starts, None] <= start_total)
            & (start_total <= ceiling[starts, None])
        )
        return is_visible | (dx == 1), (max_slope[:, -1] - min_slope[:, -1]) * dx[:, -1]


def _lines(geometry: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the adjacency matrix of valid forward segments and each node's aperture at the section's end."""
    num_rows = geometry.shape[1]
    adjacency = np.zeros((len(nodes), 2 * num_rows + _GLANCE), bool)

    def update_adjacency(batch: np.ndarray, lookahead: int) -> np.ndarray:
        (
            adjacency[batch[:, None], nodes[batch, None] + np.arange(1, lookahead + 1)],
            apertures,
        ) = _compute_visibility(geometry, nodes[batch], lookahead)
        return apertures

    apertures = update_adjacency(np.arange(len(nodes)), _GLANCE)
    unobstructed = np.flatnonzero(apertures >= 0)
    for offset in range(0, len(unobstructed), _STARTS_AT_ONCE):
        batch = unobstructed[offset : offset + _STARTS_AT_ONCE]
        apertures[batch] = update_adjacency(batch, num_rows - nodes[batch[0]])
    return adjacency.take(nodes, axis=1), apertures


def _build_visibility_graph(
    section: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nodes' row indices, the edge weight matrix (known segment counts) and the nodes' apertures."""
    geometry = _to_geometry_array(section)
    nodes = np.flatnonzero(section["reaches"].is_valid().to_numpy())
    adjacency, apertures = _lines(geometry, nodes)
    weights = np.full(adjacency.shape, np.inf, np.float32)
    reaches, costs = (
        section[name].combine_chunks().drop_null() for name in ("reaches", "costs")
    )
    targets = np.searchsorted(geometry[0, nodes], reaches.flatten().to_numpy())
    in_section = targets < len(nodes)
    weights[
        reaches.value_parent_indices().to_numpy()[in_section], targets[in_section]
    ] = costs.flatten().to_numpy()[in_section]
    weights[adjacency] = 1
    return nodes, weights, apertures


def _shortest_path_lengths(weights: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """For each target, compute the minimum number of segments needed to reach it from each node."""
    distances = np.full((len(targets), len(weights)), np.inf, np.float32)
    distances[np.arange(len(targets)), targets] = 0
    successor_bounds = len(weights) - np.isfinite(weights)[:, ::-1].argmax(axis=1)
    for node in reversed(range(len(weights) - 1)):
        successors = slice(node + 1, successor_bounds[node])
        distances[:, node] = np.minimum(
            distances[:, node],
            (distances[:, successors] + weights[node, successors]).min(axis=1),
        )
    return distances


def _select_exit_nodes(
    geometry: np.ndarray, nodes: np.ndarray, apertures: np.ndarray
) -> np.ndarray:
    """Select the widest-aperture node per log2 distance bin and per value bin, among those that can exit the section."""
    candidates = np.flatnonzero(apertures >= 0)
    if not len(candidates):
        return candidates
    candidates = candidates[np.argsort(-apertures[candidates], kind="stable")]
    seq, total = geometry[:2, nodes[candidates]]
    value_bins = np.searchsorted(
        np.linspace(total.min(), total.max(), _VALUE_LEVELS), total
    )
    distance_bins = np.frexp(geometry[0, -1] - seq)[1]
    return candidates[
        np.concatenate(
            [
                np.unique(bins, return_index=True)[1]
                for bins in (distance_bins, value_bins)
            ]
        )
    ]


def _upper_hull(seq: np.ndarray, heights: np.ndarray) -> np.ndarray:
    """Return the row indices of the upper convex hull.

    A hull larger than ``_HULL_POINTS`` is subsampled, and the sampled ``heights`` are raised in place
    so that it still bounds every point.
    """
    hull: list[tuple[int, float, float]] = []
    for row, (x, y) in enumerate(zip(seq.tolist(), heights.tolist())):
        while len(hull) > 1:
            (_, x0, y0), (_, x1, y1) = hull[-2:]
            if not (y1 - y0) / (x1 - x0) <= (y - y0) / (x - x0):
                break
            hull.pop()
        hull.append((row, x, y))
    rows = np.array([row for row, _, _ in hull])
    if len(rows) > _HULL_POINTS:
        rows = rows[np.linspace(0, len(rows) - 1, _HULL_POINTS).round().astype(int)]
        heights[rows] += (heights - np.interp(seq, seq[rows], heights[rows])).max()
    return rows


def _reduce_section(section: pa.Table) -> pa.Table:
    """Reduce a section to its portals and convex hull points."""
    geometry, (nodes, weights, apertures) = _to_geometry_array(
        section
    ), _build_visibility_graph(section)
    mirrored = geometry[:, ::-1] * [[-1], [1], [1], [1]]
    mirrored_nodes = len(section) - 1 - nodes[::-1]
    entry_nodes = (
        len(nodes)
        - 1
        - _select_exit_nodes(
            mirrored, mirrored_nodes, _lines(mirrored, mirrored_nodes)[1]
        )
    )
    portals = np.unique(
        [
            0,
            *entry_nodes,
            *_select_exit_nodes(geometry, nodes, apertures),
            len(nodes) - 1,
        ]
    )

    seq = section["seq"].to_numpy()
    floor = geometry[2]
    neg_ceiling = -geometry[3]
    portal_rows = nodes[portals]
    reaches = [None] * len(section)
    costs = [None] * len(section)
    for row, distances in zip(
        portal_rows, _shortest_path_lengths(weights, portals)[:, portals].T
    ):
        reaches[row], costs[row] = (
            seq[portal_rows[portal_rows > row]],
            distances[portal_rows > row],
        )
    hulls = [
        first + _upper_hull(seq[first : last + 1], heights[first : last + 1])
        for first, last in pairwise(portal_rows)
        for heights in (floor, neg_ceiling)
    ]
    for name, values in {
        "floor": floor,
        "ceiling": -neg_ceiling,
        "reaches": reaches,
        "costs": costs,
    }.items():
        section = section.drop_columns(name).append_column(
            name, pa.array(values, section[name].type)
        )
    return drop_context_rows(
        section.take(np.unique(np.concatenate([portal_rows, *hulls])))
    )


def _shortest_path(section: pa.Table) -> pa.Table:
    """Return the rows on a shortest path from the section's first row to its last."""
    nodes, weights, _ = _build_visibility_graph(section)
    (distance_to_end,), path = _shortest_path_lengths(
        weights, np.array([len(nodes) - 1])
    ), [0]
    while path[-1] < len(nodes) - 1:
        path.append((weights[path[-1]] + distance_to_end).argmin())
    return drop_context_rows(section.take(nodes[path]))


def downsample_series(
    series: DataFrame, tolerance: float, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Downsample each series so that its polyline over ``seq`` stays within ``tolerance`` of every input point.

    The result has the fewest points among polylines that cross chunk boundaries only from portal to portal.
    """
    points = series.select("asset_id", "seq", "ts", "total")
    max_seq = points.agg(F.max("seq")).first()[0] or 0
    bounded_points = points.withColumns(
        {
            "floor": F.col("total") - tolerance,
            "ceiling": F.col("total") + tolerance,
            "reaches": F.array().cast("array<long>"),
            "costs": F.array().cast("array<float>"),
        }
    )
    span, lower_levels = chunk_rows, []
    sections = overlapping_chunks(bounded_points, after=1, size=span)
    while span < max_seq:
        lower_levels.append((span, sections))
        span *= SECTIONS_PER_LEVEL
        sections = overlapping_chunks(
            materialize(map_chunks(sections, _reduce_section, bounded_points.schema)),
            after=1,
            size=span,
        )

    path_points = map_chunks(sections, _shortest_path, points.schema)
    for span, sections in reversed(lower_levels):
        path_by_chunk = overlapping_chunks(path_points, after=1, size=span).groupBy(
            "asset_id", CHUNK
        )
        endpoints = materialize(
            path_by_chunk.agg(F.min("seq").alias("entry"), F.max("seq").alias("exit"))
        )
        path_sections = sections.join(
            endpoints.hint("merge"), ["asset_id", CHUNK]
        ).filter("seq BETWEEN entry AND exit")
        path_points = map_chunks(path_sections, _shortest_path, points.schema)
    return path_points
