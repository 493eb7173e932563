"""Spatial distance joins that use a grid index to avoid a cross join."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.functions.geo import earth_radius, haversine, is_valid_coordinate

# Cartesian coordinates on the unit sphere avoid special cases at the antimeridian and the poles.
_AXES = {
    "_x": "cos(radians(latitude)) * cos(radians(longitude))",
    "_y": "cos(radians(latitude)) * sin(radians(longitude))",
    "_z": "sin(radians(latitude))",
}
_FLOATING_POINT_MARGIN = 1e-9


def distance_join(
    points: DataFrame, sites: DataFrame, max_distance: float, unit: str = "mi"
) -> DataFrame:
    """Return point-site pairs at most ``max_distance`` apart, with their ``distance`` in ``unit``.

    Both inputs need ``latitude`` and ``longitude``; their other columns are returned and must have
    distinct names. Rows with null or invalid coordinates are dropped.

    Coordinates are bucketed into a 3D grid with cells as wide as ``max_distance``. Each point falls
    in one cell and each site is replicated to its 27-cell neighbourhood, so an equi-join finds each
    nearby pair exactly once. Pass the smaller table as ``sites``.
    """
    angle = min(max(max_distance, 0) / earth_radius(unit), math.pi)
    cell_size = 2 * math.sin(angle / 2) + _FLOATING_POINT_MARGIN
    cell_indices = {
        axis: expr(f"floor({axis_expr} / {cell_size!r}D)")
        for axis, axis_expr in _AXES.items()
    }

    point_cells = points.where(is_valid_coordinate()).withColumns(cell_indices)
    site_cells = sites.where(is_valid_coordinate()).withColumns(cell_indices)
    for axis in _AXES:
        site_cells = site_cells.withColumn(
            axis, expr(f"explode(sequence({axis} - 1, {axis} + 1))")
        )
    site_cells = site_cells.withColumnsRenamed(
        {"latitude": "_latitude", "longitude": "_longitude"}
    )

    coordinates = ("latitude", "longitude", "_latitude", "_longitude")
    return (
        point_cells.join(site_cells, list(_AXES))
        .withColumn("distance", haversine(*coordinates, unit))
        .where(col("distance") <= max_distance)
        .drop(*_AXES, *coordinates)
    )
