"""Exact sums within a radius, without an all-pairs comparison in dense areas.

Points are converted to 3D Cartesian coordinates, so the poles and antimeridian need no special
handling, and binned into cubic grid cells. A cell fully inside a point's radius contributes its
pre-aggregated total, and a cell fully outside is pruned. Only cells that cross the boundary are
expanded: point by point if sparse, otherwise into eight subcells, as in an octree.

The totals include each point's own value, which must be subtracted. Values are therefore summed
separately by order of magnitude, so that a huge value cannot cause catastrophic cancellation.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    collect_list,
    cos,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    radians,
    sin,
    sort_array,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from millrace.operators.lookup import lookup_join
from millrace.session import materialize

EARTH_RADIUS_KM = 6371.0

_AXES = ("x", "y", "z")

# One micrometre, so a point exactly on the boundary is included despite floating-point error.
_TOLERANCE_KM = 1e-9

# Cells at this depth are smaller than the tolerance, so further subdivision would not help.
_MAX_DEPTH = 40


def _cartesian_position() -> Column:
    latitude = radians("latitude")
    longitude = radians("longitude")
    unit = (
        cos(latitude) * cos(longitude),
        cos(latitude) * sin(longitude),
        sin(latitude),
    )
    return struct(
        *[(EARTH_RADIUS_KM * coord).alias(axis) for coord, axis in zip(unit, _AXES)]
    )


def _grid_cell(cell_size: float, shift: Sequence[float] = (0, 0, 0)) -> Column:
    """Return the grid cell containing ``_spot`` after offsetting it by ``shift``."""
    return struct(
        *[
            floor((col("_spot")[axis] + offset) / cell_size).alias(axis)
            for axis, offset in zip(_AXES, shift)
        ]
    )


def _aggregate_cells(
    positions: DataFrame, keys: Sequence[str], cell_size: float, parent_size: float
) -> DataFrame:
    """Compute each cell's totals and bounding box, with its parent cell in ``_cube``."""

    def corner(agg_func) -> Column:
        return struct(*[agg_func(f"_spot.{axis}").alias(axis) for axis in _AXES])

    cells = (
        _grid_cell(parent_size).alias("_cube"),
        _grid_cell(cell_size).alias("_inner"),
    )
    return positions.groupBy(*keys, "_magnitude", *cells).agg(
        count("*").alias("_spots"),
        F.sum("_count").alias("_count"),
        F.sum("_sum").alias("_sum"),
        corner(F.min).alias("_low"),
        corner(F.max).alias("_high"),
    )


def _euclidean_norm(components: Sequence[Column]) -> Column:
    return sqrt(sum(component * component for component in components))


def _box_distances() -> tuple[Column, Column]:
    """Return the minimum and maximum distances from ``_spot`` to a bounding box."""
    position = col("_spot")
    low = col("_low")
    high = col("_high")
    gaps = [(low[axis] - position[axis], position[axis] - high[axis]) for axis in _AXES]
    min_distance = _euclidean_norm(
        [greatest(below, above, lit(0.0)) for below, above in gaps]
    )
    return min_distance, _euclidean_norm([least(below, above) for below, above in gaps])


def sum_of_neighbors(
    points: DataFrame,
    keys: Sequence[str],
    value: str,
    radius_km: float,
    leaf_size: int = 64,
) -> DataFrame:
    """Add ``neighbors`` and ``neighbor_sum``: the count and total ``value`` of the other points
    with the same ``keys`` within a great-circle distance of ``radius_km``.

    ``points`` must have valid ``latitude`` and ``longitude``, and no null keys or values. Each
    point is compared pairwise with at most ``leaf_size`` distinct positions per cell.
    """
    angle = min(radius_km / EARTH_RADIUS_KM, math.pi)
    chord_km = 2 * EARTH_RADIUS_KM * math.sin(angle / 2) + _TOLERANCE_KM
    magnitude = zeroifnull(floor(log2(F.abs(value)) / 16 + 0.25))
    points = materialize(
        points.withColumns({"_spot": _cartesian_position(), "_magnitude": magnitude})
    )
    position_key = [*keys, "_spot"]
    cell_key = [*keys, "_cube"]
    positions = points.groupBy(*position_key, "_magnitude")
    positions = positions.agg(count("*").alias("_count"), F.sum(value).alias("_sum"))

    # Cells are slightly wider than the search sphere, so it overlaps at most two along each axis.
    cell_size = parent_size = 2.01 * chord_km
    corners = [
        _grid_cell(cell_size, shift)
        for shift in itertools.product((-chord_km, chord_km), repeat=3)
    ]
    frontier = points.select(*position_key).distinct()
    frontier = frontier.withColumn("_cube", explode(array_distinct(array(*corners))))
    min_distance, max_distance = _box_distances()
    distance = _euclidean_norm(
        [col(f"_spot.{axis}") - col(f"_other.{axis}") for axis in _AXES]
    )
    matches = []
    for depth in itertools.count():
        overlapping = materialize(
            lookup_join(
                frontier,
                _aggregate_cells(positions, keys, cell_size, parent_size),
                cell_key,
                "inner",
            )
            .filter(min_distance <= chord_km)
            .select(
                *position_key,
                col("_inner").alias("_cube"),
                "_magnitude",
                "_count",
                "_sum",
                when(max_distance <= chord_km, "whole")
                .when(
                    (col("_spots") <= leaf_size) | lit(depth == _MAX_DEPTH), "by_spot"
                )
                .otherwise("by_cube")
                .alias("_how"),
            )
        )
        contained_cells, leaf_cells, cells_to_split = (
            overlapping.filter(col("_how") == strategy)
            for strategy in ("whole", "by_spot", "by_cube")
        )
        members = positions.withColumn(
            "_cube", _grid_cell(cell_size)
        ).withColumnRenamed("_spot", "_other")
        cell_key = [*keys, "_cube", "_magnitude"]
        pairs = lookup_join(
            leaf_cells.select(*cell_key, "_spot"), members, cell_key, "inner"
        )
        matches += [contained_cells, pairs.filter(distance <= chord_km)]
        frontier = cells_to_split.select(*cell_key, "_spot")
        if frontier.isEmpty():
            break
        cell_size, parent_size = cell_size / 2, cell_size

    partial_totals = [
        df.select(*position_key, "_magnitude", "_count", "_sum") for df in matches
    ]
    sums = sort_array(collect_list(struct("_magnitude", "_sum")))
    totals = (
        reduce(DataFrame.union, partial_totals)
        .groupBy(*position_key, "_magnitude")
        .agg(F.sum("_count").alias("_count"), F.sum("_sum").alias("_sum"))
        .groupBy(*position_key)
        .agg(F.sum("_count").alias("_count"), sums.alias("_sums"))
    )

    def add_excluding_self(acc: Column, bucket: Column) -> Column:
        own_value = when(
            bucket["_magnitude"] == col("_magnitude"), col(value)
        ).otherwise(0)
        return acc + (bucket["_sum"] - own_value)

    neighbor_sum = aggregate("_sums", lit(0.0), add_excluding_self)
    return (
        lookup_join(points, totals, position_key)
        .withColumns({"neighbors": col("_count") - 1, "neighbor_sum": neighbor_sum})
        .drop("_spot", "_magnitude", "_count", "_sums")
    )
