"""Geospatial radius searches.

Coordinates are converted to 3D Cartesian points and bucketed into a grid of cubes, which avoids special cases at the
antimeridian and the poles. Chord distance is monotonic in great-circle distance, so pruning on it is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polyloom.functions.columns import ColumnOrName, as_column, alias_columns
from polyloom.functions.numeric import sum_or_zero
from polyloom.operators.relational import union_tables
from polyloom.plans.skew import join_lookup, repartition_small_scan, tiled_join
from polyloom.plans.workspace import materialize, materialize_with_metrics

EARTH_RADIUS_M = 6_371_000.0

_AXES = ("x", "y", "z")
# Distances are compared at millimetre precision, so pruning needs this margin.
_TOLERANCE_M = 0.002
_SPLIT_PER_AXIS = 4


def is_valid_coordinate(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Check that the latitude is in [-90, 90] and the longitude is in [-180, 180]."""
    return as_column(lat).between(-90, 90) & as_column(lon).between(-180, 180)


def distance_m(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Return the great-circle distance in metres."""
    return _chord_to_arc(
        _chord_distance(_to_cartesian(lat_a, lon_a), _to_cartesian(lat_b, lon_b))
    )


def points_within(centres: DataFrame, points: DataFrame, radius_m: float) -> DataFrame:
    """Return all (`centre_id`, `point_id`) pairs at most `radius_m` apart, with `distance_m`. Inputs are (id, lat, lon).

    Dense areas produce a very large number of pairs, so prefer `count_and_nearest` if the pairs are not needed.
    """
    side = _cube_side(radius_m)
    probes = _prepare_points(centres, "centre").withColumn(
        "cube", F.explode(_neighbour_cubes("centre", side))
    )
    pairs = tiled_join(
        probes,
        _prepare_points(points, "point").withColumn("cube", _cube_key("point", side)),
        "cube",
    )
    distances = pairs.select(
        "centre_id",
        "point_id",
        _chord_to_arc(_chord_distance("centre", "point")).alias("distance_m"),
    )
    return distances.filter(F.col("distance_m") <= radius_m)


def count_and_nearest(
    centres: DataFrame, points: DataFrame, radius_m: float, leaf_points: int = 512
) -> DataFrame:
    """Return `point_count`, `nearest_id` and `nearest_m` for the points within `radius_m` of each centre.

    Inputs are (id, lat, lon). Distance ties, at millimetre precision, are broken by the lowest id.

    A cube entirely inside the radius contributes its count without a scan of its points. Only cubes that cross the
    search boundary or may contain the nearest point are subdivided, until they have at most `leaf_points` distinct
    locations. This avoids joining every point to every centre in dense areas.
    """
    side = _cube_side(radius_m)
    chord_radius = _arc_to_chord(radius_m)
    centres = materialize(_prepare_points(centres, "centre"))
    locations = (
        _prepare_points(points, "point")
        .groupBy("point")
        .agg(F.count("*").alias("weight"), F.min("point_id").alias("id"))
    )
    locations = materialize(locations)
    frontier = centres.withColumns(
        {"parent": F.explode(_neighbour_cubes("centre", side)), "counted": F.lit(False)}
    )
    parent_side = side
    partial_results = [centres.select("centre_id")]
    needs_split = F.col("open") & ~F.col("is_leaf")
    while True:
        bucketed = locations.withColumns(
            {
                "parent": _cube_key("point", parent_side),
                "cube": _cube_key("point", side),
            }
        )
        # Stop subdividing at the tolerance, below which locations cannot be distinguished.
        cubes = _summarise_cubes(
            bucketed, leaf_points if side > _TOLERANCE_M else math.inf
        )
        classified = _classify_cubes(
            join_lookup(repartition_small_scan(frontier), cubes, ["parent"], "inner"),
            chord_radius,
        )
        classified, metrics = materialize_with_metrics(
            classified, deeper=F.count_if(needs_split)
        )
        partial_results.append(
            classified.filter("newly_counted").select(
                "centre_id", F.col("cube_weight").alias("weight")
            )
        )
        partial_results.append(
            _search_leaves(
                classified.filter(F.col("open") & F.col("is_leaf")), bucketed, radius_m
            )
        )
        if not metrics["deeper"]:
            break
        frontier = classified.filter(needs_split).select(
            "centre_id", "centre", F.col("cube").alias("parent"), "counted"
        )
        cubes_to_split = classified.filter(needs_split).select("cube").distinct()
        locations = materialize(
            join_lookup(bucketed, cubes_to_split, ["cube"], "left_semi").select(
                *locations.columns
            )
        )
        parent_side, side = side, side / _SPLIT_PER_AXIS

    nearest = F.min(
        F.when(
            F.col("id").isNotNull(),
            F.struct(F.floor(F.col("metres") * 1000 + 0.5), "id", "metres"),
        )
    )
    return (
        union_tables(partial_results)
        .groupBy(F.col("centre_id").alias("id"))
        .agg(
            sum_or_zero("weight").alias("point_count"),
            nearest["id"].alias("nearest_id"),
            nearest["metres"].alias("nearest_m"),
        )
    )


def _summarise_cubes(locations: DataFrame, leaf_points: float) -> DataFrame:
    """Compute each cube's point count, leaf flag and bounding box (`min` and `max` corners)."""
    return locations.groupBy("parent", "cube").agg(
        F.sum("weight").alias("cube_weight"),
        (F.count("*") <= leaf_points).alias("is_leaf"),
        F.struct(*(F.min(f"point.{axis}").alias(axis) for axis in _AXES)).alias("min"),
        F.struct(*(F.max(f"point.{axis}").alias(axis) for axis in _AXES)).alias("max"),
    )


def _search_leaves(
    leaves: DataFrame, locations: DataFrame, radius_m: float
) -> DataFrame:
    """Return the locations within `radius_m` in the given leaf cubes. `weight` is null if the cube is already counted."""
    pairs = join_lookup(repartition_small_scan(leaves), locations, ["cube"], "inner")
    weight = F.when(~F.col("counted"), F.col("weight"))
    metres = _chord_to_arc(_chord_distance("centre", "point"))
    return pairs.select(
        "centre_id", "id", *alias_columns(weight=weight, metres=metres)
    ).filter(F.col("metres") <= radius_m)


def _classify_cubes(candidates: DataFrame, chord_radius: float) -> DataFrame:
    """Use bounding boxes to flag the cubes to count in full (`newly_counted`) and those to search further (`open`)."""
    offsets = [
        (
            F.col(f"min.{a}") - F.col(f"centre.{a}"),
            F.col(f"centre.{a}") - F.col(f"max.{a}"),
        )
        for a in _AXES
    ]
    bounds = {
        "near": _length(
            F.greatest(below, above, F.lit(0.0)) for below, above in offsets
        ),
        "far": _length(F.least(below, above) for below, above in offsets),
    }
    in_range = candidates.withColumns(bounds).filter(
        F.col("near") <= chord_radius + _TOLERANCE_M
    )
    # Window partitions stay small: per level, a centre only has cubes on its search boundary or around its nearest point.
    may_contain_nearest = (
        F.col("near")
        <= F.min("far").over(Window.partitionBy("centre_id")) + _TOLERANCE_M
    )
    is_counted = F.col("counted") | (F.col("far") < chord_radius - _TOLERANCE_M)
    return in_range.select(
        "centre_id",
        "centre",
        "cube",
        "cube_weight",
        "is_leaf",
        (is_counted & ~F.col("counted")).alias("newly_counted"),
        is_counted.alias("counted"),
        (~is_counted | may_contain_nearest).alias("open"),
    )


def _prepare_points(df: DataFrame, point_col: str) -> DataFrame:
    valid = df.filter(is_valid_coordinate("lat", "lon"))
    return valid.select(
        F.col("id").alias(f"{point_col}_id"),
        _to_cartesian("lat", "lon").alias(point_col),
    )


def _to_cartesian(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    lat, lon = F.radians(lat), F.radians(lon)
    coords = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return F.struct(
        *(
            (coord * EARTH_RADIUS_M).alias(axis)
            for coord, axis in zip(coords, _AXES, strict=True)
        )
    )


def _cube_side(radius_m: float) -> float:
    """Return a side length equal to the search sphere's diameter, so the sphere overlaps at most eight cubes."""
    return 2 * (_arc_to_chord(radius_m) + _TOLERANCE_M)


def _cube_key(point_col: str, side: float) -> Column:
    return F.struct(
        *(F.floor(F.col(point_col)[axis] / side).alias(axis) for axis in _AXES)
    )


def _neighbour_cubes(point_col: str, side: float) -> Column:
    min_index = {axis: F.floor(F.col(point_col)[axis] / side - 0.5) for axis in _AXES}
    corners = product(
        *(
            [min_index[axis].alias(axis), (min_index[axis] + 1).alias(axis)]
            for axis in _AXES
        )
    )
    return F.array(*(F.struct(*corner) for corner in corners))


def _length(components: Iterable[Column]) -> Column:
    return F.sqrt(sum(component * component for component in components))


def _chord_distance(point_a: ColumnOrName, point_b: ColumnOrName) -> Column:
    return _length(
        as_column(point_a)[axis] - as_column(point_b)[axis] for axis in _AXES
    )


def _arc_to_chord(arc_m: float) -> float:
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / (2 * EARTH_RADIUS_M), math.pi / 2))


def _chord_to_arc(chord: Column) -> Column:
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.least(chord / (2 * EARTH_RADIUS_M), F.when(chord.isNotNull(), 1.0)))
    )
