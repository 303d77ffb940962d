"""Spatial proximity search for many points, avoiding all-pairs comparisons in dense areas.

Points are converted to 3D Cartesian coordinates, so the poles and the date line need no special handling, and are
aggregated into a hierarchy of cubes. A search is a chain of joins from coarse cubes to fine ones and finally to
individual sites. Between joins, whole cubes are pruned or accepted based on their distance bounds alone.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    cos,
    count,
    explode,
    floor,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    radians,
    sequence,
    sin,
    sort_array,
    sqrt,
    struct,
    substring,
    transform,
    when,
)

from haunts.functions.geo import EARTH_RADIUS_KM, geohash, point_from_columns
from haunts.plans.joins import lookup_join, repartition_for_fan_out, union_by_name
from haunts.plans.ordering import ordered_groups
from haunts.plans.scratch import materialize

# A cube with more sites than this is subdivided.
SITES_PER_LEAF = 24

# Distance bounds are widened by this much so that rounding errors never exclude a candidate.
TOLERANCE_KM = 1e-5

# A root cube is wider than a search sphere, and any two points in one of its child cubes are within the radius.
_ROOT_SIDE_IN_RADII = 2.3
_SPLITS_PER_AXIS = 4
_MIN_SIDE_KM = 0.001
_AXES = ("x", "y", "z")

# Geohash lengths for ordering points along the Z-order curve and for splitting the curve into regions.
_CURVE_LENGTH, _REGION_LENGTH = 10, 3


def proximity_key(radius_km: float) -> Column:
    """Return a grid key for ``latitude`` and ``longitude``. Points sharing a key are within the radius of each other."""
    return _cube_key(lit(1), _cartesian_coordinates(), radius_km)


def with_knn_radius(probes: DataFrame, sites: DataFrame, k: int) -> DataFrame:
    """Add ``reach_km`` to ``probe, latitude, longitude``: a Euclidean radius guaranteed to contain ``k`` sites.

    It is computed from the few sites next to the probe on the geohash curve, and is null if there are fewer than ``k``.
    """
    points = union_by_name(
        probes, sites.select("latitude", "longitude", lit(True).alias("site"))
    )
    points = materialize(
        points.withColumn("code", geohash(point_from_columns(), _CURVE_LENGTH))
    )
    points = points.withColumn("region", substring("code", 1, _REGION_LENGTH))
    is_site = isnotnull("site")
    ordered_points = ordered_groups(
        points, ["region"], ["code", "probe", "latitude", "longitude"]
    )
    ordered_points = ordered_points.running_sum("passed", is_site.cast("int")).rows()
    bucket_position = col("passed") / (2 * max(k, 1))
    overlapping_buckets = explode(
        array(floor(bucket_position), floor(bucket_position) + 1)
    ).alias("run")
    buckets = ordered_points.filter(is_site).select(
        "region", overlapping_buckets, array(*_cartesian_coordinates()).alias("at")
    )
    buckets = buckets.groupBy("region", "run").agg(collect_list("at").alias("beside"))
    probes_with_sites = lookup_join(
        ordered_points.filter(~is_site).withColumn("run", floor(bucket_position + 0.5)),
        buckets,
        ["region", "run"],
        "left",
    )
    distances = transform(
        "beside",
        lambda site: _vector_norm(
            [site[i] - col(axis) for i, axis in enumerate(_AXES)]
        ),
    )
    knn_radius = get(sort_array(distances), k - 1).alias("reach_km")
    return probes_with_sites.withColumns(
        dict(zip(_AXES, _cartesian_coordinates()))
    ).select(*probes.columns, knn_radius)


@dataclass(frozen=True)
class CubeIndex:
    """Hierarchical spatial index with one row per site or cube, each referencing its ``parent`` cube."""

    nodes: DataFrame
    levels: int
    radius_km: float

    @classmethod
    def build(
        cls, sites: DataFrame, radius_km: float, sites_per_leaf: int = SITES_PER_LEAF
    ) -> CubeIndex:
        """Build an index of distinct, valid points for fixed-radius searches.

        ``sites`` is read more than once and must include the columns ``latitude, longitude, weight, label``.
        A cube's weight is the sum of its sites' weights, and its label is their common label if they all agree.
        """
        max_level = max(
            math.ceil(
                math.log(
                    _ROOT_SIDE_IN_RADII * radius_km / _MIN_SIDE_KM, _SPLITS_PER_AXIS
                )
            ),
            0,
        )
        position = [col(axis) for axis in _AXES]
        site_cubes = (
            sites.withColumns(
                {
                    "site": struct(*sites.columns),
                    **dict(zip(_AXES, _cartesian_coordinates())),
                }
            )
            .withColumn("level", explode(sequence(lit(0), lit(max_level))))
            .withColumn("cube", _cube_key(col("level"), position, radius_km))
        )
        cubes = materialize(_summarize_cubes(site_cubes))
        is_internal = (col("sites") > sites_per_leaf) & (col("cube.level") < max_level)
        internal_cubes = cubes.filter(is_internal).select(col("cube").alias("parent"))
        cubes = lookup_join(cubes, internal_cubes, "parent", "semi").unionByName(
            cubes.filter(col("cube.level") == 0)
        )
        site_nodes = lookup_join(
            site_cubes, cubes.filter(~is_internal).select("cube"), "cube", "semi"
        ).select(
            col("cube").alias("parent"),
            "weight",
            "label",
            *_AXES,
            lit(0.0).alias("radius"),
            "site",
        )
        nodes = materialize(
            cubes.drop("sites").unionByName(site_nodes, allowMissingColumns=True)
        )
        deepest_level = nodes.agg(F.max("parent.level")).first()[0]
        return cls(nodes, (deepest_level or 0) + 1, radius_km)

    def search(
        self, probes: DataFrame, prune_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Pair each query point (``probe, latitude, longitude``) with every ``node`` that may be in range.

        ``prune_fn`` receives each level's pairs, with Euclidean distance bounds ``near_km`` and ``far_km`` and the
        ``all_in_range`` flag. It may drop pairs, or set ``cube`` to null to accept a cube without expanding it.
        ``node.site`` is null for such a cube. Callers must still check the exact distance to each site.

        If the probes have a ``reach_km``, which ``prune_fn`` may lower, nodes beyond it are dropped before any shuffle.
        Sites and accepted cubes go directly to the result and are not passed to ``prune_fn`` again.
        """
        nodes = self.nodes.select(
            "parent", struct(*self.nodes.drop("parent").columns).alias("node")
        )
        distance = _vector_norm([col(axis) - col(f"node.{axis}") for axis in _AXES])
        chord_km = (
            2
            * EARTH_RADIUS_KM
            * math.sin(min(self.radius_km / EARTH_RADIUS_KM, math.pi) / 2)
        )
        bounds = {
            "cube": col("node.cube"),
            "near_km": distance - col("node.radius") - TOLERANCE_KM,
            "far_km": distance + col("node.radius"),
            "all_in_range": distance + col("node.radius") + TOLERANCE_KM <= chord_km,
        }
        roots = nodes.filter(col("node.cube.level") == 0).select("node.cube", "node")
        search_radius_km = (
            least("reach_km", lit(chord_km))
            if "reach_km" in probes.columns
            else lit(chord_km)
        )
        frontier = repartition_for_fan_out(
            lookup_join(self._with_roots(probes, search_radius_km), roots, "cube"),
            "probe",
        )
        results = []
        for levels_left in reversed(range(self.levels)):
            children = lookup_join(
                frontier.select(*probes.columns, "cube"),
                nodes.toDF("cube", "node"),
                "cube",
            )
            children = children.withColumns(
                dict(zip(_AXES, _cartesian_coordinates()))
            ).withColumns(bounds)
            pairs = prune_fn(
                children.filter(col("near_km") <= search_radius_km)
            ).select(*probes.columns, "cube", "node")
            pairs = materialize(pairs) if levels_left else pairs
            results.append(pairs.filter(isnull("cube")).drop("cube"))
            frontier = pairs.filter(isnotnull("cube"))
        return union_by_name(*results)

    def _with_roots(self, probes: DataFrame, search_radius_km: Column) -> DataFrame:
        """Return one row for each probe and each root cube (up to eight) that its search sphere overlaps."""
        df = probes.withColumns(dict(zip(_AXES, _cartesian_coordinates())))
        side_km = _ROOT_SIDE_IN_RADII * self.radius_km
        padded_radius = search_radius_km + TOLERANCE_KM
        for axis in _AXES:
            cube_indices = sequence(
                floor((col(axis) - padded_radius) / side_km),
                floor((col(axis) + padded_radius) / side_km),
            )
            df = df.withColumn(f"root_{axis}", explode(cube_indices))
        root = struct(
            lit(0).alias("level"), *(col(f"root_{axis}").alias(axis) for axis in _AXES)
        )
        return df.select(*probes.columns, root.alias("cube"))


def _summarize_cubes(site_cubes: DataFrame) -> DataFrame:
    """Return each cube with its parent, site count, weight, label and the bounding sphere of its sites."""
    parent = struct(
        (col("cube.level") - 1).alias("level"),
        *(floor(col(f"cube.{axis}") / _SPLITS_PER_AXIS).alias(axis) for axis in _AXES),
    )
    cubes = site_cubes.groupBy("cube").agg(
        count("*").alias("sites"),
        F.sum("weight").alias("weight"),
        when(F.min("label") == F.max("label"), F.min("label")).alias("label"),
        *(((F.min(axis) + F.max(axis)) / 2).alias(axis) for axis in _AXES),
        (_vector_norm([F.max(axis) - F.min(axis) for axis in _AXES]) / 2).alias(
            "radius"
        ),
    )
    return cubes.withColumn("parent", parent)


def _cartesian_coordinates() -> list[Column]:
    """Convert ``latitude`` and ``longitude`` to Earth-centred Cartesian coordinates in kilometres."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    unit_vector = [
        cos(latitude) * cos(longitude),
        cos(latitude) * sin(longitude),
        sin(latitude),
    ]
    return [EARTH_RADIUS_KM * component for component in unit_vector]


def _cube_key(level: Column, position: list[Column], radius_km: float) -> Column:
    side_km = _ROOT_SIDE_IN_RADII * radius_km / F.pow(float(_SPLITS_PER_AXIS), level)
    return struct(
        level.alias("level"),
        *(floor(coord / side_km).alias(axis) for axis, coord in zip(_AXES, position)),
    )


def _vector_norm(vector: list[Column]) -> Column:
    return sqrt(sum(component * component for component in vector))
