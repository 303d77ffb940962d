"""Proximity search and clustering by great-circle distance, across cell boundaries, the equator and the date line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    isnull,
    least,
    when,
)

from haunts.functions import geo
from haunts.plans.components import connected_components
from haunts.plans.joins import lookup_join
from haunts.plans.ordering import top_k
from haunts.plans.scratch import materialize
from haunts.plans.spatial import CubeIndex, proximity_key, with_knn_radius

POINT_COLUMNS = ["latitude", "longitude"]


def find_nearest_venues(
    users: DataFrame, venues: DataFrame, k: int = 10, radius_km: float = 20.0
) -> DataFrame:
    """Return the ``k`` venues nearest each user's home within ``radius_km``. Ties go to the smaller venue id.

    Each distinct home location is queried once, with a search radius guaranteed to contain ``k`` venues. The
    radius shrinks as soon as closer cubes contain that many.
    """
    sites = top_k(_filter_valid_points(venues), POINT_COLUMNS, ["id"], k).groupBy(
        *POINT_COLUMNS
    )
    sites = sites.agg(
        count("*").alias("weight"),
        F.min("id").alias("label"),
        collect_list("id").alias("ids"),
    )
    sites = materialize(sites)
    probe_window = Window.partitionBy("probe")

    def prune_distant_cubes(pairs: DataFrame) -> DataFrame:
        cumulative_window = probe_window.orderBy("far_km").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        knn_radius_km = F.min(when(col("held") >= k, col("far_km"))).over(probe_window)
        with_counts = pairs.withColumn(
            "held", F.sum("node.weight").over(cumulative_window)
        )
        bounded = with_counts.withColumn("reach_km", least("reach_km", knn_radius_km))
        return bounded.filter(isnull("reach_km") | (col("near_km") <= col("reach_km")))

    homes = (
        _filter_valid_points(users)
        .groupBy(*POINT_COLUMNS)
        .agg(F.min("id").alias("probe"))
    )
    candidates = CubeIndex.build(sites, radius_km).search(
        materialize(with_knn_radius(homes, sites, k)), prune_distant_cubes
    )
    candidates = candidates.withColumn("distance_km", _site_distance_km()).withColumn(
        "venue_id", explode("node.site.ids")
    )
    in_range = candidates.filter(col("distance_km") <= radius_km)
    nearest = top_k(in_range, ["probe"], [F.round("distance_km", 6), "venue_id"], k)
    user_venues = lookup_join(_filter_valid_points(users), nearest, POINT_COLUMNS)
    return user_venues.select(
        col("id").alias("user_id"), "venue_id", "distance_km", "rank"
    )


def cluster_venues(
    venues: DataFrame, radius_km: float = 0.2, min_venues: int = 5
) -> DataFrame:
    """Cluster venues with DBSCAN and return each venue's ``neighbours``, ``role`` and ``district_id``.

    A core venue has at least ``min_venues`` within the radius, itself included. Neighbouring core venues form a
    district, identified by its smallest core id. Other venues take the smallest district id in range, or are noise.

    Venues in a dense proximity group are all core and all connected. They share one label and are counted and
    linked per cube, which avoids pairwise comparisons in dense districts.
    """
    sites = materialize(_label_sites(venues, radius_km, min_venues))
    neighbours_by_label = materialize(_count_neighbours_by_label(sites, radius_km))
    neighbour_counts = neighbours_by_label.groupBy(*POINT_COLUMNS, "label").agg(
        F.sum("venues").alias("neighbours")
    )
    neighbour_counts = materialize(
        neighbour_counts.withColumn("is_core", col("neighbours") >= min_venues)
    )

    core_labels = neighbour_counts.filter("is_core").select("label").distinct()
    near_core = lookup_join(
        neighbours_by_label, core_labels.toDF("other_label"), "other_label", "semi"
    )
    core_edges = lookup_join(near_core, core_labels, "label", "semi").select(
        "label", "other_label"
    )
    districts = connected_components(core_labels, core_edges).select(
        col("node").alias("other_label"), "component"
    )
    site_districts = (
        lookup_join(neighbours_by_label, districts, "other_label")
        .groupBy(*POINT_COLUMNS)
        .agg(F.min("component").alias("district_id"))
    )

    role = (
        when(col("is_core"), "core")
        .when(isnotnull("district_id"), "border")
        .otherwise("noise")
    )
    return lookup_join(
        _filter_valid_points(venues),
        neighbour_counts.join(site_districts, POINT_COLUMNS, "left"),
        POINT_COLUMNS,
    ).select(
        col("id").alias("venue_id"), "neighbours", role.alias("role"), "district_id"
    )


def _filter_valid_points(points: DataFrame) -> DataFrame:
    return points.filter(geo.is_valid_point(geo.point_from_columns())).select(
        "id", *POINT_COLUMNS
    )


def _site_distance_km() -> Column:
    return geo.great_circle_km(
        geo.point_from_columns(), geo.point_from_columns("node.site.")
    )


def _label_sites(venues: DataFrame, radius_km: float, min_venues: int) -> DataFrame:
    """Label each distinct location with its smallest venue id, or that of its proximity group if the group is dense."""
    sites = (
        _filter_valid_points(venues)
        .groupBy(*POINT_COLUMNS)
        .agg(count("*").alias("weight"), F.min("id").alias("id"))
    )
    sites = sites.withColumn("huddle", proximity_key(radius_km))
    group_labels = sites.groupBy("huddle").agg(
        when(F.sum("weight") >= min_venues, F.min("id")).alias("huddle_id")
    )
    label = coalesce("huddle_id", "id").alias("label")
    return lookup_join(sites, group_labels, "huddle").select(
        col("id").alias("probe"), *POINT_COLUMNS, "weight", label
    )


def _count_neighbours_by_label(sites: DataFrame, radius_km: float) -> DataFrame:
    """Count the ``venues`` within range of each site, grouped by ``other_label``."""

    def accept_whole_cubes(pairs: DataFrame) -> DataFrame:
        is_resolved = col("all_in_range") & isnotnull("node.label")
        return pairs.withColumn("cube", when(~is_resolved, col("cube")))

    candidates = CubeIndex.build(sites.drop("probe"), radius_km).search(
        sites.drop("weight"), accept_whole_cubes
    )
    in_range = isnull("node.site") | (_site_distance_km() <= radius_km)
    by_label = candidates.filter(in_range).groupBy(
        *POINT_COLUMNS, "label", col("node.label").alias("other_label")
    )
    return by_label.agg(F.sum("node.weight").alias("venues"))
