"""Compares municipalities with those around them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlens.functions.expressions import all_present, exact_sum
from wattlens.operators.communes import repaired_code
from wattlens.operators.profiles import MEAN_DECIMALS
from wattlens.schema import PREPARED_COLUMNS
from wattlens.session import materialize

NEIGHBOURS = 5
EARTH_RADIUS_M = 6_371_008.8
# Cubes of this side, in earth radii (about 12 km), are searched first. Where they hold too few places, larger ones follow.
FIRST_SIDE = 1 / 512
GROWTH = 4
_DEGREES = r"([+-]?(?:\d+\.?\d*|\.\d+))"
_PLACE = rf"^\s*{_DEGREES}\s*,\s*{_DEGREES}\s*\z"


def _degrees(group: int, most: int) -> Column:
    value = F.nullif(F.regexp_extract("geo_point", _PLACE, group), F.lit("")).cast("double")
    return F.when(F.abs(value) <= most, value)


def placed_communes(published: DataFrame) -> DataFrame:
    """``commune_code`` (repaired), ``mean_mwh``, ``lat`` and ``lon`` of every municipality with a mean and a place.

    The mean is over complete rows with residential sites, the place that of the latest year with a readable one.
    """
    served = all_present(published, PREPARED_COLUMNS) & (F.col("res_sites") != 0)
    lat, lon = _degrees(1, 90), _degrees(2, 180)
    place = F.when(lat.isNotNull() & lon.isNotNull(), F.struct("year", "geo_point", lat.alias("lat"), lon.alias("lon")))
    communes = published.groupBy(repaired_code().alias("commune_code")).agg(
        exact_sum(F.when(served, F.col("res_avg_mwh")), MEAN_DECIMALS).alias("total"),
        F.count_if(served).alias("n"),
        F.max(place).alias("place"),
    )
    communes = communes.filter("n > 0 AND place IS NOT NULL")
    return communes.select("commune_code", (F.col("total") / F.col("n")).alias("mean_mwh"), "place.lat", "place.lon")


def _cube(side: float) -> list[Column]:
    """The cube of space that a place lies in. Unlike degrees, space has no seams at the poles or the date line."""
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return [F.floor(value / side).alias(name) for name, value in axes.items()]


def _metres(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Great-circle distance, to the micrometre, so that equal distances compare as equal."""
    north, east = (F.sin(F.radians(F.col(a) - F.col(b)) / 2) for a, b in ((lat, other_lat), (lon, other_lon)))
    part = north * north + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * east * east
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(part, F.lit(1.0)))), 6)


def nearest_communes(placed: DataFrame, most: int) -> DataFrame:
    """For every different place (``lat``, ``lon``) the ``most`` nearest municipalities as ``near``, its own among them.

    Each place looks through its cube and those around it. It is done if it finds enough within one side's length, as
    nothing outside the cubes is closer; the others go on with larger cubes.
    """
    # However many municipalities give one place, only the first by code can be among the nearest.
    at_place = F.row_number().over(Window.partitionBy("lat", "lon").orderBy("commune_code"))
    listed = materialize(placed.withColumn("n", at_place).filter(F.col("n") <= most))
    waiting, side, found = listed.filter("n = 1").select("lat", "lon"), FIRST_SIDE, []
    while True:
        around = waiting.select("lat", "lon", *_cube(side))
        for axis in "xyz":
            around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
        place = F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon")
        cubes = listed.select("commune_code", "mean_mwh", *place, *_cube(side))
        pairs = around.join(cubes, ["x", "y", "z"]).withColumn("metres", _metres("lat", "lon", "other_lat", "other_lon"))
        rank = F.row_number().over(Window.partitionBy("lat", "lon").orderBy("metres", "commune_code"))
        closest = pairs.withColumn("rank", rank).filter(F.col("rank") <= most)
        near = F.array_sort(F.collect_list(F.struct("rank", "metres", "commune_code", "mean_mwh"))).alias("near")
        searched = materialize(closest.groupBy("lat", "lon").agg(near))
        if side >= 2:  # the cubes hold the whole globe
            found.append(searched)
            break
        enough = (F.size("near") == most) & (F.element_at("near", -1)["metres"] <= side * EARTH_RADIUS_M)
        found.append(searched.filter(enough))
        waiting, side = searched.filter(~enough).select("lat", "lon"), side * GROWTH
        if waiting.isEmpty():
            break
    return reduce(DataFrame.unionByName, found)


def neighbour_comparison(published: DataFrame) -> DataFrame:
    """Each municipality's mean residential consumption per site beside that of its five nearest neighbours.

    ``neighbours`` are their codes, nearest first, equal distances by code. ``difference_mwh`` is the municipality's mean
    minus theirs, null if there is no other municipality.
    """
    placed = materialize(placed_communes(published))
    compared = placed.join(nearest_communes(placed, NEIGHBOURS + 1), ["lat", "lon"])
    others = F.slice(F.filter("near", lambda x: x["commune_code"] != F.col("commune_code")), 1, NEIGHBOURS)
    total = F.aggregate("others", F.lit(0.0), lambda so_far, x: so_far + x["mean_mwh"])
    compared = compared.withColumn("others", others).withColumn(
        "neighbour_mean_mwh", F.when(F.size("others") > 0, total / F.size("others"))
    )
    return compared.select(
        "commune_code",
        "mean_mwh",
        F.col("others.commune_code").alias("neighbours"),
        "neighbour_mean_mwh",
        (F.col("mean_mwh") - F.col("neighbour_mean_mwh")).alias("difference_mwh"),
    )
