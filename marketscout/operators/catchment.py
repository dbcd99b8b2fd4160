"""Supply and population around each place, whatever postal-code borders lie between.

Places are points in space on a sphere, in cubes as wide as the reach, so what
is near lies in a place's own cube or one of the 26 around it.  That makes the
search an equi-join, also across the poles and the date line.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import sin

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscout.functions.numeric import supply_density
from marketscout.functions.text import split_categories
from marketscout.operators.listings import kept_records
from marketscout.operators.scoring import CategoryGroup, matched_categories

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def with_position(df: DataFrame) -> DataFrame:
    """Adds ``x``, ``y`` and ``z`` in kilometres from the centre of the sphere; drops the coordinates."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    return df.withColumns({
        "x": F.cos(latitude) * F.cos(longitude) * EARTH_RADIUS_KM,
        "y": F.cos(latitude) * F.sin(longitude) * EARTH_RADIUS_KM,
        "z": F.sin(latitude) * EARTH_RADIUS_KM,
    }).drop("latitude", "longitude")


def near(centres: DataFrame, points: DataFrame, kilometres: float) -> DataFrame:
    """Each centre's ``postal_code`` with the other columns of every point at most ``kilometres`` away."""
    reach = 2 * EARTH_RADIUS_KM * sin(kilometres / (2 * EARTH_RADIUS_KM))  # in a straight line
    cube = [F.floor(F.col(a) / reach) for a in AXES]
    around = centres.select("postal_code", *(F.col(a).alias(f"centre_{a}") for a in AXES), *(
        c.alias(f"cube_{a}") for a, c in zip(AXES, cube, strict=True)
    ))
    for a in AXES:
        steps = F.explode(F.array(*(F.col(f"cube_{a}") + step for step in (-1, 0, 1))))
        around = around.withColumn(f"cube_{a}", steps)
    placed = points.withColumns({f"cube_{a}": c for a, c in zip(AXES, cube, strict=True)})
    apart = sum((F.col(a) - F.col(f"centre_{a}")) ** 2 for a in AXES)
    found = placed.join(around, [f"cube_{a}" for a in AXES]).where(apart <= reach**2)
    return found.select("postal_code", *(c for c in points.columns if c not in AXES))


def catchment_supply(
    businesses: DataFrame, profiles: DataFrame, groups: Sequence[CategoryGroup], kilometres: float = 50.0
) -> DataFrame:
    """Businesses of each category and inhabitants within ``kilometres`` of each profile's centre.

    ``businesses`` has one raw record for each business.  The centre of a
    postal code is the mean position of its businesses; a code without one
    gives no row.  Businesses at one spot are counted before the search, so a
    crowded address costs one row.
    """
    located = kept_records(businesses).where("latitude is not null and longitude is not null")
    centres = located.groupBy("postal_code").agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))
    people = profiles.groupBy("postal_code").agg(F.sum("total_individuals").alias("people"))
    places = with_position(centres.join(people, "postal_code")).persist()

    matched = matched_categories(split_categories("categories"), groups).alias("found")
    spots = located.select("latitude", "longitude", matched).where(F.size("found") > 0)
    spots = with_position(spots.groupBy("latitude", "longitude", "found").agg(F.count(F.lit(1)).alias("n")))
    supply = (
        near(places, spots, kilometres)
        .select("postal_code", F.explode("found").alias("category"), "n")
        .groupBy("postal_code", "category")
        .agg(F.sum("n").alias("n"))
    )
    population = (
        near(places, places.drop("postal_code"), kilometres)
        .groupBy("postal_code")
        .agg(F.sum("people").alias("catchment_population"))
    )
    categories = F.explode(F.array(*(F.lit(g.category) for g in groups)))
    rows = profiles.select("postal_code", "state", categories.alias("category")).join(population, "postal_code")
    count = F.coalesce("n", F.lit(0)).cast("bigint")
    return rows.join(supply, ["postal_code", "category"], "left").select(
        "category", "postal_code", "state", count.alias("catchment_supply"), "catchment_population",
        supply_density(count, "catchment_population").alias("catchment_density"),
    )
