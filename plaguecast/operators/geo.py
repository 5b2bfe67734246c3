"""Distance joins on the globe.

Positions are put in cubes of space around the Earth's centre.  Two positions within a
distance lie in the same or in neighbouring cubes of that side, near the poles and at 180
degrees longitude as anywhere else, so that a distance join is an equality join on cubes.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaguecast.session import write_and_read

EARTH_RADIUS_KM = 6371.0088
_FINEST_KM = 0.01  # side of the smallest cubes in the search for the nearest place
_STEPS = 7  # each joins 8 x 8 x 8 cubes; after the last, the Earth lies in eight cubes
_ROUNDING_KM = 1e-6


def is_position(lon: Column, lat: Column) -> Column:
    """Whether degrees of longitude and latitude name a place; false for null and NaN."""
    return F.coalesce((F.abs(lon) <= F.lit(180.0)) & (F.abs(lat) <= F.lit(90.0)), F.lit(False))


def great_circle_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance between two positions in degrees, exact also for close ones."""
    half_lat, half_lon = F.radians(lat2 - lat1) / F.lit(2), F.radians(lon2 - lon1) / F.lit(2)
    share = F.pow(F.sin(half_lat), F.lit(2)) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(half_lon), F.lit(2))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(share, F.lit(1.0))))


def chord_km(arc_km: float) -> float:
    """Straight length through the Earth between two positions that are ``arc_km`` apart."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def cube(lon: Column, lat: Column, side_km: float) -> Column:
    """The cube of a position, as a structure of three numbers."""
    return F.struct(*(F.floor(axis * F.lit(EARTH_RADIUS_KM / side_km)).alias(name)
                      for name, axis in _direction(lon, lat).items()))


def _direction(lon: Column, lat: Column) -> dict[str, Column]:
    """The three axes of a position on a sphere of radius one."""
    across = F.cos(F.radians(lat))
    return {"x": across * F.cos(F.radians(lon)), "y": across * F.sin(F.radians(lon)), "z": F.sin(F.radians(lat))}


def cubes_around(of: Column, side_km: float, reach: int = 1, later_only: bool = False) -> Column:
    """The cubes at most ``reach`` away along each axis that the Earth's surface can cross.

    With ``later_only`` every two different cubes are neighbours in one direction only.
    """
    steps = [step for step in product(range(-reach, reach + 1), repeat=3) if not later_only or step > (0, 0, 0)]
    offsets = F.array(*(F.struct(*(F.lit(k).cast("long").alias(name) for name, k in zip("xyz", step))) for step in steps))
    moved = F.transform(offsets, lambda step: F.struct(*((of[name] + step[name]).alias(name) for name in "xyz")))
    radius = EARTH_RADIUS_KM / side_km

    def on_surface(each: Column) -> Column:
        centre = F.sqrt(sum((F.pow(each[name] + F.lit(0.5), F.lit(2)) for name in "xyz"), F.lit(0.0)))
        return F.abs(centre - F.lit(radius)) <= F.lit(0.9)  # half a diagonal, and some

    return F.filter(moved, on_surface)


def nearest_places(asking: DataFrame, places: DataFrame, group: str, key: str) -> DataFrame:
    """The nearest of a group's places to each asking position, however far away.

    Both sides have columns ``group``, lon and lat; ``places`` also has ``key``, the smallest of
    which decides between equal distances.  The search descends from the largest cubes to the
    smallest.  At each step a position keeps only the cubes that may hold its nearest place: those
    that begin no farther away than the nearest cube ends.  Returns ``key`` and distance_km for
    each different asking position of a group with places.
    """
    position = [group, "lon", "lat"]
    known = write_and_read(places.groupBy(*position).agg(F.min(key).alias(key)).withColumn(
        "finest", cube(F.col("lon"), F.col("lat"), _FINEST_KM)), "known-places")

    def at(step: int) -> Column:
        return F.struct(*(F.shiftright(F.col("finest")[name], 3 * step).alias(name) for name in "xyz"))

    live = asking.select(*position).distinct().join(known.select(group, at(_STEPS).alias("cube")).distinct(), group)
    for step in reversed(range(_STEPS)):
        inner = known.select(group, at(step + 1).alias("cube"), at(step).alias("inner")).distinct()
        live = live.join(inner, [group, "cube"]).select(*position, F.col("inner").alias("cube"))
        begins, ends = _reach_km(F.col("lon"), F.col("lat"), F.col("cube"), _FINEST_KM * 8 ** step)
        live = live.withColumn("nearest_end", F.min(ends).over(Window.partitionBy(*position))).where(
            begins <= F.col("nearest_end") + F.lit(_ROUNDING_KM)).drop("nearest_end")
    found = known.select(group, F.col("finest").alias("cube"), F.col("lon").alias("their_lon"),
                         F.col("lat").alias("their_lat"), key)
    away = great_circle_km(F.col("lon"), F.col("lat"), F.col("their_lon"), F.col("their_lat"))
    return live.join(found, [group, "cube"]).groupBy(*position).agg(
        F.min(F.struct(away.alias("distance_km"), F.col(key))).alias("nearest")).select(*position, "nearest.*")


def _reach_km(lon: Column, lat: Column, of: Column, side_km: float) -> tuple[Column, Column]:
    """Straight distances from a position to the nearest and to the farthest point of a cube."""
    near, far = F.lit(0.0), F.lit(0.0)
    for name, axis in _direction(lon, lat).items():
        below = axis * F.lit(EARTH_RADIUS_KM) - of[name] * F.lit(side_km)
        above = F.lit(side_km) - below
        near += F.pow(F.greatest(-below, -above, F.lit(0.0)), F.lit(2))
        far += F.pow(F.greatest(below, above), F.lit(2))
    return F.sqrt(near), F.sqrt(far)
