"""The nearest site to each point on the globe, exactly and without comparing all pairs.

Places are points on the unit sphere, where a nearer point on the ground is also nearer
in a straight line. Space is cut into cubes, each cube into smaller ones, and every
occupied cube is described by the box around its sites. A point descends from large
cubes to small ones: some site lies within the far side of the best box, so cubes that
begin beyond it are dropped. What is left at each step is a short list, however many
sites a region holds.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldrank.functions import geo

#: Halvings of space at each step of the descent; the last cubes are 390 m wide.
HALVINGS = (0, 3, 6, 9, 12, 15)
#: Tables of cubes above this fineness are broadcast: 64 x 64 x 64 cubes hold no more, and the globe's surface meets few of them.
BROADCAST_HALVINGS = 6
#: Straight-line slack (6 mm on the ground) that keeps equally near sites in spite of rounding.
SLACK = 1e-9
AXES = ("x", "y", "z")


def _position() -> dict[str, Column]:
    lat, lon = F.radians("lat"), F.radians("lon")
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def _cube(halvings: int) -> Column:
    """Number of the cube that holds the row's position."""
    side = 2 ** halvings
    number = F.lit(0).cast("long")
    for axis in AXES:
        number = number * side + F.least(F.floor((F.col(axis) + 1) * (side / 2)), F.lit(side - 1))
    return number


def _nearest_boxes(boxes: Column) -> Column:
    """Those boxes that may hold the nearest site."""
    reach = F.array_min(F.transform(boxes, lambda b: b["far"])) + SLACK
    return F.filter(boxes, lambda b: b["near"] <= reach)


def _seen_from_point(box: Column) -> Column:
    """A box with the least and the greatest distance its sites can have."""
    near = far = F.lit(0.0)
    for axis in AXES:
        below, above = box[f"{axis}_min"] - F.col(axis), F.col(axis) - box[f"{axis}_max"]
        gap, width = F.greatest(below, above, F.lit(0.0)), F.greatest(-below, -above)
        near, far = near + gap * gap, far + width * width
    return F.struct(box["cube"].alias("cube"), F.sqrt(near).alias("near"), F.sqrt(far).alias("far"))


def nearest_site(points: DataFrame, sites: DataFrame) -> DataFrame:
    """(lat, lon, site_id, distance_km): the site nearest to each distinct point, ties to the lower id.

    ``points`` has lat and lon, ``sites`` also site_id; all coordinates must be known.
    Without sites there are no rows. Sites at one place are one candidate, and points at
    one place are searched for once.
    """
    sites = sites.groupBy("lat", "lon").agg(F.min("site_id").alias("site_id")).withColumns(_position())
    points = points.select("lat", "lon").distinct()
    left = points.withColumn("cubes", F.array(F.lit(0).cast("long")))
    for outer, inner in pairwise(HALVINGS):
        edges = [f(axis).alias(f"{axis}_{name}") for axis in AXES for name, f in (("min", F.min), ("max", F.max))]
        boxes = sites.groupBy(_cube(outer).alias("outer"), _cube(inner).alias("cube")).agg(*edges)
        inside = boxes.groupBy("outer").agg(F.collect_list(F.struct("cube", *[f"{a}_{e}" for a in AXES for e in ("min", "max")])).alias("boxes"))
        if inner <= BROADCAST_HALVINGS:
            inside = F.broadcast(inside)
        met = left.select("lat", "lon", F.explode("cubes").alias("outer")).join(inside, "outer").withColumns(_position())
        seen = met.select("lat", "lon", F.transform("boxes", _seen_from_point).alias("boxes")).withColumn("boxes", _nearest_boxes(F.col("boxes")))
        left = (seen.groupBy("lat", "lon").agg(F.flatten(F.collect_list("boxes")).alias("boxes"))
                .select("lat", "lon", F.transform(_nearest_boxes(F.col("boxes")), lambda b: b["cube"]).alias("cubes")))
    last = sites.select(_cube(HALVINGS[-1]).alias("cube"), "site_id", F.col("lat").alias("site_lat"), F.col("lon").alias("site_lon"))
    distance = geo.great_circle_km(F.col("lat"), F.col("lon"), F.col("site_lat"), F.col("site_lon"))
    return (left.select("lat", "lon", F.explode("cubes").alias("cube")).join(last, "cube")
            .groupBy("lat", "lon").agg(F.min(F.struct(distance.alias("distance_km"), "site_id")).alias("best"))
            .select("lat", "lon", "best.site_id", "best.distance_km"))
