"""The nearest point with a known value, found in a grid whose cells grow until one is near enough."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylayers.session import cut_lineage

#: At about 41 degrees north a degree of longitude is three quarters as long as one of latitude.
LONGITUDE_SCALE = 0.75
#: Cells grow by this factor from round to round.
GROWTH = 3
#: A cell of the first round holds about this many points on average.
POINTS_PER_CELL = 2


def usable_zip(zip_code: Column) -> Column:
    """The five-digit ZIP of a plain or ZIP+4 code; null for other texts and for all zeros."""
    found = F.regexp_extract(zip_code, "^(?!00000)([0-9]{5})(-[0-9]{4})?\\z", 1)
    return F.when(found != "", found)


def _first_cell(points: DataFrame) -> float:
    """Cell size for the points' density where most of them lie, so that far outliers don't matter."""
    spread = points.agg(
        F.count("*"), *(F.percentile_approx(c, F.array(F.lit(0.1), F.lit(0.9)), 1000) for c in ("latitude", "longitude"))
    ).first()
    if not spread[0]:
        return 1.0
    height, width = (high - low for low, high in spread[1:])
    return max(1e-6, (POINTS_PER_CELL * height * width * LONGITUDE_SCALE / spread[0]) ** 0.5)


def _cell(size: float) -> list[Column]:
    scaled = F.col("latitude") / size, F.col("longitude") * LONGITUDE_SCALE / size
    return [F.floor(c).cast("double") for c in scaled]


def nearest_value(places: DataFrame, points: DataFrame, value: str) -> DataFrame:
    """``places`` (distinct latitude, longitude) with the nearest of ``points`` and its distance in degrees.

    ``points`` has latitude, longitude and ``value``; of equally near ones the smallest value is
    taken.  Without points both results are null.  Each round looks in a place's own cell and the
    eight around it.  A point found within one cell size is the nearest, as all nearer ones lie in
    those cells; the other places go on with larger cells.
    """
    points = cut_lineage(points.groupBy("latitude", "longitude").agg(F.min(value).alias(value)))
    at = ["latitude", "longitude"]
    nothing = places.limit(0).select(*at, F.lit(None).cast(points.schema[value].dataType).alias(value), F.lit(None).cast("double").alias("distance"))
    size, left = _first_cell(points), cut_lineage(places)
    if points.isEmpty():
        return left.join(nothing, at, "left")
    rounds = []
    steps = F.array(*(F.struct(F.lit(float(i)).alias("i"), F.lit(float(k)).alias("k")) for i in (-1, 0, 1) for k in (-1, 0, 1)))
    while not left.isEmpty():
        row, column = _cell(size)
        around = left.select(*at, row.alias("_row"), column.alias("_column"), F.explode(steps).alias("_step"))
        around = around.select(*at, (F.col("_row") + F.col("_step.i")).alias("row"), (F.col("_column") + F.col("_step.k")).alias("column"))
        cells = points.select(F.col("latitude").alias("_y"), F.col("longitude").alias("_x"), value, row.alias("row"), column.alias("column"))
        north, east = F.col("latitude") - F.col("_y"), LONGITUDE_SCALE * (F.col("longitude") - F.col("_x"))
        distance = F.sqrt(north * north + east * east)
        # slightly less than a cell, as cell borders are rounded
        near = around.join(cells, ["row", "column"]).withColumn("distance", distance).where(F.col("distance") <= size * 0.999)
        found = cut_lineage(near.groupBy(*at).agg(F.min(F.struct("distance", value)).alias("_near")))
        rounds.append(found.select(*at, f"_near.{value}", "_near.distance"))
        left = cut_lineage(left.join(found, at, "left_anti"))
        size *= GROWTH
    for found in rounds:
        nothing = nothing.unionByName(found)
    return nothing


def fill_from_nearest(requests: DataFrame) -> DataFrame:
    """(unique_key, incident_zip, nearest_zip, distance) per located request without a usable ZIP."""
    limit = F.lit(float("inf"))
    located = requests.select("unique_key", "incident_zip", "latitude", "longitude").where(
        (F.abs("latitude") < limit) & (F.abs("longitude") < limit)
    )
    located = cut_lineage(located.withColumn("nearest_zip", usable_zip(F.col("incident_zip"))))
    without = located.where("nearest_zip is null").drop("nearest_zip")
    places = without.select("latitude", "longitude").distinct()
    found = nearest_value(places, located.where("nearest_zip is not null"), "nearest_zip")
    return without.join(found, ["latitude", "longitude"], "left").select("unique_key", "incident_zip", "nearest_zip", "distance")
