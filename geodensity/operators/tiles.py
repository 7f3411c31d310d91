"""Counts per web-map tile at every zoom level."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FARTHEST_NORTH = 85.05


def tile_pyramid(points: DataFrame, deepest: int = 16) -> DataFrame:
    """``zoom, tile_x, tile_y, pickups`` for every tile with points, from zoom 0 to ``deepest``.

    Tiles are Web Mercator squares, numbered from the north-west.  Points are counted once, at the deepest
    zoom, and the counts of its tiles are added up for the tiles around them.  Points outside the map are left out.
    """
    n = float(1 << deepest)
    inside = (F.col("lon") >= -180) & (F.col("lon") < 180) & (F.abs("lat") <= FARTHEST_NORTH)
    x = F.floor(n * (F.col("lon") + 180) / 360)
    y = F.floor(n * (1 - F.asinh(F.tan(F.radians("lat"))) / math.pi) / 2)
    counts = points.where(inside).groupBy(x.cast("int").alias("x"), y.cast("int").alias("y")).agg(F.count(F.lit(1)).alias("n"))
    each = counts.select("x", "y", "n", F.explode(F.sequence(F.lit(0), F.lit(deepest))).alias("up"))
    return each.groupBy((deepest - F.col("up")).alias("zoom"), F.expr("shiftright(x, up)").alias("tile_x"),
                        F.expr("shiftright(y, up)").alias("tile_y")).agg(F.sum("n").alias("pickups"))
