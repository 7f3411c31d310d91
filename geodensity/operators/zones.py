"""Hot-zone analyses: how many points fall in each rectangle.

A rectangle's identity is its text exactly as written: ``0,0,2,2`` and
``0.0,0.0,2.0,2.0`` are different zones, and results sort by the text in binary
order.  Nothing is de-duplicated: a rectangle listed twice counts each point
twice and a point row present twice counts twice.

Counting joins *locations*, not rows.  Points collapse to distinct
``(lon, lat)`` with a weight and rectangles to distinct texts with a listing
count before the join, and a pair contributes ``weight * listed``.  The result is
the same as joining every row, but the join carries far fewer rows and a hot
location (a taxi stand) stays one row.

With many rectangles most points lie in many of them, and the pairs would grow with
the points times the rectangles.  The results that need no pairs are then found without
them, by :mod:`geodensity.operators.dense_rectangles`; ``strategy='group'`` does so
however few the rectangles are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodensity.functions.lineage import stored
from geodensity.operators import dense_rectangles
from geodensity.operators.containment import (
    join_points_zones, join_zones, listed_rectangles, weighted_locations,
)

BOUNDS = ["min_lon", "min_lat", "max_lon", "max_lat"]
MOST_JOINED = 5_000
"""More rectangles than these are not joined with their points, unless the pairs themselves are wanted."""


def _without_pairs(rects: DataFrame, strategy: str) -> bool:
    return strategy == "group" or strategy == "auto" and rects.limit(MOST_JOINED + 1).count() > MOST_JOINED


def zone_counts(points: DataFrame, zones: DataFrame, *,
                point_keys: list[str] | tuple[str, ...] = (),
                zone_keys: list[str] | tuple[str, ...] = (),
                distinct_zones: bool = False, strategy: str = "auto", **join_options) -> DataFrame:
    """Pairs per ``(point_keys..., zone_keys..., rectangle)``: column ``count``.

    ``points`` holds usable points (``lon, lat`` and any ``point_keys``, such as
    a pickup date); ``zones`` holds upright rectangles.  With
    ``distinct_zones`` a rectangle counts its points once however often it is
    listed.  Only groups with at least one pair appear.
    """
    locs = weighted_locations(points, point_keys)
    rects = listed_rectangles(zones, zone_keys)
    if distinct_zones:
        rects = rects.withColumn("listed", F.lit(1).cast("bigint"))
    if _without_pairs(rects, strategy):
        pairs = dense_rectangles.count_inside(locs, rects, point_keys).withColumnRenamed("inside", "weight")
    else:
        pairs = join_points_zones(locs, rects, strategy=strategy, **join_options)
    return pairs.groupBy(*point_keys, *zone_keys, "rectangle").agg(
        F.sum(F.col("weight") * F.col("listed")).alias("count"))


def filter_in_rectangle(points: DataFrame, bounds: tuple[float, float, float, float],
                        lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Points inside one closed rectangle ``(minLon, minLat, maxLon, maxLat)``.

    Edges count; corners are not reordered, so an inverted rectangle keeps
    nothing.  On stored typed columns the range reaches the Parquet scan.
    """
    x0, y0, x1, y1 = (float(b) for b in bounds)
    return points.where(F.col(lon).between(x0, x1) & F.col(lat).between(y0, y1))


def hot_zones(points: DataFrame, zones: DataFrame, **options) -> DataFrame:
    """Points per rectangle text, sorted by the text: ``rectangle, count``."""
    return zone_counts(points, zones, **options).orderBy("rectangle")


def zone_point_pairs(points: DataFrame, zones: DataFrame, **join_options) -> DataFrame:
    """The containment join row by row, without collapsing anything.

    One row per (zone row, point row) with the point inside; a point row
    present twice gives two identical rows.
    """
    return join_points_zones(points, zones, **join_options)


def edge_matches(points: DataFrame, zones: DataFrame, strategy: str = "auto", **join_options) -> DataFrame:
    """Per rectangle: pairs whose point lies exactly on an edge, and all pairs.

    Columns ``rectangle, on_edge, count``; rectangles with no edge pair are
    left out.
    """
    locs = weighted_locations(points)
    rects = listed_rectangles(zones)
    if _without_pairs(rects, strategy):
        return dense_rectangles.count_inside(locs, rects, edges=True).groupBy("rectangle").agg(
            F.sum(F.col("on_edge") * F.col("listed")).alias("on_edge"),
            F.sum(F.col("inside") * F.col("listed")).alias("count")).where(F.col("on_edge") > 0)
    pairs = join_points_zones(locs, rects, strategy=strategy, **join_options)
    on_edge = (
        (F.col("lon") == F.col("min_lon")) | (F.col("lon") == F.col("max_lon"))
        | (F.col("lat") == F.col("min_lat")) | (F.col("lat") == F.col("max_lat"))
    )
    w = F.col("weight") * F.col("listed")
    return (
        pairs.groupBy("rectangle")
        .agg(F.sum(F.when(on_edge, w).otherwise(F.lit(0))).alias("on_edge"), F.sum(w).alias("count"))
        .where(F.col("on_edge") > 0)
    )


def empty_zones(points: DataFrame, zones: DataFrame, **join_options) -> DataFrame:
    """Upright rectangles that contain no point: ``rectangle, listed``."""
    rects = listed_rectangles(zones)
    hit = zone_counts(points, zones, distinct_zones=True, **join_options).select("rectangle")
    return rects.join(hit, "rectangle", "left_anti").select("rectangle", "listed")


def coverage_summary(points: DataFrame, zones: DataFrame, strategy: str = "auto", **join_options) -> DataFrame:
    """Points inside at least one rectangle, and points inside none.

    One row: ``valid_points, in_any_zone, in_no_zone``.  A point inside several
    rectangles is counted once.
    """
    locs = weighted_locations(points)
    rects = listed_rectangles(zones).select("rectangle", *BOUNDS)
    if _without_pairs(rects, strategy):
        locs = stored(locs)
        hit = dense_rectangles.locations_covered(locs, rects)
    else:
        hit = join_points_zones(locs, rects, how="left_semi", strategy=strategy, **join_options)
    covered = hit.select("lon", "lat", "weight").dropDuplicates(["lon", "lat"])
    total = locs.agg(F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("valid_points"))
    inside = covered.agg(F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("v")).scalar()
    return total.select(
        "valid_points",
        inside.alias("in_any_zone"),
        (F.col("valid_points") - inside).alias("in_no_zone"),
    )


def smallest_zone(locations: DataFrame, zones: DataFrame, strategy: str = "auto", **join_options) -> DataFrame:
    """``lon, lat, zone``: the rectangle with the smallest area around each location.

    Of equally large ones the first by text is taken.  Locations in no rectangle are left out.
    """
    rects = listed_rectangles(zones).select("rectangle", *BOUNDS)
    if _without_pairs(rects, strategy):
        around = dense_rectangles.smallest_around(locations, rects)
    else:
        area = (F.col("max_lon") - F.col("min_lon")) * (F.col("max_lat") - F.col("min_lat"))
        around = join_points_zones(locations.select("lon", "lat"), rects, strategy=strategy, **join_options).withColumn("area", area)
    return around.groupBy("lon", "lat").agg(F.min(F.struct("area", "rectangle"))["rectangle"].alias("zone"))


def zone_flows(trips: DataFrame, zones: DataFrame, outside: str = "outside", **join_options) -> DataFrame:
    """Trips from each zone to each other: ``from_zone, to_zone, trips``.

    ``trips`` has ``from_lon, from_lat, to_lon, to_lat``.  Each end lies in the smallest rectangle around it,
    or ``outside``.  Trips are counted per pair of locations first, and again once their start has a zone.
    """
    ends = [trips.select(F.col(f"{end}_lon").alias("lon"), F.col(f"{end}_lat").alias("lat")) for end in ("from", "to")]
    zone_of = stored(smallest_zone(ends[0].unionByName(ends[1]).distinct(), zones, **join_options))
    flows = trips.groupBy("from_lon", "from_lat", "to_lon", "to_lat").agg(F.count(F.lit(1)).alias("trips"))
    for end, left in (("from", ["to_lon", "to_lat"]), ("to", ["from_zone"])):
        own = zone_of.select(F.col("lon").alias(f"{end}_lon"), F.col("lat").alias(f"{end}_lat"), "zone")
        flows = flows.join(own, [f"{end}_lon", f"{end}_lat"], "left").groupBy(
            *left, F.coalesce("zone", F.lit(outside)).alias(f"{end}_zone")).agg(F.sum("trips").alias("trips"))
    return flows.select("from_zone", "to_zone", "trips")


def overlapping_zones(zones: DataFrame, **bins) -> DataFrame:
    """Pairs of zone rows whose rectangles share a point, with the size of the common part.

    ``zone_file, line_no, rectangle, other_file, other_line, other_rectangle, kind, shared_area``; the
    row that comes first by file, then line, is listed first.  ``kind`` is ``repeat`` for equal bounds, else
    ``overlap``.  Edges and corners count.
    """
    pairs = join_zones(zones, **bins)
    equal = F.lit(True)
    for b in BOUNDS:
        equal = equal & (F.col(f"a.{b}") == F.col(f"b.{b}"))
    width, height = (F.least(f"a.max_{v}", f"b.max_{v}") - F.greatest(f"a.min_{v}", f"b.min_{v}") for v in ("lon", "lat"))
    first = F.struct("a.zone_file", "a.line_no", "a.rectangle") < F.struct("b.zone_file", "b.line_no", "b.rectangle")
    names = {"zone_file": "other_file", "line_no": "other_line", "rectangle": "other_rectangle"}
    return pairs.select(
        *[F.when(first, F.col(f"a.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in names],
        *[F.when(first, F.col(f"b.{c}")).otherwise(F.col(f"a.{c}")).alias(other) for c, other in names.items()],
        F.when(equal, "repeat").otherwise("overlap").alias("kind"), (width * height).alias("shared_area"))


def distinct_points_per_zone(points: DataFrame, zones: DataFrame, **join_options) -> DataFrame:
    """Distinct ``(lon, lat)`` locations inside each rectangle.

    Exact: every location is counted once, however many points it has.  Columns ``rectangle, distinct_points``.
    """
    places = points.select("lon", "lat").distinct()
    return zone_counts(places, zones, distinct_zones=True, **join_options).withColumnRenamed("count", "distinct_points")


def ranked_zones(counts: DataFrame, k: int = 10, keys: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """The ``k`` busiest rectangles (per key), ties by rectangle text.

    Adds ``rank`` (1..k).  Per key, Spark applies the limit inside each
    partition before the shuffle, so no key gathers all of its rectangles in
    one task.
    """
    from pyspark.sql import Window

    order = [F.col("count").desc(), F.col("rectangle").asc()]
    if not keys:
        top = counts.orderBy(*order).limit(k)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    w = Window.partitionBy(*keys).orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
