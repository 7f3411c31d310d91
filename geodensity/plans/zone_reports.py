"""Zone jobs over a folder holding the ``trips`` and ``zones`` tables.

Points are trip rows whose pickup point reads as two finite numbers; zones are
rows whose rectangle reads as four finite numbers in the order
``minLon,minLat,maxLon,maxLat``.  Inverted rectangles contain nothing.  Every
repeat counts unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodensity.operators import containment, ingest, nearest, zones as zone_ops
from geodensity.sources import tables

BOUNDS = ["min_lon", "min_lat", "max_lon", "max_lat"]


def _points(spark: SparkSession, tables_dir: str, *, need_time: bool = False,
            point_col: str = "pickup_point", extra: tuple = ()) -> DataFrame:
    pts = ingest.valid_points(tables.trips(spark, tables_dir), need_time=need_time,
                              point_col=point_col)
    return pts.select("lon", "lat", *extra)


def _zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.upright_zones(tables.zones(spark, tables_dir))


def hot_zone_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per rectangle text, sorted by the text: ``rectangle, count``."""
    return zone_ops.hot_zones(_points(spark, tables_dir), _zones(spark, tables_dir))


def hot_zones_time_window(spark: SparkSession, tables_dir: str,
                          start: str = "2009-02-01 00:00:00",
                          end: str = "2009-02-08 00:00:00") -> DataFrame:
    """Hot zones from pickups with ``start <= pickup time < end`` (wall clock)."""
    pts = ingest.valid_points(tables.trips(spark, tables_dir), need_time=True)
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    pts = pts.where((F.col("pickup_ts") >= lo) & (F.col("pickup_ts") < hi)).select("lon", "lat")
    return zone_ops.hot_zones(pts, _zones(spark, tables_dir))


def top_zones_by_month(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest rectangles of each pickup month: ``month, rank, rectangle, count``."""
    pts = ingest.valid_points(tables.trips(spark, tables_dir), need_time=True).select(
        "lon", "lat", F.date_format("pickup_ts", "yyyy-MM").alias("month"))
    counts = zone_ops.zone_counts(pts, _zones(spark, tables_dir), point_keys=["month"])
    return zone_ops.ranked_zones(counts, k, keys=["month"]).select("month", "rank", "rectangle", "count")


def top_zones(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest rectangles: ``rank, rectangle, count``."""
    counts = zone_ops.zone_counts(_points(spark, tables_dir), _zones(spark, tables_dir))
    return zone_ops.ranked_zones(counts, k).select("rank", "rectangle", "count")


def hot_zones_dropoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop-offs per rectangle text, sorted by the text."""
    pts = _points(spark, tables_dir, point_col="dropoff_point")
    return zone_ops.hot_zones(pts, _zones(spark, tables_dir))


def hot_zones_distinct_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot zones where a rectangle listed several times counts its points once."""
    return zone_ops.hot_zones(_points(spark, tables_dir), _zones(spark, tables_dir),
                              distinct_zones=True)


def hot_zones_by_zone_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot zones kept apart per zone file: ``zone_file, rectangle, count``."""
    counts = zone_ops.zone_counts(_points(spark, tables_dir), _zones(spark, tables_dir),
                                  zone_keys=["zone_file"])
    return counts.select("zone_file", "rectangle", "count").orderBy("zone_file", "rectangle")


def empty_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upright rectangles with no pickup inside: ``rectangle, listed``."""
    return zone_ops.empty_zones(_points(spark, tables_dir), _zones(spark, tables_dir))


def zone_coverage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: ``valid_points, in_any_zone, in_no_zone``."""
    return zone_ops.coverage_summary(_points(spark, tables_dir), _zones(spark, tables_dir))


def hot_zones_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs per rectangle and pickup date: ``rectangle, pickup_date, count``."""
    pts = ingest.valid_points(tables.trips(spark, tables_dir), need_time=True).select(
        "lon", "lat", F.to_date("pickup_ts").alias("pickup_date"))
    counts = zone_ops.zone_counts(pts, _zones(spark, tables_dir), point_keys=["pickup_date"])
    return counts.select("rectangle", "pickup_date", "count")


def zone_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs per rectangle and hour of day: ``rectangle, hour, count``."""
    pts = ingest.valid_points(tables.trips(spark, tables_dir), need_time=True).select(
        "lon", "lat", F.hour("pickup_ts").cast("int").alias("hour"))
    counts = zone_ops.zone_counts(pts, _zones(spark, tables_dir), point_keys=["hour"])
    return counts.select("rectangle", "hour", "count")


def zone_edge_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rectangle, pairs on its boundary and all pairs: ``rectangle, on_edge, count``."""
    return zone_ops.edge_matches(_points(spark, tables_dir), _zones(spark, tables_dir))


def zone_point_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (zone line, trip line) pair with the pickup inside the rectangle."""
    pts = _points(spark, tables_dir, extra=("src_file", "src_line"))
    pairs = zone_ops.zone_point_pairs(pts, _zones(spark, tables_dir))
    return pairs.select("zone_file", "line_no", "rectangle", "src_file", "src_line", "lon", "lat")


def points_in_rectangle(spark: SparkSession, tables_dir: str,
                        bounds: tuple[float, float, float, float] = (-74.0, 40.74, -73.97, 40.77),
                        ) -> DataFrame:
    """Pickups inside one closed rectangle ``(minLon, minLat, maxLon, maxLat)``.

    Columns ``src_file, src_line, pickup_point, lon, lat``; repeats kept.  An
    inverted rectangle contains nothing.
    """
    pts = ingest.valid_points(tables.trips(spark, tables_dir))
    return zone_ops.filter_in_rectangle(pts, bounds).select(
        "src_file", "src_line", "pickup_point", "lon", "lat")


def hot_zones_dedup_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot zones where every ride counts once, however often it was delivered."""
    pts = ingest.ride_points(tables.trips(spark, tables_dir)).select("lon", "lat")
    return zone_ops.hot_zones(pts, _zones(spark, tables_dir))


def approx_zone_count_quantiles(spark: SparkSession, tables_dir: str,
                                quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                                accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the per-rectangle hot-zone counts: ``q, value``.

    ``percentile_approx`` keeps a bounded summary per partition and merges
    them, so its rank error is at most ``1 / accuracy`` of the rectangle count.
    No rectangles give no rows.
    """
    counts = zone_ops.zone_counts(_points(spark, tables_dir), _zones(spark, tables_dir))
    qs = [float(q) for q in quantiles]
    agg = counts.agg(F.percentile_approx("count", qs, accuracy).alias("v"))
    return agg.select(F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                            F.col("v").alias("value")))) \
        .where(F.col("value").isNotNull()) \
        .select(F.col("q").cast("double"), F.col("value").cast("bigint"))


def approx_distinct_points_per_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct pickup locations per rectangle: ``rectangle, distinct_points``."""
    return zone_ops.distinct_points_per_zone(_points(spark, tables_dir), _zones(spark, tables_dir))


def sampled_hot_zones(spark: SparkSession, tables_dir: str, fraction: float = 0.1,
                      seed: int = 17) -> DataFrame:
    """Hot zones estimated from a Bernoulli sample of trip lines.

    Each line is kept with probability ``fraction``; ``count`` is the sampled
    pair count scaled by ``1 / fraction`` and rounded, ``sampled`` the raw
    sampled count.  Sorted by rectangle text.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    sample = tables.trips(spark, tables_dir).sample(withReplacement=False, fraction=fraction, seed=seed)
    pts = ingest.valid_points(sample).select("lon", "lat")
    counts = zone_ops.zone_counts(pts, _zones(spark, tables_dir))
    return counts.select(
        "rectangle",
        F.round(F.col("count") / F.lit(float(fraction))).cast("bigint").alias("count"),
        F.col("count").alias("sampled"),
    ).orderBy("rectangle")


def zone_to_zone_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips from each zone to each other, with both ends in the smallest rectangle around them.

    Trips whose pickup and drop-off points are both usable count, repeats included.  An end in no rectangle is ``outside``.
    """
    ends = _points(spark, tables_dir, extra=("dropoff_point",)).withColumnsRenamed({"lon": "from_lon", "lat": "from_lat"})
    ends = ingest.valid_points(ends, point_col="dropoff_point").withColumnsRenamed({"lon": "to_lon", "lat": "to_lat"})
    return zone_ops.zone_flows(ends, _zones(spark, tables_dir))


def zone_overlap_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed rectangles that overlap or repeat, to audit zone lists before points count in them twice."""
    return zone_ops.overlapping_zones(_zones(spark, tables_dir))


def nearest_zone_centres(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` nearest zone centres of every pickup location, to credit demand outside all zones to a zone too."""
    zones = containment.listed_rectangles(ingest.upright_zones(tables.zones(spark, tables_dir)))
    centres = zones.select(F.col("rectangle").alias("name"), ((F.col("min_lon") + F.col("max_lon")) / 2).alias("cx"),
                           ((F.col("min_lat") + F.col("max_lat")) / 2).alias("cy"))
    points = ingest.valid_points(tables.trips(spark, tables_dir))
    return nearest.nearest_centres(points, centres, k).withColumnRenamed("name", "rectangle")
