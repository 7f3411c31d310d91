"""Landing, de-duplicating and auditing delivered trip and zone lines.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame over the
stored ``trips`` and ``zones`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geodensity.operators import frequent, ingest
from geodensity.sources import tables
from geodensity.sources.tables import TRIP_FIELDS


def trip_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed trip table: one row per delivered line, with validity flags."""
    return ingest.trip_table(tables.trips(spark, tables_dir))


def zone_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed zone table: one row per zone line with a readable rectangle."""
    return ingest.zone_table(tables.zones(spark, tables_dir))


def trip_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines whose point or time cannot be read, with the reason."""
    return ingest.trip_quarantine(tables.trips(spark, tables_dir))


def zone_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone lines that match nothing: null, unreadable or inverted."""
    return ingest.zone_quarantine(tables.zones(spark, tables_dir))


def trip_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: lines, reloads, unreadable lines and arrival span."""
    return ingest.load_report(tables.trips(spark, tables_dir))


def dedupe_trip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per delivered file line, all fourteen columns unchanged."""
    t = tables.trips(spark, tables_dir)
    return ingest.dedupe_lines(t).select(*TRIP_FIELDS, "src_file", "src_line", "received_at")


def dedupe_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ride with its first delivery and its number of copies."""
    return ingest.dedupe_rides(tables.trips(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that arrived more than two days after their pickup, or before it."""
    return ingest.late_arrivals(tables.trips(spark, tables_dir))


def daily_pickup_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup date: rows, rows with a usable point, distinct delivered lines.

    Rows are first counted per delivered line, so the distinct-line count is a
    plain count of the second, much smaller aggregation.
    """
    d = ingest.with_pickup(tables.trips(spark, tables_dir)).where("time_ok")
    per_line = d.groupBy(F.to_date("pickup_ts").alias("pickup_date"), *ingest.LINE_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("point_ok").alias("p"))
    return per_line.groupBy("pickup_date").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum("p").cast("bigint").alias("with_point"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_lines"),
    )


def top_pickup_points(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` pickup point texts with the most rows: ``rank, pickup_point, rows, lon, lat``."""
    pts = ingest.valid_points(tables.trips(spark, tables_dir))
    counts = pts.groupBy("pickup_point").agg(
        F.count(F.lit(1)).alias("rows"), F.first("lon").alias("lon"), F.first("lat").alias("lat"))
    order = [F.col("rows").desc(), F.col("pickup_point").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "pickup_point", "rows", "lon", "lat")


def approx_frequent_points(spark: SparkSession, tables_dir: str, support: float = 0.01) -> DataFrame:
    """Pickup point texts holding at least ``support`` of all usable pickups.

    A sketch names the texts that may be so frequent, then these few are counted exactly.
    """
    pts = ingest.valid_points(tables.trips(spark, tables_dir)).select("pickup_point")
    return frequent.heavy_hitters(pts, "pickup_point", support).select("pickup_point", F.col("count").alias("rows_estimate"))
