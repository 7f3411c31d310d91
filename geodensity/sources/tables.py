"""Reading the stored trips, zones and grids tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TRIP_FIELDS = (
    "vendor", "pickup_time", "dropoff_time", "passengers", "distance",
    "pickup_point", "dropoff_point", "payment", "fare", "tip", "total",
)
"""The eleven positional text fields of a delivered trip line, in file order."""


TRIPS_SCHEMA = ", ".join([*(f"{f} STRING" for f in TRIP_FIELDS),
                          "src_file STRING", "src_line BIGINT", "received_at TIMESTAMP_NTZ"])
ZONES_SCHEMA = "zone_line STRING, zone_file STRING, line_no BIGINT"
GRIDS_SCHEMA = ("grid_id BIGINT, grid_name STRING, step DOUBLE, min_x INT, max_x INT, "
                "min_y INT, max_y INT, min_z INT, max_z INT, day_unit STRING")


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: str | None = None) -> DataFrame:
    """The Parquet table ``name`` stored in ``tables_dir``.

    With a ``schema`` the reader skips inferring one from the file footers.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least as many partitions as the cluster has cores.

    Decoding trip text is CPU work.  A large table already scans as many
    partitions as there are files and row groups, and is returned unchanged;
    a table stored as a single row group would be decoded by one task, so it
    is dealt round-robin over the cores first.  Column pruning and filters
    still reach the scan below the exchange.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored trips table, spread over the cores when it is small."""
    return spread(read_table(spark, tables_dir, "trips", TRIPS_SCHEMA))


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "zones", ZONES_SCHEMA)


def grids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "grids", GRIDS_SCHEMA)
