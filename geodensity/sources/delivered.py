"""Reading delivered trip and zone files as they land.

Trip files are headerless, ``;``-delimited text with eleven positional fields;
zone files are headerless text whose rectangle is the part of each line before
the first tab.  Files of any size are read in blocks, several tasks a file.

A file is known by its path below the folder that is read, so files of the same
name in different folders stay apart.  Lines are numbered by counting the lines of
each block and adding up the counts of the blocks before it.
"""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geodensity.functions.lineage import stored
from geodensity.sources.tables import TRIP_FIELDS

TRIP_LINE_SCHEMA = ", ".join(f"{f} STRING" for f in TRIP_FIELDS)
TRIP_FORMAT = {"sep": ";", "escape": '"'}
"""A field that holds a ``;`` stands in quotes, and quotes in it are doubled."""


def _name_below(folder: str, file: Column) -> Column:
    """The part of a file's full path below ``folder``.

    If ``folder`` is the file itself this is its name, and if it is a pattern the full path.
    """
    root = posixpath.normpath(re.sub(r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "", folder)).strip("/")
    at = F.instr(file, f"/{root}/")
    return F.when(at > 0, F.substring(file, at + len(root) + 2, F.length(file))).when(
        F.endswith(file, F.lit(f"/{root}")), F.element_at(F.split(file, "/"), -1)).otherwise(file)


def _blocks(spark: SparkSession, path: str, glob: str | None) -> DataFrame:
    """``src_file, block, received_at, line``; ``block`` is where the task's part of the file starts."""
    reader = spark.read.option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    # the path comes with its special characters escaped as in an address, except for "+"
    file = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return reader.text(path).select(
        _name_below(path, file).alias("src_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.col("value").alias("line"))


def read_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """One row per line of every file under ``path`` and its subfolders.

    Columns: ``src_file`` (path below ``path``), ``src_line`` (1-based),
    ``received_at`` (the file's modification time, read as wall-clock time) and
    ``line``.  A final newline does not make an extra empty line.  The lines are first
    stored in the checkpoint folder: counting and numbering must see the same blocks,
    and Spark may cut a file differently when it reads it again.
    """
    lines = stored(_blocks(spark, path, glob).withColumn("id", F.monotonically_increasing_id()))
    counts = lines.groupBy("src_file", "block").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("src_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("src_file", "block", (
        F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(shifts, ["src_file", "block"]).select(
        "src_file", (F.col("id") + F.col("shift")).alias("src_line"), "received_at", "line")


def read_trip_files(spark: SparkSession, path: str, glob: str | None = None, numbered: bool = True) -> DataFrame:
    """Delivered trip files as a raw trips table.

    Same columns as the stored trips table: the eleven text fields, then
    ``src_file``, ``src_line`` and ``received_at``.  Missing trailing fields are
    null; nothing is trimmed or typed.  Jobs that only count lines pass
    ``numbered=False``: then ``src_line`` is left out and the files are read once.
    """
    lines = read_lines(spark, path, glob) if numbered else _blocks(spark, path, glob).drop("block")
    origin = [c for c in lines.columns if c != "line"]
    parsed = lines.select(F.from_csv("line", TRIP_LINE_SCHEMA, TRIP_FORMAT | {"mode": "PERMISSIVE"}).alias("f"), *origin)
    return parsed.select(*(F.col("f." + name).alias(name) for name in TRIP_FIELDS), *origin)


def read_zone_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Delivered zone files as a raw zones table: ``zone_line, zone_file, line_no``."""
    return read_lines(spark, path, glob).select(
        F.col("line").alias("zone_line"), F.col("src_file").alias("zone_file"), F.col("src_line").alias("line_no"))
