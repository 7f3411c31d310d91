"""The point-in-rectangle containment join, written as an equi-join.

A rectangle contains a point when ``min_lon <= lon <= max_lon`` and
``min_lat <= lat <= max_lat``: all four edges count, a zero-area rectangle
contains its own point, and an inverted one contains nothing.  Spark can only
run such a range predicate as a nested loop, so the join is rewritten:

* Space is cut into square bins at several levels; level ``k`` has side
  ``bin_size * 2**k``.  Each rectangle picks the lowest level at which it
  covers at most ``max_bins_per_axis`` bins per axis, and is exploded into
  exactly the bins it touches there.  Rectangles too large for every level go
  to one catch-all bin.
* Each point is placed in its one bin at every level that holds a rectangle.
* The two sides are equi-joined on ``(level, bin_x, bin_y)`` and the exact
  closed test is applied to each candidate pair.

``floor(v / side)`` is monotonic, so a point on a bin edge is never lost; a
point has one bin per level and a rectangle lives on one level, so every pair
is produced exactly once.  A small file of rectangles can touch millions of bins, so
their number is counted first: the rectangles are broadcast only if they touch few, and
else both sides are shuffled on the bin key, where adaptive execution splits a hot bin.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geodensity.functions.lineage import stored

LEVEL_COLS = ["_lvl", "_bx", "_by"]
# Levels above this have sides beyond 1e10 degrees; coarser rectangles go to the
# single catch-all bin.
MAX_LEVEL = 40
CATCH_ALL = MAX_LEVEL + 1


def contains(lon: str = "lon", lat: str = "lat"):
    """The closed containment predicate between a point and a rectangle."""
    return (
        (F.col(lon) >= F.col("min_lon")) & (F.col(lon) <= F.col("max_lon"))
        & (F.col(lat) >= F.col("min_lat")) & (F.col(lat) <= F.col("max_lat"))
    )


def _side(level_col, bin_size: float):
    return F.lit(float(bin_size)) * F.pow(F.lit(2.0), level_col.cast("double"))


def zone_level(bin_size: float, max_bins_per_axis: int, level_step: int = 1):
    """The bin level each rectangle is stored at.

    At side ``s`` a span ``w`` touches at most ``w / s + 2`` bins, so the level
    is the smallest multiple ``k`` of ``level_step`` with
    ``bin_size * 2**k >= w / (max_bins_per_axis - 2)``.
    """
    span = F.greatest(F.col("max_lon") - F.col("min_lon"), F.col("max_lat") - F.col("min_lat"))
    per_axis = float(max_bins_per_axis - 2)
    raw = F.ceil(F.log2(span / F.lit(per_axis * bin_size)) / level_step) * level_step
    level = F.when(span <= F.lit(per_axis * bin_size), F.lit(0)).otherwise(raw)
    far = F.greatest(F.abs("min_lon"), F.abs("max_lon"), F.abs("min_lat"), F.abs("max_lat"))
    # Bins index as BIGINT; coordinates this far out go to the catch-all bin.
    return F.when((level > MAX_LEVEL) | (far > F.lit(1e12)), F.lit(CATCH_ALL)).otherwise(level).cast("int")


def _binned(zones: DataFrame, bin_size: float, max_bins_per_axis: int, level_step: int = 1) -> DataFrame:
    """Rectangles with their level and their first and last bin on both axes."""
    z = zones.withColumn("_lvl", zone_level(bin_size, max_bins_per_axis, level_step))
    side = _side(F.col("_lvl"), bin_size)
    top = F.col("_lvl") == CATCH_ALL
    return z.withColumns({
        name: F.when(top, F.lit(0)).otherwise(F.floor(F.col(bound) / side)).cast("bigint")
        for name, bound in (("_bx0", "min_lon"), ("_bx1", "max_lon"), ("_by0", "min_lat"), ("_by1", "max_lat"))})


def explode_zones(zones: DataFrame, bin_size: float, max_bins_per_axis: int, level_step: int = 1) -> DataFrame:
    """One row per (rectangle row, bin it touches at its level)."""
    return (
        _binned(zones, bin_size, max_bins_per_axis, level_step)
        .withColumn("_bx", F.explode(F.sequence("_bx0", "_bx1")))
        .withColumn("_by", F.explode(F.sequence("_by0", "_by1")))
        .drop("_bx0", "_bx1", "_by0", "_by1")
    )


def explode_points(points: DataFrame, levels: list[int], bin_size: float,
                   lon: str = "lon", lat: str = "lat") -> DataFrame:
    """One row per (point, level): the point's bin at every level in ``levels``."""
    bins = []
    for k in levels:
        if k == CATCH_ALL:
            bx = by = F.lit(0).cast("bigint")
        else:
            side = F.lit(float(bin_size) * 2.0 ** k)
            bx = F.floor(F.col(lon) / side).cast("bigint")
            by = F.floor(F.col(lat) / side).cast("bigint")
        bins.append(F.struct(F.lit(k).alias("_lvl"), bx.alias("_bx"), by.alias("_by")))
    return (
        points.withColumn("_bin", F.explode(F.array(*bins)))
        .select("*", "_bin._lvl", "_bin._bx", "_bin._by")
        .drop("_bin")
    )


def zone_levels(zones: DataFrame, bin_size: float, max_bins_per_axis: int, level_step: int = 1) -> dict[int, int]:
    """The bin levels the rectangles occupy, and how many bins they touch on each.

    A small action: at most ``MAX_LEVEL + 2`` rows come back, so points are only
    replicated to levels that hold a rectangle.
    """
    bins = (F.col("_bx1") - F.col("_bx0") + 1) * (F.col("_by1") - F.col("_by0") + 1)
    rows = _binned(zones, bin_size, max_bins_per_axis, level_step).groupBy("_lvl").agg(F.sum(bins).alias("n")).collect()
    return {r["_lvl"]: r["n"] for r in sorted(rows, key=lambda r: r["_lvl"])}


def join_points_zones(points: DataFrame, zones: DataFrame, *, bin_size: float = 0.01,
                      max_bins_per_axis: int = 8, strategy: str = "auto",
                      broadcast_limit: int = 200_000, how: str = "inner",
                      lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Containment join: one row per (rectangle row, point row) it contains.

    With ``how='left_semi'`` only the points come back, once for each bin level on which a
    rectangle contains them, and no pairs are built.

    ``points`` needs ``lon, lat`` (non-null doubles); ``zones`` needs the four
    bounds and must hold upright rectangles only (see
    :func:`geodensity.operators.ingest.upright_zones`).  All other columns of
    both sides are carried; column names must not clash.

    ``strategy``:

    * ``'auto'`` or ``'broadcast'``: broadcast the rectangles if they touch at
      most ``broadcast_limit`` bins in all, else shuffle.
    * ``'shuffle'``: shuffle both sides on the bin key whatever the sizes.
    """
    if max_bins_per_axis < 3:
        raise ValueError("max_bins_per_axis must be at least 3")
    if not (bin_size > 0) or math.isinf(bin_size):
        raise ValueError("bin_size must be a positive number")
    levels = zone_levels(zones, bin_size, max_bins_per_axis) or {0: 0}
    zb = explode_zones(zones, bin_size, max_bins_per_axis)
    pb = explode_points(points, list(levels), bin_size, lon, lat)
    if strategy not in ("auto", "broadcast", "shuffle"):
        raise ValueError("strategy must be 'auto', 'broadcast' or 'shuffle'")
    zb = zb.withColumnsRenamed({c: "_z" + c for c in LEVEL_COLS})
    cond = [F.col(c) == F.col("_z" + c) for c in LEVEL_COLS]
    if strategy != "shuffle" and sum(levels.values()) <= broadcast_limit:
        zb = F.broadcast(zb)
    else:
        zb = zb.hint("merge")
    joined = pb.join(zb, [*cond, contains(lon, lat)], how)
    return joined.drop(*LEVEL_COLS, *("_z" + c for c in LEVEL_COLS))


def join_zones(zones: DataFrame, *, bin_size: float = 0.01, max_bins_per_axis: int = 8) -> DataFrame:
    """Every two rectangle rows that share a point, once, as the aliases ``a`` and ``b``.

    Rectangles meet at the bin level of the larger one, so each is also placed in the bins that it touches on
    every higher level in use.  Two that share several bins are paired in the one that holds the lower left
    corner of their common part.  ``zones`` must hold upright rectangles only.
    """
    levels = F.array(*map(F.lit, zone_levels(zones, bin_size, max_bins_per_axis) or {0: 0}))
    own = zones.withColumns({"_own": zone_level(bin_size, max_bins_per_axis), "_row": F.monotonically_increasing_id()})
    placed = own.withColumn("_lvl", F.explode(F.filter(levels, lambda level: level >= F.col("_own"))))

    def bin_of(value: Column, level: Column) -> Column:
        return F.when(level == CATCH_ALL, F.lit(0)).otherwise(F.floor(value / _side(level, bin_size))).cast("bigint")

    for axis, bound in (("_bx", "lon"), ("_by", "lat")):
        placed = placed.withColumn(axis, F.explode(F.sequence(*(
            bin_of(F.col(f"{end}_{bound}"), F.col("_lvl")) for end in ("min", "max")))))
    placed = stored(placed)
    a, b = placed.alias("a"), placed.where("_own = _lvl").alias("b")
    meet = (F.col("a._own") < F.col("b._own")) | ((F.col("a._own") == F.col("b._own")) & (F.col("a._row") < F.col("b._row")))
    for axis, bound in (("_bx", "lon"), ("_by", "lat")):
        low = F.greatest(f"a.min_{bound}", f"b.min_{bound}")
        meet = meet & (low <= F.least(f"a.max_{bound}", f"b.max_{bound}")) & (bin_of(low, F.col("b._lvl")) == F.col(f"b.{axis}"))
    return a.join(b, [F.col(f"a.{c}") == F.col(f"b.{c}") for c in LEVEL_COLS]).where(meet)


def weighted_locations(points: DataFrame, keys: list[str] | tuple[str, ...] = (),
                       lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Collapse points to distinct ``(keys..., lon, lat)`` with a ``weight`` count.

    Counting queries join locations, not rows: a taxi stand that holds a tenth of
    all pickups becomes one row.  The aggregation runs partially on every
    partition before its shuffle, so a hot location never lands in one task.
    """
    return points.groupBy(*keys, lon, lat).agg(F.count(F.lit(1)).alias("weight"))


def listed_rectangles(zones: DataFrame, keys: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Collapse zone rows to distinct ``(keys..., rectangle)`` with a ``listed`` count.

    A rectangle listed twice counts each point twice, so its count is the
    point weight times ``listed``.  The bounds follow from the text.
    """
    return zones.groupBy(*keys, "rectangle").agg(
        F.first("min_lon").alias("min_lon"), F.first("min_lat").alias("min_lat"),
        F.first("max_lon").alias("max_lon"), F.first("max_lat").alias("max_lat"),
        F.count(F.lit(1)).alias("listed"),
    )
