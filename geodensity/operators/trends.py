"""How places develop over a range of days: the Mann-Kendall test for trends, and patterns of hot days.

The test counts, over all pairs of days, how often the later one has more events.  It
assumes no distribution and a few extreme days hardly move it.  Series are sparse: only days with
events are stored, and the empty ones enter through their number.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, v: total + v)


def trends(daily: DataFrame, keys: list[str], n_days: int, least_z: float = 1.96) -> DataFrame:
    """``keys..., total, s, z_score, trend`` for each key with events.

    ``daily`` has one row per key and day with events: ``keys..., day`` (0 to ``n_days - 1``) and
    ``count``.  ``s`` is the number of day pairs that rise less those that fall, ``z_score`` is ``s`` in
    standard deviations, corrected for ties and continuity, and ``trend`` is rising, falling or steady.
    A key's series has at most ``n_days`` entries, so it fits in one row.
    """
    series = daily.groupBy(*keys).agg(
        F.sum("count").alias("total"), F.sort_array(F.collect_list(F.struct(F.col("day").cast("long").alias("day"), "count"))).alias("days"))
    days, empty = F.col("days"), F.lit(n_days) - F.size("days")

    def against_empty(day: Column, i: Column) -> Column:
        # it rises from each empty day before it, and each one after it falls from it
        before = day["day"] - i
        return 2 * before - empty

    def against_later(day: Column, i: Column) -> Column:
        return _total(F.transform(F.slice(days, i + 2, n_days), lambda later: F.signum(later["count"] - day["count"]).cast("long")))

    def tied(n: Column) -> Column:
        return (n - 1) * (2 * n + 5)

    equal = F.transform(days, lambda day: tied(F.size(F.filter(days, lambda other: other["count"] == day["count"])).cast("long")))
    pairs = float(n_days * (n_days - 1) * (2 * n_days + 5))
    scored = series.select(
        *keys, "total", (_total(F.transform(days, against_empty)) + _total(F.transform(days, against_later))).alias("s"),
        ((F.lit(pairs) - _total(equal) - empty.cast("long") * tied(empty.cast("long"))) / 18).alias("_v"))
    z = F.when(F.col("_v") <= 0, 0.0).otherwise((F.col("s") - F.signum("s")) / F.sqrt("_v"))
    return scored.select(*keys, "total", "s", z.alias("z_score")).withColumn("trend", F.when(
        F.col("z_score") >= least_z, "rising").when(F.col("z_score") <= -least_z, "falling").otherwise("steady"))


def hot_spot_patterns(hot: DataFrame, trend: DataFrame, keys: list[str], n_days: int, steady_share: float = 0.9) -> DataFrame:
    """``keys..., hot_days, trend, pattern`` for each key that was hot on some day.

    ``hot`` has one row per key and hot ``day`` (0 to ``n_days - 1``), and ``trend`` the output of
    :func:`trends`.  Keys that were hot on at least ``steady_share`` of all days are intensifying, diminishing or
    persistent, or historical if the last day was not hot.  Of the others, those hot on the last day are new if
    their hot days are one unbroken run, else sporadic; the rest are past.
    """
    spans = hot.groupBy(*keys).agg(F.count(F.lit(1)).alias("hot_days"), F.min("day").alias("_first"), F.max("day").alias("_last"))
    known = spans.join(trend.select(*keys, "trend"), keys, "left").withColumn("trend", F.coalesce("trend", F.lit("steady")))
    now, often = F.col("_last") == n_days - 1, F.col("hot_days") >= math.ceil(steady_share * n_days - 1e-9)
    pattern = (
        F.when(often & ~now, "historical")
        .when(often & (F.col("trend") == "rising"), "intensifying").when(often & (F.col("trend") == "falling"), "diminishing")
        .when(often, "persistent")
        .when(now & (F.col("_last") - F.col("_first") + 1 == F.col("hot_days")), "new").when(now, "sporadic").otherwise("past"))
    return known.select(*keys, "hot_days", "trend", pattern.alias("pattern"))
