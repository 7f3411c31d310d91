"""Which scores stay significant when very many are tested at once.

Of 100,000 cells without any pattern, 5,000 have a score that chance alone gives to one in
twenty.  The procedure of Benjamini and Hochberg (1995) bounds the share of such cells among
those reported.  It needs each score's rank among all, which :func:`running_total` gives
without bringing the scores to one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geodensity.functions.lineage import stored


def two_sided_p(z: Column) -> Column:
    """The probability that a standard normal variable is at least ``|z|`` away from 0.

    Below 2 it is one less a power series, from there on a continued fraction, which keeps
    its relative precision however small the probability is.
    """
    x = F.abs(z) / math.sqrt(2)
    terms = F.array(*[F.lit((-1.0) ** n / (math.factorial(n) * (2 * n + 1))) for n in range(40, -1, -1)])
    series = F.aggregate(terms, F.lit(0.0), lambda total, term: total * x * x + term) * x * (2 / math.sqrt(math.pi))
    halves = F.array(*[F.lit(n / 2) for n in range(120, 0, -1)])
    fraction = F.exp(-x * x) / math.sqrt(math.pi) / F.aggregate(halves, x, lambda below, half: x + half / below)
    return F.when(x < 1.4, 1.0 - series).otherwise(fraction)


def running_total(rows: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """``rows`` with the total of ``value`` up to each row, by ascending ``order``, which must be unique.

    Each task adds up a range of ``order``; the totals of the ranges before it, one number for each task, are added.
    """
    dealt = stored(rows.repartitionByRange(order).withColumn("_range", F.spark_partition_id()))
    upto = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("_range").agg(F.sum(value).alias("_sum")).select(
        "_range", F.coalesce(F.sum("_sum").over(upto), F.lit(0)).alias("_before"))
    within = F.sum(value).over(Window.partitionBy("_range").orderBy(order))
    return dealt.withColumn(name, within).join(F.broadcast(before), "_range").withColumn(
        name, F.col(name) + F.col("_before")).drop("_range", "_before")


def discoveries(scores: DataFrame, n_tests: int, rate: float, score: str = "g_score") -> DataFrame:
    """The rows of ``scores`` that are significant at a false discovery rate of ``rate``.

    ``scores`` must hold all ``n_tests`` rows tested.  Rows with equal probability are all in or all out.
    """
    sizes = scores.groupBy(F.abs(score).alias("size")).agg(F.count(F.lit(1)).alias("n")).withColumn("p", two_sided_p(F.col("size")))
    by_p = sizes.where(F.col("p") <= rate).groupBy("p").agg(F.sum("n").alias("n"), F.min("size").alias("size"))
    ranked = running_total(by_p, "p", "n", "rank")
    least = ranked.where(F.col("p") <= F.col("rank") * rate / n_tests).agg(F.min("size")).scalar()
    return scores.where(F.abs(score) >= least)
