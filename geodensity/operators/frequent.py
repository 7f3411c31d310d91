"""Items that hold a given share of all rows.

A sketch of fixed size names the few items that can be that frequent, and only these are
counted exactly.  No table of all distinct items is built or shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_ERROR = 3.5
"""A sketch that tracks ``n`` items errs by at most this many nths of the rows."""


def heavy_hitters(df: DataFrame, column: str, support: float) -> DataFrame:
    """``column, count, total``: the items with at least ``support * total`` rows, and how many they have.

    Null is no item, but its rows count towards ``total``.  Half of ``support`` is the error that the
    sketch may make, so it cannot miss such an item.
    """
    if not 0 < support <= 1:
        raise ValueError("support must be above 0 and at most 1")
    tracked = math.ceil(SKETCH_ERROR / (support / 2))
    # with that error, at most so many items can look frequent; null may be one more
    most = math.ceil(2 / support) + 1
    sketch = df.agg(F.expr(f"approx_top_k(`{column}`, {most}, {max(tracked, most)})").alias("items"), F.count(F.lit(1)).alias("total"))
    candidates = sketch.select(F.explode("items.item").alias(column), "total")
    counted = df.select(column).join(F.broadcast(candidates), column).groupBy(column, "total").agg(F.count(F.lit(1)).alias("count"))
    return counted.where(F.col("count") >= support * F.col("total")).select(column, "count", "total")
