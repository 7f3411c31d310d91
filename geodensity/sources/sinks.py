"""Writing results."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with headerless comma CSV.

    Text containing a comma is quoted, so rectangles come out quoted.  A sorted
    DataFrame is range-partitioned by Spark, and its part files are written in
    partition order, so reading the parts by name keeps the sort order.  Outer
    spaces are part of a text and are kept.
    """
    df.write.mode("overwrite").options(
        header=False, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with Parquet."""
    df.write.mode("overwrite").parquet(path)
