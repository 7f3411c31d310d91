"""Decoders for raw trip and zone text.

Every decoder is built from Spark's built-in functions, so it runs inside
whole-stage codegen and never leaves the JVM.  Decoders add the typed value
together with a validity flag; callers decide whether a bad row is dropped,
quarantined or fails the job.

Each decoder matches one anchored pattern per text and reads its numbers from
the pattern's groups, and each intermediate is referenced at most twice.
Catalyst inlines intermediates into pushed-down filters, so keeping the
references few keeps the generated code small and the per-row work low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  NaN, Infinity, hex floats and Java type
# suffixes such as "1d" are not numbers here.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A wall-clock time: YYYY-MM-DD, optionally followed by a space or 'T' and
# HH:MM:SS with an optional fraction of a second.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"

_INF = float("inf")

# The same number without capturing groups, for embedding in larger patterns.
_NUM = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# Two numbers separated by a comma, spaces allowed around each, trailing commas
# allowed: a point text once its parentheses are removed.
POINT_FIELDS_PATTERN = rf"^ *({_NUM}) *, *({_NUM}) *,*$"

# Four such numbers: a rectangle text.
RECTANGLE_FIELDS_PATTERN = rf"^ *({_NUM}) *, *({_NUM}) *, *({_NUM}) *, *({_NUM}) *,*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _all_finite(*values: Column) -> Column:
    """True when every value is a finite double; false when any is null or infinite.

    Halving keeps the sum of two maximal doubles finite, and each value is
    referenced once, which keeps the plan small after Catalyst inlines it.
    """
    total = None
    for v in values:
        term = F.abs(v) * F.lit(1.0 / len(values))
        total = term if total is None else total + term
    return F.coalesce(total < F.lit(_INF), F.lit(False))


def rectangle_text(zone_line: str | Column) -> Column:
    """The rectangle of a zone line: the text before its first tab, unchanged."""
    return F.substring_index(_col(zone_line), "\t", 1)


def add_point(df: DataFrame, point_col: str, lon: str = "lon", lat: str = "lat",
              ok: str = "point_ok") -> DataFrame:
    """Add ``lon, lat`` and the flag ``ok`` decoded from a point text.

    Every ``(`` and ``)`` is removed and trailing commas are ignored; the rest
    must be exactly two comma-separated fields, each a finite number with
    optional surrounding spaces.  ``lon`` and ``lat`` are null unless valid.
    Null text is invalid.
    """
    text = F.translate(F.col(point_col), "()", "")
    df = df.withColumns({
        "_p0": F.regexp_extract(text, POINT_FIELDS_PATTERN, 1).try_cast("double"),
        "_p1": F.regexp_extract(text, POINT_FIELDS_PATTERN, 2).try_cast("double"),
    })
    df = df.withColumn(ok, _all_finite(F.col("_p0"), F.col("_p1")))
    return df.withColumns({lon: F.when(F.col(ok), F.col("_p0")),
                           lat: F.when(F.col(ok), F.col("_p1"))}).drop("_p0", "_p1")


def add_time(df: DataFrame, time_col: str, ts: str = "pickup_ts", ok: str = "time_ok") -> DataFrame:
    """Add the TIMESTAMP_NTZ ``ts`` and the flag ``ok`` decoded from a time text.

    Accepted: surrounding spaces, ``YYYY-MM-DD HH:MM:SS`` with a space or ``T``,
    an optional fraction of a second, or a bare date meaning midnight.  The cast
    rejects impossible dates and hours; 12-hour forms and anything else fail
    the pattern.
    """
    t = F.trim(F.col(time_col))
    df = df.withColumn(ts, F.when(t.rlike(TIME_PATTERN), t.try_cast("timestamp_ntz")))
    return df.withColumn(ok, F.col(ts).isNotNull())


BOUND_NAMES = ("min_lon", "min_lat", "max_lon", "max_lat")


def add_rectangle(df: DataFrame, line_col: str = "zone_line") -> DataFrame:
    """Add ``rectangle``, the four bounds in written order, ``zone_ok`` and ``reason``.

    ``rectangle`` is the text before the first tab, exactly as written.  It is
    valid when, trailing commas ignored, it has exactly four comma-separated
    fields that are finite numbers (spaces around them allowed).  The bounds are
    null unless valid and are never reordered.  ``reason`` is null for a usable
    rectangle, else ``'null'``, ``'bad_fields'`` (not four fields),
    ``'bad_number'`` or ``'inverted'`` (a min above its max; such a rectangle
    contains nothing).
    """
    rect = rectangle_text(F.col(line_col))
    df = df.withColumns({"rectangle": rect, **{
        f"_z{i}": F.regexp_extract(rect, RECTANGLE_FIELDS_PATTERN, i + 1).try_cast("double")
        for i in range(4)}})
    df = df.withColumn("zone_ok", _all_finite(*(F.col(f"_z{i}") for i in range(4))))
    df = df.withColumns({name: F.when(F.col("zone_ok"), F.col(f"_z{i}"))
                         for i, name in enumerate(BOUND_NAMES)})
    fields = F.size(F.split(F.regexp_replace(F.col("rectangle"), ",+$", ""), ",", -1))
    inverted = (F.col("min_lon") > F.col("max_lon")) | (F.col("min_lat") > F.col("max_lat"))
    reason = (
        F.when(F.col(line_col).isNull(), F.lit("null"))
        .when(fields != 4, F.lit("bad_fields"))
        .when(~F.col("zone_ok"), F.lit("bad_number"))
        .when(inverted, F.lit("inverted"))
    )
    return df.withColumn("reason", reason).drop("_z0", "_z1", "_z2", "_z3")


def int_index(value: Column, what: str) -> Column:
    """Narrow a BIGINT cell index to INT, failing the job if it does not fit."""
    return F.when(
        (value < F.lit(-(2**31))) | (value > F.lit(2**31 - 1)),
        F.raise_error(F.lit(f"{what} index outside the INT range")),
    ).otherwise(value.cast("int"))
