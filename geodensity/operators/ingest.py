"""Landing raw trip and zone rows as typed tables, and tracing bad deliveries.

Trip lines are identified by ``(src_file, src_line)``; two rows with the same
pair are copies of one delivered line (a file loaded twice).  A *ride* is a set
of rows equal in all eleven source fields: a line loaded twice, or a ride sent
again in a later file, is still one ride.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geodensity.functions.parse import add_point, add_rectangle, add_time
from geodensity.sources.tables import TRIP_FIELDS

LINE_KEY = ["src_file", "src_line"]
DECODED = ["lon", "lat", "point_ok", "pickup_ts", "time_ok"]
ZONE_BOUNDS = ["min_lon", "min_lat", "max_lon", "max_lat"]


def with_pickup(trips: DataFrame, point_col: str = "pickup_point",
                time_col: str = "pickup_time", with_time: bool = True) -> DataFrame:
    """Add ``lon, lat, point_ok`` and ``pickup_ts, time_ok`` decoded from the raw text.

    ``point_col`` and ``time_col`` choose the fields, so the same decoder serves
    drop-offs.  Invalid values decode to null with the flag false.  With
    ``with_time=False`` the time is not decoded at all (the pinned decode
    below would otherwise keep it alive even when nothing reads it).
    """
    decoded = add_point(trips, point_col)
    if not with_time:
        return pin_columns(decoded, ["lon", "lat", "point_ok"])
    return pin_columns(add_time(decoded, time_col), DECODED)


def pin_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """``df`` with ``cols`` computed once, below every later filter.

    Decoding a point or time takes regular expressions.  Spark infers
    not-null filters from later joins and comparisons and pushes them towards
    the scan, rewriting them in terms of the expressions that define a column,
    so each pushed filter would run the regular expressions again.  Passing the
    columns through a one-element ``explode`` stops that: filters on a
    generator's output stay above it, and the decode runs once per row.
    """
    rest = [c for c in df.columns if c not in cols]
    packed = F.explode(F.array(F.struct(*cols))).alias("_pinned")
    return df.select(*rest, packed).select(*rest, *(F.col("_pinned." + c).alias(c) for c in cols))


def _enforce(df: DataFrame, ok: Column, on_error: str, what: str) -> DataFrame:
    if on_error == "drop":
        return df.where(ok)
    if on_error == "fail":
        return df.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(F.lit(f"unreadable {what}"))))
    raise ValueError("on_error must be 'drop' or 'fail'")


def valid_points(trips: DataFrame, *, need_time: bool = False, on_error: str = "drop",
                 point_col: str = "pickup_point", time_col: str = "pickup_time") -> DataFrame:
    """Trip rows with a usable point (and time, if ``need_time``), repeats kept.

    ``on_error='drop'`` skips unreadable rows; ``'fail'`` fails the job on the
    first one.
    """
    decoded = with_pickup(trips, point_col, time_col, with_time=need_time)
    ok = F.col("point_ok") & F.col("time_ok") if need_time else F.col("point_ok")
    return _enforce(decoded, ok, on_error, "trip line")


def usable_lines(trips: DataFrame, *, need_point: bool = True, need_time: bool = False) -> DataFrame:
    """One decoded row per delivered line with a usable point and/or time.

    Rows sharing a line key are identical copies, so filtering before the
    de-duplication gives the same rows and shuffles only the usable ones.
    """
    d = with_pickup(trips, with_time=need_time)
    ok = F.lit(True)
    if need_point:
        ok = ok & F.col("point_ok")
    if need_time:
        ok = ok & F.col("time_ok")
    return d.where(ok).dropDuplicates(LINE_KEY)


def trip_table(trips: DataFrame) -> DataFrame:
    """The typed trip table: one row per delivered line.

    Columns ``src_file, src_line, received_at, pickup_ts, lon, lat, point_ok,
    time_ok``.  Copies of a line collapse to one row; a ride resent in another
    file keeps a row per line.  Lines with a bad point or time are kept with
    their flags, so the table stays a complete record of what arrived.
    """
    return (
        with_pickup(trips)
        .select(*LINE_KEY, "received_at", "pickup_ts", "lon", "lat", "point_ok", "time_ok")
        .dropDuplicates(LINE_KEY)
    )


def quarantine_select(decoded: DataFrame) -> DataFrame:
    """The quarantine columns of decoded rows with a bad point or time.

    ``src_file, src_line, reason, pickup_time, pickup_point`` (plus ``arrival``
    when present); reasons are ``bad_point``, ``bad_time`` and
    ``bad_point_and_time``, and the raw texts are unchanged.
    """
    reason = (
        F.when(~F.col("point_ok") & ~F.col("time_ok"), F.lit("bad_point_and_time"))
        .when(~F.col("point_ok"), F.lit("bad_point"))
        .when(~F.col("time_ok"), F.lit("bad_time"))
    )
    extra = ["arrival"] if "arrival" in decoded.columns else []
    return decoded.select(*LINE_KEY, reason.alias("reason"), "pickup_time", "pickup_point", *extra)


def trip_quarantine_rows(trips: DataFrame) -> DataFrame:
    """Every row (copies included) whose point or time cannot be read."""
    d = with_pickup(trips)
    return quarantine_select(d.where(~F.col("point_ok") | ~F.col("time_ok")))


def trip_quarantine(trips: DataFrame) -> DataFrame:
    """Every delivered line whose point or time cannot be read, with the reason.

    Columns ``src_file, src_line, reason, pickup_time, pickup_point``; one row
    per delivered line.
    """
    return trip_quarantine_rows(trips).dropDuplicates(LINE_KEY)


def with_rectangle(zones: DataFrame) -> DataFrame:
    """Add ``rectangle``, the four bounds, ``zone_ok`` and ``reason`` to zone rows."""
    return add_rectangle(zones, "zone_line")


def zone_table(zones: DataFrame) -> DataFrame:
    """The typed zone table: one row per zone line with a readable rectangle.

    Columns ``zone_file, line_no, rectangle, min_lon, min_lat, max_lon,
    max_lat``.  Repeated lines stay separate rows, the rectangle text is kept
    exactly as written and inverted bounds stay inverted.
    """
    return with_rectangle(zones).where("zone_ok").select(
        "zone_file", "line_no", "rectangle", *ZONE_BOUNDS)


def upright_zones(zones: DataFrame, on_error: str = "drop") -> DataFrame:
    """Zone rows that can contain a point: readable, with min <= max on both axes.

    Inverted rectangles contain nothing and are always left out.  Unreadable
    lines are skipped under ``on_error='drop'`` and fail the job under
    ``'fail'``.
    """
    d = _enforce(with_rectangle(zones), F.col("zone_ok"), on_error, "zone line")
    return d.where(F.col("reason").isNull()).select(
        "zone_file", "line_no", "rectangle", *ZONE_BOUNDS)


def zone_quarantine(zones: DataFrame) -> DataFrame:
    """Every zone line that matches nothing: null, unreadable or inverted.

    Columns ``zone_file, line_no, zone_line, reason``.  Zero-area rectangles are
    valid and not listed.
    """
    return with_rectangle(zones).where(F.col("reason").isNotNull()).select(
        "zone_file", "line_no", "zone_line", "reason")


def dedupe_lines(trips: DataFrame) -> DataFrame:
    """One row per delivered line: copies of a file line collapse, resends stay."""
    return trips.dropDuplicates(LINE_KEY)


def dedupe_rides(trips: DataFrame) -> DataFrame:
    """One row per ride, with its first delivery and its number of copies.

    Rows equal in all eleven source fields (null equal to null) are one ride.
    ``first_file, first_line, first_received`` come from the earliest
    ``received_at``, ties by file then line; ``copies`` counts distinct lines.
    The aggregation is partial on every partition, so a ride with many copies
    never gathers its rows in one task.
    """
    first = F.min(F.struct("received_at", "src_file", "src_line")).alias("first")
    return (
        trips.groupBy(*TRIP_FIELDS)
        .agg(first, F.count_distinct("src_file", "src_line").alias("copies"))
        .select(*TRIP_FIELDS,
                F.col("first.src_file").alias("first_file"),
                F.col("first.src_line").alias("first_line"),
                F.col("first.received_at").alias("first_received"),
                "copies")
    )


def ride_points(trips: DataFrame, *, need_time: bool = False) -> DataFrame:
    """One decoded row per ride (see :func:`dedupe_rides`), usable point required."""
    rides = trips.select(*TRIP_FIELDS).distinct()
    return valid_points(rides, need_time=need_time)


def late_arrivals(trips: DataFrame, max_delay_hours: float = 48.0) -> DataFrame:
    """Delivered lines that arrived more than ``max_delay_hours`` late, or early.

    ``delay_hours`` is ``received_at - pickup_ts`` in wall-clock hours; ``kind``
    is ``'late'`` when positive and ``'early'`` when the line arrived before its
    own pickup time (a meter clock error).
    """
    t = usable_lines(trips, need_point=False, need_time=True)
    delay = F.timestamp_diff("MICROSECOND", F.col("pickup_ts"), F.col("received_at")) / F.lit(3.6e9)
    return (
        t.withColumn("delay_hours", delay.cast("double"))
        .where((F.col("delay_hours") > max_delay_hours) | (F.col("delay_hours") < 0))
        .select(*LINE_KEY, "pickup_ts", "received_at", "delay_hours",
                F.when(F.col("delay_hours") > 0, F.lit("late")).otherwise(F.lit("early")).alias("kind"))
    )


def load_report(trips: DataFrame) -> DataFrame:
    """Per delivered file: lines, reloads, unreadable lines and arrival span."""
    d = with_pickup(trips)
    per_line = d.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.any_value("point_ok").alias("point_ok"),
        F.any_value("time_ok").alias("time_ok"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return per_line.groupBy("src_file").agg(
        F.sum("n").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        (F.sum("n") - F.count(F.lit(1))).alias("reloaded"),
        F.count_if(~F.col("point_ok")).alias("bad_point"),
        F.count_if(~F.col("time_ok")).alias("bad_time"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )
