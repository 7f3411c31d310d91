"""Shared pieces of the reference SQL the jobs are tested against.

The reference SQL states each job's result the plain way, for DuckDB over the
same tables registered as views (``trips``, ``zones``, ``grids``): decoding by
regular expression, containment as a range join, neighbourhoods as a band
self-join and ``W`` by enumeration.  It shares none of the shortcuts the Spark
jobs take, which is what makes it a useful check.
"""

# A plain decimal number, as in geodensity.functions.parse.NUMBER_PATTERN.
NUM_RE = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"
# A wall-clock time, as in geodensity.functions.parse.TIME_PATTERN.
TIME_RE = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?'"


def point_parts(col: str) -> str:
    return f"string_split(regexp_replace(translate({col}, '()', ''), ',+$', ''), ',')"


def number(expr: str) -> str:
    """The finite double value of a text, else NULL."""
    return (f"(CASE WHEN regexp_full_match(trim({expr}), {NUM_RE}) "
            f"AND isfinite(TRY_CAST(trim({expr}) AS DOUBLE)) "
            f"THEN TRY_CAST(trim({expr}) AS DOUBLE) END)")


def timestamp(expr: str) -> str:
    """The wall-clock timestamp of a text, else NULL."""
    return (f"(CASE WHEN regexp_full_match(trim({expr}), {TIME_RE}) "
            f"THEN TRY_CAST(trim({expr}) AS TIMESTAMP) END)")


def decoded_trips(point_col: str = "pickup_point", time_col: str = "pickup_time",
                  source: str = "trips") -> str:
    """A SELECT giving every row of ``source`` with lon, lat (NULL unless valid) and ts."""
    parts = point_parts(point_col)
    return f"""
SELECT t.*,
       CASE WHEN len(pp) = 2 AND {number('pp[1]')} IS NOT NULL AND {number('pp[2]')} IS NOT NULL
            THEN {number('pp[1]')} END AS lon,
       CASE WHEN len(pp) = 2 AND {number('pp[1]')} IS NOT NULL AND {number('pp[2]')} IS NOT NULL
            THEN {number('pp[2]')} END AS lat,
       {timestamp(time_col)} AS ts
FROM (SELECT *, {parts} AS pp FROM {source}) t
"""


DECODED_ZONES = f"""
SELECT z.*, rect AS rectangle,
       CASE WHEN ok THEN {number('zp[1]')} END AS min_lon,
       CASE WHEN ok THEN {number('zp[2]')} END AS min_lat,
       CASE WHEN ok THEN {number('zp[3]')} END AS max_lon,
       CASE WHEN ok THEN {number('zp[4]')} END AS max_lat,
       ok AS zone_ok
FROM (
  SELECT *,
         coalesce(len(zp) = 4 AND {number('zp[1]')} IS NOT NULL AND {number('zp[2]')} IS NOT NULL
                  AND {number('zp[3]')} IS NOT NULL AND {number('zp[4]')} IS NOT NULL, false) AS ok
  FROM (
    SELECT *, split_part(zone_line, chr(9), 1) AS rect,
           string_split(regexp_replace(split_part(zone_line, chr(9), 1), ',+$', ''), ',') AS zp
    FROM zones
  )
) z
"""

UPRIGHT_ZONES = f"""
SELECT * FROM ({DECODED_ZONES}) WHERE zone_ok AND min_lon <= max_lon AND min_lat <= max_lat
"""

POINTS = f"SELECT * FROM ({decoded_trips()}) WHERE lon IS NOT NULL"

PAIRS = f"""
SELECT z.zone_file, z.line_no, z.rectangle, z.min_lon, z.min_lat, z.max_lon, z.max_lat,
       p.src_file, p.src_line, p.lon, p.lat, p.ts
FROM ({POINTS}) p
JOIN ({UPRIGHT_ZONES}) z
  ON p.lon BETWEEN z.min_lon AND z.max_lon AND p.lat BETWEEN z.min_lat AND z.max_lat
"""
