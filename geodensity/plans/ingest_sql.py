"""Reference SQL (DuckDB) for the jobs in :mod:`geodensity.plans.ingest_reports`."""

from geodensity.plans.sql_common import DECODED_ZONES, decoded_trips

_DECODED = decoded_trips()

TRIP_INGEST_SQL = f"""
SELECT src_file, src_line, any_value(received_at) AS received_at, any_value(ts) AS pickup_ts,
       any_value(lon) AS lon, any_value(lat) AS lat,
       bool_or(lon IS NOT NULL) AS point_ok, bool_or(ts IS NOT NULL) AS time_ok
FROM ({_DECODED}) GROUP BY src_file, src_line
"""

TRIP_QUARANTINE_SQL = f"""
SELECT src_file, src_line,
       any_value(CASE WHEN lon IS NULL AND ts IS NULL THEN 'bad_point_and_time'
                      WHEN lon IS NULL THEN 'bad_point' ELSE 'bad_time' END) AS reason,
       any_value(pickup_time) AS pickup_time, any_value(pickup_point) AS pickup_point
FROM ({_DECODED}) WHERE lon IS NULL OR ts IS NULL GROUP BY src_file, src_line
"""

ZONE_INGEST_SQL = f"""
SELECT zone_file, line_no, rectangle, min_lon, min_lat, max_lon, max_lat
FROM ({DECODED_ZONES}) WHERE zone_ok
"""

ZONE_QUARANTINE_SQL = f"""
SELECT zone_file, line_no, zone_line, reason FROM (
  SELECT zone_file, line_no, zone_line,
         CASE WHEN zone_line IS NULL THEN 'null'
              WHEN len(zp) <> 4 THEN 'bad_fields'
              WHEN NOT zone_ok THEN 'bad_number'
              WHEN min_lon > max_lon OR min_lat > max_lat THEN 'inverted' END AS reason
  FROM ({DECODED_ZONES})
) WHERE reason IS NOT NULL
"""

TRIP_LOAD_REPORT_SQL = f"""
SELECT src_file, count(*)::BIGINT AS lines, count(DISTINCT src_line)::BIGINT AS distinct_lines,
       (count(*) - count(DISTINCT src_line))::BIGINT AS reloaded,
       count(DISTINCT src_line) FILTER (WHERE lon IS NULL)::BIGINT AS bad_point,
       count(DISTINCT src_line) FILTER (WHERE ts IS NULL)::BIGINT AS bad_time,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM ({_DECODED}) GROUP BY src_file
"""

DEDUPE_TRIP_LINES_SQL = """
SELECT DISTINCT vendor, pickup_time, dropoff_time, passengers, distance, pickup_point,
       dropoff_point, payment, fare, tip, total, src_file, src_line, received_at
FROM trips
"""

_RIDE = ("vendor, pickup_time, dropoff_time, passengers, distance, pickup_point, dropoff_point, "
         "payment, fare, tip, total")

DEDUPE_RIDES_SQL = f"""
SELECT {_RIDE}, first_file, first_line, first_received, copies FROM (
  SELECT {_RIDE}, src_file AS first_file, src_line AS first_line, received_at AS first_received,
         row_number() OVER (PARTITION BY {_RIDE} ORDER BY received_at, src_file, src_line) AS rn,
         count(DISTINCT (src_file, src_line)) OVER (PARTITION BY {_RIDE})::BIGINT AS copies
  FROM trips
) WHERE rn = 1
"""

LATE_ARRIVALS_SQL = f"""
SELECT src_file, src_line, pickup_ts, received_at, delay_hours,
       CASE WHEN delay_hours > 0 THEN 'late' ELSE 'early' END AS kind
FROM (
  SELECT DISTINCT src_file, src_line, ts AS pickup_ts, received_at,
         (epoch_us(received_at) - epoch_us(ts)) / 3600000000.0 AS delay_hours
  FROM ({_DECODED}) WHERE ts IS NOT NULL
) WHERE delay_hours > 48 OR delay_hours < 0
"""

DAILY_PICKUP_TOTALS_SQL = f"""
SELECT CAST(ts AS DATE) AS pickup_date, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE lon IS NOT NULL)::BIGINT AS with_point,
       count(DISTINCT (src_file, src_line))::BIGINT AS distinct_lines
FROM ({_DECODED}) WHERE ts IS NOT NULL GROUP BY ALL
"""

TOP_PICKUP_POINTS_SQL = f"""
SELECT row_number() OVER (ORDER BY rows DESC, pickup_point)::INT AS rank, pickup_point, rows, lon, lat
FROM (SELECT pickup_point, count(*)::BIGINT AS rows, any_value(lon) AS lon, any_value(lat) AS lat
      FROM ({_DECODED}) WHERE lon IS NOT NULL GROUP BY pickup_point)
ORDER BY rows DESC, pickup_point LIMIT 20
"""
