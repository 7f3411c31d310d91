"""Reference SQL (DuckDB) for the zone jobs in :mod:`geodensity.plans.zone_reports`.

Containment is a plain range join of every point row with every upright zone
row; nothing is collapsed or binned first.
"""

from geodensity.plans.sql_common import PAIRS, POINTS, UPRIGHT_ZONES, decoded_trips

HOT_ZONE_ANALYSIS_SQL = f"""
SELECT rectangle, count(*)::BIGINT AS count
FROM ({PAIRS}) GROUP BY rectangle ORDER BY rectangle
"""

HOT_ZONES_TIME_WINDOW_SQL = f"""
SELECT rectangle, count(*)::BIGINT AS count
FROM ({PAIRS})
WHERE ts >= TIMESTAMP '2009-02-01 00:00:00' AND ts < TIMESTAMP '2009-02-08 00:00:00'
GROUP BY rectangle ORDER BY rectangle
"""

TOP_ZONES_BY_MONTH_SQL = f"""
SELECT month, rank::INT AS rank, rectangle, count FROM (
  SELECT month, rectangle, count,
         row_number() OVER (PARTITION BY month ORDER BY count DESC, rectangle) AS rank
  FROM (SELECT strftime(ts, '%Y-%m') AS month, rectangle, count(*)::BIGINT AS count
        FROM ({PAIRS}) WHERE ts IS NOT NULL GROUP BY ALL)
) WHERE rank <= 10
"""

TOP_ZONES_SQL = f"""
SELECT rank::INT AS rank, rectangle, count FROM (
  SELECT rectangle, count, row_number() OVER (ORDER BY count DESC, rectangle) AS rank
  FROM (SELECT rectangle, count(*)::BIGINT AS count FROM ({PAIRS}) GROUP BY rectangle)
) WHERE rank <= 10 ORDER BY rank
"""

_DROPOFF_PAIRS = f"""
SELECT z.rectangle
FROM (SELECT * FROM ({decoded_trips('dropoff_point', 'dropoff_time')}) WHERE lon IS NOT NULL) p
JOIN ({UPRIGHT_ZONES}) z
  ON p.lon BETWEEN z.min_lon AND z.max_lon AND p.lat BETWEEN z.min_lat AND z.max_lat
"""

HOT_ZONES_DROPOFF_SQL = f"""
SELECT rectangle, count(*)::BIGINT AS count FROM ({_DROPOFF_PAIRS})
GROUP BY rectangle ORDER BY rectangle
"""

HOT_ZONES_DISTINCT_ZONES_SQL = f"""
SELECT z.rectangle, count(*)::BIGINT AS count
FROM (SELECT * FROM ({decoded_trips()}) WHERE lon IS NOT NULL) p
JOIN (SELECT DISTINCT rectangle, min_lon, min_lat, max_lon, max_lat FROM ({UPRIGHT_ZONES})) z
  ON p.lon BETWEEN z.min_lon AND z.max_lon AND p.lat BETWEEN z.min_lat AND z.max_lat
GROUP BY z.rectangle ORDER BY z.rectangle
"""

HOT_ZONES_BY_ZONE_FILE_SQL = f"""
SELECT zone_file, rectangle, count(*)::BIGINT AS count
FROM ({PAIRS}) GROUP BY zone_file, rectangle ORDER BY zone_file, rectangle
"""

EMPTY_ZONES_SQL = f"""
SELECT z.rectangle, count(*)::BIGINT AS listed
FROM ({UPRIGHT_ZONES}) z
WHERE NOT EXISTS (SELECT 1 FROM ({PAIRS}) p WHERE p.rectangle = z.rectangle)
GROUP BY z.rectangle
"""

ZONE_COVERAGE_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS valid_points,
       count(*) FILTER (WHERE covered)::BIGINT AS in_any_zone,
       count(*) FILTER (WHERE NOT covered)::BIGINT AS in_no_zone
FROM (
  SELECT EXISTS (SELECT 1 FROM ({UPRIGHT_ZONES}) z
                 WHERE p.lon BETWEEN z.min_lon AND z.max_lon
                   AND p.lat BETWEEN z.min_lat AND z.max_lat) AS covered
  FROM (SELECT * FROM ({decoded_trips()}) WHERE lon IS NOT NULL) p
)
"""

HOT_ZONES_BY_DAY_SQL = f"""
SELECT rectangle, CAST(ts AS DATE) AS pickup_date, count(*)::BIGINT AS count
FROM ({PAIRS}) WHERE ts IS NOT NULL GROUP BY ALL
"""

ZONE_HOUR_PROFILE_SQL = f"""
SELECT rectangle, hour(ts)::INT AS hour, count(*)::BIGINT AS count
FROM ({PAIRS}) WHERE ts IS NOT NULL GROUP BY ALL
"""

ZONE_EDGE_MATCHES_SQL = f"""
SELECT rectangle, on_edge, count FROM (
  SELECT rectangle,
         count(*) FILTER (WHERE lon = min_lon OR lon = max_lon
                                OR lat = min_lat OR lat = max_lat)::BIGINT AS on_edge,
         count(*)::BIGINT AS count
  FROM ({PAIRS}) GROUP BY rectangle
) WHERE on_edge > 0
"""

ZONE_POINT_PAIRS_SQL = f"""
SELECT zone_file, line_no, rectangle, src_file, src_line, lon, lat FROM ({PAIRS})
"""

POINTS_IN_RECTANGLE_SQL = f"""
SELECT src_file, src_line, pickup_point, lon, lat
FROM ({decoded_trips()})
WHERE lon BETWEEN -74.0::DOUBLE AND -73.97::DOUBLE AND lat BETWEEN 40.74::DOUBLE AND 40.77::DOUBLE
"""

HOT_ZONES_DEDUP_RIDES_SQL = f"""
WITH rides AS (
  SELECT DISTINCT vendor, pickup_time, dropoff_time, passengers, distance, pickup_point,
         dropoff_point, payment, fare, tip, total FROM trips
), pts AS (
  SELECT * FROM ({decoded_trips(source='rides')}) WHERE lon IS NOT NULL
)
SELECT z.rectangle, count(*)::BIGINT AS count
FROM pts p JOIN ({UPRIGHT_ZONES}) z
  ON p.lon BETWEEN z.min_lon AND z.max_lon AND p.lat BETWEEN z.min_lat AND z.max_lat
GROUP BY z.rectangle ORDER BY z.rectangle
"""

ZONE_TO_ZONE_FLOWS_SQL = f"""
WITH ends AS (
  SELECT p.lon AS p_lon, p.lat AS p_lat, d.lon AS d_lon, d.lat AS d_lat
  FROM (SELECT *, row_number() OVER () AS row_no FROM trips) t,
       LATERAL ({decoded_trips(source="(SELECT t.pickup_point, t.pickup_time)")}) p,
       LATERAL ({decoded_trips("dropoff_point", source="(SELECT t.dropoff_point, t.pickup_time)")}) d
  WHERE p.lon IS NOT NULL AND d.lon IS NOT NULL),
zone_of AS (
  SELECT lon, lat, arg_min(rectangle, ((max_lon - min_lon) * (max_lat - min_lat), rectangle)) AS zone
  FROM (SELECT p_lon AS lon, p_lat AS lat FROM ends UNION SELECT d_lon, d_lat FROM ends)
  JOIN (SELECT DISTINCT rectangle, min_lon, min_lat, max_lon, max_lat FROM ({UPRIGHT_ZONES}))
    ON lon BETWEEN min_lon AND max_lon AND lat BETWEEN min_lat AND max_lat
  GROUP BY lon, lat)
SELECT coalesce(a.zone, 'outside') AS from_zone, coalesce(b.zone, 'outside') AS to_zone, count(*)::BIGINT AS trips
FROM ends LEFT JOIN zone_of a ON a.lon = p_lon AND a.lat = p_lat LEFT JOIN zone_of b ON b.lon = d_lon AND b.lat = d_lat
GROUP BY ALL
"""

ZONE_OVERLAP_PAIRS_SQL = f"""
WITH z AS ({UPRIGHT_ZONES})
SELECT a.zone_file, a.line_no, a.rectangle, b.zone_file AS other_file, b.line_no AS other_line, b.rectangle AS other_rectangle,
       CASE WHEN a.min_lon = b.min_lon AND a.min_lat = b.min_lat AND a.max_lon = b.max_lon AND a.max_lat = b.max_lat
            THEN 'repeat' ELSE 'overlap' END AS kind,
       (least(a.max_lon, b.max_lon) - greatest(a.min_lon, b.min_lon))
         * (least(a.max_lat, b.max_lat) - greatest(a.min_lat, b.min_lat)) AS shared_area
FROM z a JOIN z b ON a.min_lon <= b.max_lon AND b.min_lon <= a.max_lon AND a.min_lat <= b.max_lat AND b.min_lat <= a.max_lat
  AND (a.zone_file, a.line_no, a.rectangle) < (b.zone_file, b.line_no, b.rectangle)
"""

NEAREST_ZONE_CENTRES_SQL = f"""
SELECT lon, lat, rank::INT AS rank, rectangle, distance
FROM (SELECT *, row_number() OVER (PARTITION BY lon, lat ORDER BY distance, rectangle) AS rank
      FROM (SELECT lon, lat, rectangle, round(sqrt((lon - cx) * (lon - cx) + (lat - cy) * (lat - cy)), 9) AS distance
            FROM (SELECT DISTINCT lon + 0 AS lon, lat + 0 AS lat FROM ({POINTS}))
            CROSS JOIN (SELECT DISTINCT rectangle, (min_lon + max_lon) / 2 AS cx, (min_lat + max_lat) / 2 AS cy
                        FROM ({UPRIGHT_ZONES}))))
WHERE rank <= 3
"""
