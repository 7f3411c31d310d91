"""Reference SQL (DuckDB) for the jobs in :mod:`geodensity.plans.hot_spot_reports`.

Trends compare all pairs of days, empty ones included, and every zoom level counts the points anew.
"""

from geodensity.plans.cell_sql import CELLS
from geodensity.plans.sql_common import POINTS

PLACE_TRENDS_SQL = f"""
WITH daily AS (
  SELECT x, y, date_diff('day', DATE '2009-01-01', ts::DATE) AS day, count(*) AS c FROM ({CELLS})
  WHERE ts >= '2009-01-01' AND ts < '2009-04-01' AND x BETWEEN -7450 AND -7370 AND y BETWEEN 4050 AND 4090 GROUP BY ALL),
places AS (SELECT x, y, sum(c)::BIGINT AS total FROM daily GROUP BY ALL),
series AS (
  SELECT x, y, day, coalesce(c, 0) AS c
  FROM places CROSS JOIN (SELECT unnest(range(90)) AS day) LEFT JOIN daily USING (x, y, day)),
rises AS (
  SELECT a.x, a.y, sum(sign(b.c - a.c))::BIGINT AS s
  FROM series a JOIN series b ON a.x = b.x AND a.y = b.y AND a.day < b.day GROUP BY ALL),
ties AS (
  SELECT x, y, (90 * 89 * 185 - sum(g * (g - 1) * (2 * g + 5))) / 18 AS v
  FROM (SELECT x, y, c, count(*) AS g FROM series GROUP BY ALL) GROUP BY x, y)
SELECT *, CASE WHEN z_score >= 1.96 THEN 'rising' WHEN z_score <= -1.96 THEN 'falling' ELSE 'steady' END AS trend
FROM (SELECT x, y, total, s, CASE WHEN v = 0 THEN 0 ELSE (s - sign(s)) / sqrt(v) END AS z_score
      FROM places JOIN rises USING (x, y) JOIN ties USING (x, y))
"""

HEATMAP_TILES_SQL = f"""
SELECT zoom::INT AS zoom, floor(pow(2, zoom) * (lon + 180) / 360)::INT AS tile_x,
       floor(pow(2, zoom) * (1 - asinh(tan(radians(lat))) / pi()) / 2)::INT AS tile_y, count(*)::BIGINT AS pickups
FROM ({POINTS}) CROSS JOIN (SELECT unnest(range(17)) AS zoom)
WHERE lon >= -180 AND lon < 180 AND lat BETWEEN -85.05 AND 85.05 GROUP BY ALL
"""
