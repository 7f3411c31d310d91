"""Reference SQL (DuckDB) for the cell jobs in :mod:`geodensity.plans.cell_reports`.

Written the plain way: neighbours by a band self-join, ``W`` by enumerating
the 27 offsets, moments with the two-pass formula.  The default grid is
x -7450..-7370, y 4050..4090, z 1..31, n = 102951.
"""

from geodensity.plans.sql_common import decoded_trips

_IN_GRID = "{x} BETWEEN -7450 AND -7370 AND {y} BETWEEN 4050 AND 4090 AND {z} BETWEEN 1 AND 31"


def _in_grid(p: str = "") -> str:
    return _IN_GRID.format(x=p + "x", y=p + "y", z=p + "z")


def _cells(source: str = "trips", point_col: str = "pickup_point", time_col: str = "pickup_time",
           z: str = "dayofmonth(ts)") -> str:
    """Every row of ``source`` with a valid point and time, with its cell."""
    return f"""
SELECT *, floor(lon / 0.01::DOUBLE)::INT AS x, floor(lat / 0.01::DOUBLE)::INT AS y, {z}::INT AS z
FROM ({decoded_trips(point_col, time_col, source)}) WHERE lon IS NOT NULL AND ts IS NOT NULL
"""


CELLS = _cells()

CELL_COUNTS_SQL = f"SELECT x, y, z, count(*)::BIGINT AS count FROM ({CELLS}) GROUP BY x, y, z"

CELLS_IN_EXTENT_SQL = f"SELECT * FROM ({CELL_COUNTS_SQL}) WHERE {_in_grid()}"

ASSIGN_CELLS_SQL = f"""
SELECT src_file, src_line, any_value(x) AS x, any_value(y) AS y, any_value(z) AS z
FROM ({CELLS}) GROUP BY src_file, src_line
"""

PICKUP_DAY_BUCKETS_SQL = f"""
SELECT src_file, src_line, any_value(dayofmonth(ts))::INT AS day_of_month,
       any_value(dayofyear(ts))::INT AS day_of_year
FROM ({decoded_trips()}) WHERE ts IS NOT NULL GROUP BY src_file, src_line
"""

GRID_MOMENTS_SQL = f"""
SELECT 102951::BIGINT AS n_cells, count(*)::BIGINT AS n_occupied,
       coalesce(sum(count), 0)::BIGINT AS total,
       coalesce(sum(count), 0)::DOUBLE / 102951 AS mean,
       coalesce(sqrt(sum(count::DOUBLE * count) / 102951 - pow(sum(count)::DOUBLE / 102951, 2)), 0)
         AS stddev
FROM ({CELL_COUNTS_SQL})
"""

NEIGHBOR_CELL_PAIRS_SQL = f"""
SELECT a.x, a.y, a.z, b.x AS nx, b.y AS ny, b.z AS nz, b.count AS neighbor_count
FROM ({CELL_COUNTS_SQL}) a JOIN ({CELL_COUNTS_SQL}) b
  ON b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1
 AND b.z BETWEEN a.z - 1 AND a.z + 1
WHERE {_in_grid('b.')}
"""


DEFAULT_BOUNDS = "-7450 AS lo_x, -7370 AS hi_x, 4050 AS lo_y, 4090 AS hi_y, 1 AS lo_z, 31 AS hi_z, 102951 AS n"


def _scores(counts: str, keys: tuple[str, ...] = (), bounds: str = DEFAULT_BOUNDS) -> str:
    """keys, x, y, z, count, weight, neighbor_sum and g_score of every row of ``counts``.

    ``counts`` has ``keys..., x, y, z, count``; ``bounds`` gives the grid as
    columns ``lo_x, hi_x, lo_y, hi_y, lo_z, hi_z, n`` (constants, or columns of
    ``counts`` when every key has its own grid).
    """
    k = "".join(f"{c}, " for c in keys)
    ck = "".join(f"c.{c}, " for c in keys)
    on = "".join(f" AND a.{c} = b.{c}" for c in keys)

    def on_c(t: str) -> str:
        return "".join(f" AND c.{c} = {t}.{c}" for c in keys)

    return f"""
WITH c AS (SELECT *, {bounds} FROM ({counts})),
m AS (
  SELECT {k}sum(count)::DOUBLE / any_value(n) AS mean,
         sqrt(sum(count::DOUBLE * count) / any_value(n) - pow(sum(count)::DOUBLE / any_value(n), 2)) AS s
  FROM c GROUP BY ALL
),
w AS (
  SELECT {ck}c.x, c.y, c.z, count(*) AS weight
  FROM c, range(-1, 2) dx(d1), range(-1, 2) dy(d2), range(-1, 2) dz(d3)
  WHERE c.x + d1 BETWEEN c.lo_x AND c.hi_x AND c.y + d2 BETWEEN c.lo_y AND c.hi_y
    AND c.z + d3 BETWEEN c.lo_z AND c.hi_z
  GROUP BY ALL
),
l AS (
  SELECT {"".join(f"a.{c}, " for c in keys)}a.x, a.y, a.z, sum(b.count) AS neighbor_sum
  FROM c a JOIN c b
    ON b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1
   AND b.z BETWEEN a.z - 1 AND a.z + 1{on}
  WHERE b.x BETWEEN b.lo_x AND b.hi_x AND b.y BETWEEN b.lo_y AND b.hi_y AND b.z BETWEEN b.lo_z AND b.hi_z
  GROUP BY ALL
)
SELECT {ck}c.x, c.y, c.z, c.count,
       coalesce(w.weight, 0)::BIGINT AS weight,
       coalesce(l.neighbor_sum, 0)::BIGINT AS neighbor_sum,
       CASE WHEN m.s = 0 OR c.n::DOUBLE * coalesce(w.weight, 0) - pow(coalesce(w.weight, 0), 2) <= 0
            THEN 0.0
            ELSE (coalesce(l.neighbor_sum, 0) - m.mean * coalesce(w.weight, 0))
                 / (m.s * sqrt((c.n::DOUBLE * coalesce(w.weight, 0) - pow(coalesce(w.weight, 0), 2))
                               / (c.n - 1)))
       END AS g_score
FROM c JOIN m ON true{on_c('m')}
LEFT JOIN w ON c.x = w.x AND c.y = w.y AND c.z = w.z{on_c('w')}
LEFT JOIN l ON c.x = l.x AND c.y = l.y AND c.z = l.z{on_c('l')}
"""


SCORES = _scores(CELL_COUNTS_SQL)

NEIGHBORHOOD_SUMS_SQL = f"SELECT x, y, z, count, weight, neighbor_sum FROM ({SCORES})"

GI_STAR_SCORES_SQL = f"SELECT x, y, z, count, g_score FROM ({SCORES})"


def _top(scores: str, cols: str = "x, y, z, g_score", k: int = 50, desc: bool = True) -> str:
    order = "g_score DESC" if desc else "g_score"
    return f"SELECT {cols} FROM ({scores}) ORDER BY {order}, x, y, z LIMIT {k}"


HOT_CELL_ANALYSIS_SQL = _top(SCORES, "x, y, z")

HOT_CELL_ANALYSIS_WITH_SCORES_SQL = _top(SCORES)

COLD_CELLS_SQL = _top(SCORES, desc=False)

HOT_CELLS_IN_EXTENT_SQL = _top(_scores(CELLS_IN_EXTENT_SQL),
                               "x, y, z, count, g_score")

HOT_CELLS_TIME_WINDOW_SQL = _top(_scores(
    f"""SELECT x, y, z, count(*)::BIGINT AS count FROM ({CELLS})
        WHERE ts >= TIMESTAMP '2009-01-10 00:00:00' AND ts < TIMESTAMP '2009-01-20 00:00:00'
        GROUP BY x, y, z"""))

HOT_CELLS_DAY_OF_YEAR_SQL = _top(_scores(
    f"SELECT x, y, z, count(*)::BIGINT AS count FROM ({_cells(z='dayofyear(ts)')}) GROUP BY x, y, z",
    bounds=DEFAULT_BOUNDS.replace("31 AS hi_z", "366 AS hi_z").replace("102951", str(81 * 41 * 366))))

HOT_CELLS_DROPOFF_SQL = _top(_scores(
    f"""SELECT x, y, z, count(*)::BIGINT AS count
        FROM ({_cells(point_col='dropoff_point', time_col='dropoff_time')}) GROUP BY x, y, z"""))

HOT_CELLS_DEDUP_RIDES_SQL = "WITH rides AS (SELECT DISTINCT vendor, pickup_time, dropoff_time, " \
    "passengers, distance, pickup_point, dropoff_point, payment, fare, tip, total FROM trips) " + \
    _top(_scores(f"SELECT x, y, z, count(*)::BIGINT AS count FROM ({_cells(source='rides')}) "
                 "GROUP BY x, y, z"))

GI_STAR_FULL_GRID_SQL = f"""
WITH grid AS (
  SELECT x::INT AS x, y::INT AS y, z::INT AS z
  FROM range(-7450, -7369) rx(x), range(4050, 4091) ry(y), range(1, 32) rz(z)
),
m AS (
  SELECT sum(count)::DOUBLE / 102951 AS mean,
         sqrt(sum(count::DOUBLE * count) / 102951 - pow(sum(count)::DOUBLE / 102951, 2)) AS s
  FROM ({CELL_COUNTS_SQL})
),
l AS (
  SELECT g.x, g.y, g.z, coalesce(sum(b.count), 0) AS neighbor_sum
  FROM grid g LEFT JOIN ({CELLS_IN_EXTENT_SQL}) b
    ON b.x BETWEEN g.x - 1 AND g.x + 1 AND b.y BETWEEN g.y - 1 AND g.y + 1
   AND b.z BETWEEN g.z - 1 AND g.z + 1
  GROUP BY g.x, g.y, g.z
),
w AS (
  SELECT x, y, z,
         ((least(x + 1, -7370) - greatest(x - 1, -7450) + 1)
          * (least(y + 1, 4090) - greatest(y - 1, 4050) + 1)
          * (least(z + 1, 31) - greatest(z - 1, 1) + 1))::DOUBLE AS weight
  FROM grid
)
SELECT g.x, g.y, g.z, coalesce(c.count, 0)::BIGINT AS count,
       CASE WHEN m.s = 0 OR 102951 * w.weight - w.weight * w.weight <= 0 THEN 0.0
            ELSE (l.neighbor_sum - m.mean * w.weight)
                 / (m.s * sqrt((102951 * w.weight - w.weight * w.weight) / 102950))
       END AS g_score
FROM grid g
JOIN w ON g.x = w.x AND g.y = w.y AND g.z = w.z
JOIN l ON g.x = l.x AND g.y = l.y AND g.z = l.z
LEFT JOIN ({CELL_COUNTS_SQL}) c ON g.x = c.x AND g.y = c.y AND g.z = c.z
CROSS JOIN m
"""

HOT_CELLS_BY_MONTH_SQL = f"""
SELECT month, rank::INT AS rank, x, y, z, g_score FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY g_score DESC, x, y, z) AS rank
  FROM ({_scores(f"SELECT strftime(ts, '%Y-%m') AS month, x, y, z, count(*)::BIGINT AS count "
                 f"FROM ({CELLS}) GROUP BY ALL", keys=("month",))})
) WHERE rank <= 50
"""

_GRID_CELLS = f"""
SELECT g.grid_id, floor(p.lon / g.step)::INT AS x, floor(p.lat / g.step)::INT AS y,
       (CASE WHEN g.day_unit = 'month' THEN dayofmonth(p.ts) ELSE dayofyear(p.ts) END)::INT AS z,
       g.min_x AS lo_x, g.max_x AS hi_x, g.min_y AS lo_y, g.max_y AS hi_y, g.min_z AS lo_z,
       g.max_z AS hi_z,
       (g.max_x - g.min_x + 1)::BIGINT * (g.max_y - g.min_y + 1) * (g.max_z - g.min_z + 1) AS n
FROM ({decoded_trips()}) p CROSS JOIN grids g
WHERE p.lon IS NOT NULL AND p.ts IS NOT NULL
"""

HOT_CELLS_PER_GRID_SQL = f"""
SELECT grid_id, rank::INT AS rank, x, y, z, g_score FROM (
  SELECT *, row_number() OVER (PARTITION BY grid_id ORDER BY g_score DESC, x, y, z) AS rank
  FROM ({_scores(f"SELECT grid_id, x, y, z, count(*)::BIGINT AS count, any_value(lo_x) AS lo_x, "
                 f"any_value(hi_x) AS hi_x, any_value(lo_y) AS lo_y, any_value(hi_y) AS hi_y, "
                 f"any_value(lo_z) AS lo_z, any_value(hi_z) AS hi_z, any_value(n) AS n "
                 f"FROM ({_GRID_CELLS}) GROUP BY grid_id, x, y, z",
                 keys=("grid_id",), bounds="1 AS unused")})
) WHERE rank <= 50
"""

PICKUPS_OUTSIDE_GRID_SQL = f"""
SELECT count(*)::BIGINT AS valid_rows,
       count(*) FILTER (WHERE {_in_grid()})::BIGINT AS inside,
       count(*) FILTER (WHERE NOT ({_in_grid()}))::BIGINT AS outside,
       count(*) FILTER (WHERE lon = 0 AND lat = 0)::BIGINT AS at_origin,
       count(DISTINCT (x, y, z)) FILTER (WHERE NOT ({_in_grid()}))::BIGINT AS outside_cells
FROM ({CELLS})
"""

CELL_COUNT_HISTOGRAM_SQL = f"""
SELECT count, count(*)::BIGINT AS cells FROM ({CELL_COUNTS_SQL}) GROUP BY count
"""
