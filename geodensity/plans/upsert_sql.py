"""Reference SQL (DuckDB) for the stored tables kept by :mod:`geodensity.plans.upserts`.

After every file is merged, each table equals a plain count over the distinct
delivered lines.
"""

from geodensity.plans.cell_sql import CELLS
from geodensity.plans.sql_common import UPRIGHT_ZONES, decoded_trips

CELL_COUNTS_UPSERT_SQL = f"""
SELECT x, y, z, count(*)::BIGINT AS count, count(DISTINCT src_file)::BIGINT AS files
FROM (SELECT DISTINCT src_file, src_line, x, y, z FROM ({CELLS}))
GROUP BY x, y, z
"""

ZONE_COUNTS_UPSERT_SQL = f"""
SELECT z.rectangle, count(*)::BIGINT AS count
FROM (SELECT DISTINCT src_file, src_line, lon, lat FROM ({decoded_trips()}) WHERE lon IS NOT NULL) p
JOIN ({UPRIGHT_ZONES}) z
  ON p.lon BETWEEN z.min_lon AND z.max_lon AND p.lat BETWEEN z.min_lat AND z.max_lat
GROUP BY z.rectangle
"""
