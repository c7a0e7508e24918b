"""DuckDB SQL reference queries for ``point_data``."""

from fairsketch.queries.tables_sql import FILE_POINTS, PARSED_POINT_LINES, PICKUP_POINTS

READ_POINTS = f"""
WITH {FILE_POINTS}
SELECT position[1] AS x, position[2] AS y, position[3] AS z, grp, x * x + y * y + z * z AS sq_norm
FROM points"""

POINT_FILE_QUALITY = f"""
WITH {PARSED_POINT_LINES}
SELECT file_name,
    CASE WHEN coalesce(text, '') = '' THEN 'blank'
        WHEN len(fields) <> 4 THEN 'ragged'
        WHEN NOT is_point THEN 'bad_number'
        WHEN grp NOT IN ('A', 'B') THEN 'other_label'
        ELSE 'ok' END AS status,
    count(*) AS n_lines, min(line_id) AS first_line_id
FROM parsed GROUP BY ALL"""

AS_POINTS = """
SELECT l_orderkey, l_quantity AS x, l_extendedprice / 1000 AS y, x * x + y * y AS sq_norm,
    l_returnflag AS grp
FROM lineitem WHERE isfinite(l_quantity) AND isfinite(l_extendedprice)"""

SELECT_GROUP = f"""
WITH {PICKUP_POINTS}
SELECT 'only_b' AS selection, pickup_id, lat, lon, grp FROM points WHERE grp = 'B'
UNION ALL
SELECT 'not_a', pickup_id, lat, lon, grp FROM points WHERE grp IS DISTINCT FROM 'A'"""

GROUP_COUNTS = """
SELECT fleet, count(*) FILTER (is_point) AS n, count(*) FILTER (is_point AND grp = 'A') AS n_a,
    n - n_a AS n_b, count(*) - n AS n_skipped
FROM (SELECT *, isfinite(lat) AND isfinite(lon) AS is_point FROM pickups) GROUP BY fleet"""
