"""DuckDB reference SQL for the result of the heavy-hitter job."""

from fairsketch.queries.tables_sql import ITEMS, sketch_sql

STREAM_HEAVY_HITTERS = f"""
WITH {ITEMS},
goal AS (SELECT (4 * count(*) + 4) // 5 AS threshold FROM item_lines),
taken AS (FROM items QUALIFY rank() OVER (ORDER BY batch_no) - 1 < (SELECT threshold FROM goal)),
freqs AS (
    SELECT 0 AS key, item, count(*) AS freq, rank() OVER (ORDER BY count(*) DESC) AS freq_rank
    FROM taken GROUP BY item),
{sketch_sql("base", "5", "512")}
SELECT item, freq, cm_estimate, row_number() OVER (ORDER BY freq DESC, item) <= 10 AS listed,
    (SELECT count(*) FROM taken) AS processed, (SELECT count(*) FROM freqs) AS n_distinct,
    count(*) OVER () AS n_hitters,
    (SELECT count(*) FROM taken) >= (SELECT threshold FROM goal) AS reached,
    avg(cm_error) OVER () AS cm_error, avg(cs_error) OVER () AS cs_error
FROM estimates WHERE freq_rank <= 10"""
