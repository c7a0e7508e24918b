"""DuckDB SQL reference queries for ``frequencies``."""

from fairsketch.queries.tables_sql import ITEMS, frequencies

ITEM_FREQUENCIES = (
    f"WITH {ITEMS} SELECT port, item, count(*) AS freq FROM items GROUP BY ALL"
)

ITEM_TOTALS = f"""
WITH {ITEMS},
dated AS (SELECT *, min(batch_no) OVER (PARTITION BY item) AS debut FROM items),
batches AS (
    SELECT batch_no, count(*) AS n_items, count(DISTINCT item) FILTER (debut = batch_no) AS n_new
    FROM dated GROUP BY batch_no)
SELECT *, (sum(n_items) OVER so_far)::BIGINT AS processed,
    (sum(n_new) OVER so_far)::BIGINT AS n_distinct
FROM batches WINDOW so_far AS (ORDER BY batch_no)"""

HEAVY_HITTERS = f"""
WITH {frequencies()}
SELECT item, freq, freq_rank::INT AS freq_rank, freq / (SELECT count(*) FROM items) AS freq_share
FROM freqs WHERE freq_rank <= 100"""

HASH_ALIAS_REPORT = f"""
WITH {frequencies()}
SELECT item, freq, count(*) OVER alike - 1 AS n_aliases,
    (sum(freq) OVER alike - freq)::BIGINT AS alias_freq, alias_freq / freq AS error_floor
FROM freqs WINDOW alike AS (PARTITION BY (item % 8191 + 8191) % 8191) QUALIFY freq_rank <= 30"""
