"""DuckDB reference SQL for the final results of ``streams``, computed over the full tables."""

from fairsketch.queries.audits_sql import PICKUPS_AT_HUBS
from fairsketch.queries.tables_sql import (
    GROUP_SIZES,
    ITEMS,
    MEAN_COSTS,
    frequencies,
    sketch_sql,
)

READ_ITEM_STREAM = f"""
WITH {ITEMS}
SELECT port,
    CASE WHEN item IS NOT NULL THEN 'ok'
        WHEN text <> '' THEN 'malformed'
        ELSE 'blank' END AS status,
    count(*) AS n_lines, min(item) AS min_item, max(item) AS max_item
FROM classified GROUP BY ALL"""

CONSUME_UNTIL = f"""
WITH {ITEMS},
placed AS (
    SELECT *, rank() OVER (PARTITION BY port ORDER BY batch_no) - 1 AS earlier,
        (SELECT (count(*) + 9) // 10 FROM item_lines) AS threshold
    FROM items)
SELECT port, count(*) AS processed, count(DISTINCT item) AS n_distinct,
    max(batch_no) AS last_batch_no, processed >= min(threshold) AS reached
FROM placed WHERE earlier < threshold GROUP BY port"""

STREAM_FREQUENCIES = (
    f"WITH {ITEMS} SELECT item, count(*) AS freq FROM items GROUP BY item"
)

STREAM_DEDUP_FREQUENCIES = f"""
WITH {ITEMS}
SELECT item, count(DISTINCT line_id) AS freq, count(*) - freq AS n_resent
FROM items GROUP BY item"""

_TOUCHED_CELLS = f"""
WITH {frequencies()}, {sketch_sql("base", "5", "512")}
SELECT hash_row, bucket_no, counter FROM cells"""

STREAM_COUNT_MIN = f"{_TOUCHED_CELLS} WHERE kind = 'count_min'"
STREAM_COUNT_SKETCH = f"{_TOUCHED_CELLS} WHERE kind = 'count_sketch'"

STREAM_RUNNING_TOP_K = f"""
WITH {frequencies("batch_no")},
turns AS (SELECT key AS batch_no, row_number() OVER (ORDER BY key) AS turn FROM freqs GROUP BY key),
so_far AS (
    SELECT turn, batch_no, item, sum(freq)::BIGINT AS freq
    FROM turns JOIN freqs ON key <= batch_no GROUP BY ALL),
lists AS (FROM so_far QUALIFY rank() OVER (PARTITION BY turn ORDER BY freq DESC) <= 10)
SELECT now.batch_no, now.item, now.freq, earlier.item IS NULL AS is_new
FROM lists now LEFT JOIN lists earlier ON earlier.item = now.item AND earlier.turn = now.turn - 1"""

STREAM_WINDOWED_HEAVY_HITTERS = f"""
WITH {ITEMS},
windowed AS (
    SELECT item, time_bucket(INTERVAL 3 HOUR, sent_at) - to_hours(unnest([0, 3])) AS window_start
    FROM items WHERE sent_at IS NOT NULL),
counts AS (SELECT window_start, item, count(*) AS freq FROM windowed GROUP BY ALL)
SELECT *, sum(freq) OVER (PARTITION BY window_start)::BIGINT AS window_items
FROM counts QUALIFY rank() OVER (PARTITION BY window_start ORDER BY freq DESC) <= 5"""

STREAM_PROBE_ESTIMATES = f"""
WITH {frequencies("batch_no")},
asked AS (
    SELECT key, item, freq FROM freqs UNION ALL SELECT DISTINCT batch_no, item, 0 FROM item_probes),
{sketch_sql("base", "5", "512", source="asked")},
counters AS (
    SELECT probe.key AS batch_no, item, hash_row, sum(counter) AS total,
        sum(if(cells.key >= probe.key - 3, counter, 0)) AS recent
    FROM touches probe JOIN cells USING (kind, hash_row, bucket_no)
    WHERE kind = 'count_min' AND freq = 0 AND cells.key <= probe.key GROUP BY ALL)
SELECT probe_id, min(total)::BIGINT AS total_estimate, min(recent)::BIGINT AS recent_estimate
FROM item_probes LEFT JOIN counters USING (batch_no, item) GROUP BY probe_id"""

FREQUENCY_TABLE_UPSERT = """
SELECT item, sum(weight)::BIGINT AS net_weight, max(batch_no) AS last_batch_no
FROM (SELECT DISTINCT * FROM item_updates WHERE item IS NOT NULL AND weight IS NOT NULL)
GROUP BY item HAVING net_weight <> 0"""

STREAM_ASSIGN_POINTS = f"""
WITH {PICKUPS_AT_HUBS} SELECT DISTINCT pickup_id, grp, cluster_no, sq_dist FROM nearest"""

STREAM_FAIRNESS_MONITOR = f"""
WITH {PICKUPS_AT_HUBS}
SELECT date_trunc('hour', picked_at) AS hour_start, {GROUP_SIZES}, {MEAN_COSTS},
    if(cost_b > cost_a, 'B', 'A') AS worse_grp
FROM nearest WHERE picked_at IS NOT NULL GROUP BY 1"""


def _bursts_sql(source: str) -> str:
    return f"""
paused AS (
    SELECT item, sent_at,
        sent_at - lag(sent_at) OVER (PARTITION BY item ORDER BY sent_at) AS pause
    FROM {source} WHERE sent_at IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
        OVER (PARTITION BY item ORDER BY sent_at) AS run_no
    FROM paused)
SELECT item, min(sent_at) AS first_at, max(sent_at) AS last_at, count(*) AS n_lines
FROM numbered GROUP BY item, run_no HAVING n_lines >= 5"""


STREAM_ITEM_BURSTS = f"WITH {ITEMS}, {_bursts_sql('items')}"

STREAM_FEED_ECHOES = f"""
WITH {ITEMS}, numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM items),
echoes AS (
    SELECT s.port AS source_port, e.port AS echo_port, e.item, e.row_no,
        min(epoch_us(e.sent_at) - epoch_us(s.sent_at)) AS delay
    FROM numbered e JOIN items s ON s.item = e.item AND s.port <> e.port
        AND s.sent_at BETWEEN e.sent_at - INTERVAL 10 MINUTE AND e.sent_at
    GROUP BY ALL)
SELECT source_port, echo_port, count(*) AS n_echoes, count(DISTINCT item) AS n_distinct,
    avg(delay) / 1e6 AS mean_delay
FROM echoes GROUP BY ALL"""

PUNCTUAL_ITEMS = f"""{ITEMS},
batch_zero AS (
    SELECT time_bucket(INTERVAL 6 HOUR, sent_at) - to_hours(6 * batch_no::BIGINT) AS began_at
    FROM item_lines WHERE sent_at IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
punctual AS (
    SELECT item, port, sent_at, (FROM batch_zero) + to_hours(6 * batch_no::BIGINT + 6) AS arrived_at
    FROM items
    WHERE sent_at BETWEEN arrived_at - INTERVAL 12 HOUR AND arrived_at + INTERVAL 5 MINUTE)"""

STREAM_CLOSED_BURSTS = f"WITH {PUNCTUAL_ITEMS}, {_bursts_sql('punctual')}"

STREAM_FEED_LAGS = f"""
WITH {PUNCTUAL_ITEMS},
counts AS (
    SELECT item, port, date_trunc('minute', sent_at) AS step, count(*) AS n
    FROM punctual GROUP BY ALL),
profile AS (
    SELECT s.port AS source_port, e.port AS echo_port,
        date_diff('minute', s.step, e.step)::INT AS lag_minutes,
        sum(least(s.n, e.n))::BIGINT AS n_lines, sum(s.n * e.n)::DECIMAL(38) AS n_pairs
    FROM counts s JOIN counts e
        ON s.item = e.item AND e.step BETWEEN s.step AND s.step + INTERVAL 10 MINUTE
    GROUP BY ALL)
SELECT *, row_number() OVER (
    PARTITION BY source_port, echo_port ORDER BY n_lines DESC, lag_minutes) = 1 AS is_peak
FROM profile"""
