"""DuckDB reference SQL for the queries in ``sketches``."""

from fairsketch.queries.tables_sql import ITEMS, frequencies, sketch_sql

_MEAN_ERRORS = (
    "coalesce(avg(cm_error), 0) AS cm_error, coalesce(avg(cs_error), 0) AS cs_error"
)

_TOP_TEN_REPORT = """
    sum(freq)::BIGINT AS processed, count(*) AS n_distinct,
    count(*) FILTER (freq_rank <= 10) AS n_hitters,
    avg(cm_error) FILTER (freq_rank <= 10) AS cm_error,
    avg(cs_error) FILTER (freq_rank <= 10) AS cs_error"""


def _update_cells_sql(kind: str) -> str:
    return f"""
WITH freqs AS (
    SELECT 0 AS key, item, weight AS freq FROM item_updates
    WHERE item IS NOT NULL AND weight IS NOT NULL),
{sketch_sql("base", "5", "512")},
grid AS (SELECT (n // 512)::INT AS hash_row, (n % 512)::INT AS bucket_no FROM range(5 * 512) r(n))
SELECT hash_row, bucket_no, coalesce(counter, 0) AS counter
FROM grid LEFT JOIN (FROM cells WHERE kind = '{kind}') USING (hash_row, bucket_no)"""


def _probe_estimates_sql(estimate: str, depth: str) -> str:
    return f"""
WITH {frequencies()},
asked AS (SELECT key, item, freq FROM freqs UNION ALL SELECT DISTINCT 0, item, 0 FROM item_probes),
{sketch_sql("base", depth, "512", source="asked")}
SELECT probe_id, item, {estimate} AS estimate
FROM item_probes LEFT JOIN (FROM estimated WHERE freq = 0) USING (item)"""


COUNT_MIN = _update_cells_sql("count_min")
COUNT_SKETCH = _update_cells_sql("count_sketch")
ESTIMATE_COUNT_MIN = _probe_estimates_sql("cm_estimate", depth="5")
ESTIMATE_COUNT_SKETCH = _probe_estimates_sql("cs_estimate", depth="4")

SKETCH_ERRORS = f"""
WITH {frequencies()}, {sketch_sql("base", "6", "1000")}
SELECT item, freq, cm_estimate, cs_estimate, cm_error, cs_error,
    avg(cm_error) OVER () AS mean_cm_error, avg(cs_error) OVER () AS mean_cs_error
FROM estimates WHERE freq_rank <= 30"""

TOP_K_LISTING = f"""
WITH {frequencies("port")}, {sketch_sql("base", "5", "512")},
taken AS (
    FROM estimates QUALIFY row_number() OVER (PARTITION BY key ORDER BY freq DESC, item) <= 10)
SELECT key AS port, item, row_number() OVER (PARTITION BY key ORDER BY item)::INT AS list_no, freq,
    cm_estimate
FROM taken"""

HEAVY_HITTER_REPORT = f"""
WITH {frequencies("port")}, {sketch_sql("base", "5", "512")}
SELECT key AS port, {_TOP_TEN_REPORT} FROM estimates GROUP BY key"""

MERGE_STORED_SKETCHES = f"""
WITH {frequencies("floor(batch_no / 4)::INT")}, {sketch_sql("base", "5", "512")}
SELECT kind AS sketch_kind, key AS period_no, hash_row, bucket_no, counter
FROM cells WHERE counter <> 0"""

SKETCH_SHAPE_SWEEP = f"""
WITH {frequencies()}, {sketch_sql("base", "1, 3, 4, 9", "16, 128, 1024, 8192")},
shapes AS (SELECT depth, unnest([16, 128, 1024, 8192]) AS width FROM unnest([1, 3, 4, 9]) d(depth))
SELECT depth AS sketch_depth, width AS sketch_width, {_MEAN_ERRORS}
FROM shapes LEFT JOIN (FROM estimates WHERE freq_rank <= 30) USING (depth, width) GROUP BY ALL"""

THRESHOLD_SWEEP = f"""
WITH {ITEMS},
placed AS (SELECT *, rank() OVER (ORDER BY batch_no) - 1 AS earlier FROM items),
stops AS (SELECT DISTINCT ceil(count(*) / unnest([10, 4, 2, 1]))::BIGINT AS key FROM item_lines),
freqs AS (
    SELECT key, item, count(*) AS freq, max(batch_no) AS batch_no,
        rank() OVER (PARTITION BY key ORDER BY count(*) DESC) AS freq_rank
    FROM placed JOIN stops ON earlier < key GROUP BY key, item),
{sketch_sql("base", "5", "512")}
SELECT key AS threshold, max(batch_no) AS last_batch_no, {_TOP_TEN_REPORT}
FROM estimates GROUP BY key"""

HASH_FAMILY_TRIALS = f"""
WITH {frequencies()}, {sketch_sql(".*", "5", "512")},
trials AS (SELECT DISTINCT family_name, unnest([5, 10, 50]) AS k FROM hash_pairs)
SELECT trials.family_name, k, count(item) AS n_hitters, {_MEAN_ERRORS}
FROM trials LEFT JOIN estimates ON estimates.family_name = trials.family_name AND freq_rank <= k
GROUP BY ALL"""

SKETCH_ERROR_BY_FREQUENCY = f"""
WITH {frequencies()}, {sketch_sql("wide", "5", "4096")}
SELECT pow(2, floor(log2(freq)))::BIGINT AS band_low, count(*) AS n_items, {_MEAN_ERRORS},
    max(abs(freq - cm_estimate)) AS cm_max_miss, max(abs(freq - cs_estimate))::BIGINT AS cs_max_miss
FROM estimates GROUP BY ALL"""

SKETCH_TOP_K_RECALL = f"""
WITH {frequencies()}, {sketch_sql("base|wide", "5", "512")},
long AS (
    SELECT family_name, freq_rank, unnest(['count_min', 'count_sketch']) AS sketch_kind,
        unnest([cm_estimate, cs_estimate]) AS estimate
    FROM estimates),
marked AS (
    SELECT *, freq_rank <= 10 AS is_true,
        rank() OVER (PARTITION BY family_name, sketch_kind ORDER BY estimate DESC) <= 10
            AS is_reported
    FROM long),
trials AS (
    SELECT family_name, unnest(['count_min', 'count_sketch']) AS sketch_kind
    FROM unnest(['base', 'wide']) f(family_name))
SELECT family_name, sketch_kind, count(*) FILTER (is_true) AS n_true,
    count(*) FILTER (is_reported) AS n_reported,
    count(*) FILTER (is_true AND is_reported) AS n_both,
    n_both / nullif(n_reported, 0) AS hit_precision, n_both / nullif(n_true, 0) AS hit_recall
FROM trials LEFT JOIN marked USING (family_name, sketch_kind) GROUP BY family_name, sketch_kind"""

HEAVY_CHANGERS = f"""
WITH {frequencies("sent_at::DATE")},
signed AS (SELECT key, item, freq FROM freqs UNION ALL SELECT key + 1, item, -freq FROM freqs),
changes AS (
    SELECT key, item, sum(freq)::BIGINT AS freq FROM signed
    WHERE key IN (SELECT key FROM freqs) AND key - 1 IN (SELECT key FROM freqs) GROUP BY ALL),
{sketch_sql("base", "5", "512", source="changes")}
SELECT key AS sent_day, item, freq AS freq_change, cs_estimate AS cs_change
FROM estimated WHERE freq <> 0
QUALIFY row_number() OVER (PARTITION BY key ORDER BY abs(freq) DESC, item) <= 10"""

SECOND_MOMENT_ESTIMATE = f"""
WITH {frequencies("port")}, {sketch_sql("wide", "5", "4096")},
exact AS (SELECT key, sum(freq::HUGEINT * freq)::DOUBLE AS f2_exact FROM freqs GROUP BY key),
squares AS (
    SELECT key, sum(counter::HUGEINT * counter)::DOUBLE AS row_f2
    FROM cells WHERE kind = 'count_sketch' GROUP BY key, hash_row)
SELECT key AS port, f2_exact, median(row_f2) AS f2_estimate, f2_estimate / f2_exact AS f2_ratio
FROM exact JOIN squares USING (key) GROUP BY key, f2_exact"""

PORT_OVERLAP_ESTIMATE = f"""
WITH {frequencies("port")}, {sketch_sql("wide", "5", "4096")},
ports AS (SELECT DISTINCT key FROM freqs),
pairs AS (
    SELECT a.key AS port_low, b.key AS port_high, unnest(range(5)) AS hash_row
    FROM ports a JOIN ports b ON a.key < b.key),
exact AS (
    SELECT a.key AS port_low, b.key AS port_high, sum(a.freq::HUGEINT * b.freq) AS shared
    FROM freqs a JOIN freqs b USING (item) GROUP BY ALL),
products AS (
    SELECT a.key AS port_low, b.key AS port_high, hash_row,
        sum(a.counter::HUGEINT * b.counter) AS product
    FROM cells a JOIN cells b USING (kind, hash_row, bucket_no)
    WHERE kind = 'count_min' GROUP BY ALL)
SELECT port_low, port_high, min(coalesce(shared, 0))::DOUBLE AS pairs_exact,
    min(coalesce(product, 0))::DOUBLE AS pairs_estimate
FROM pairs LEFT JOIN exact USING (port_low, port_high)
LEFT JOIN products USING (port_low, port_high, hash_row) GROUP BY ALL"""

_LIMB_FACTORS = """
factors AS (
    SELECT coef_a AS of_middle, coef_b AS of_high
    FROM hash_pairs WHERE family_name = 'wide' AND pair_no = 0)"""


def _range_name(prefix: str) -> str:
    low_limb, middle_limb = (
        f"((({prefix}) >> {shift}) & {2**22 - 1})" for shift in (0, 22)
    )
    return f"({low_limb} + of_middle * {middle_limb} + of_high * (({prefix}) >> 44))"


HEAVY_ITEM_RANGES = f"""
WITH RECURSIVE {ITEMS}, {_LIMB_FACTORS},
freqs AS (
    SELECT [port, bits] AS key, {_range_name("item >> bits")} AS item, count(*) AS freq
    FROM items, factors, range(0, 64, 8) levels(bits) GROUP BY 1, 2),
{sketch_sql("wide", "5", "4096")},
heavy(port, bits, first_item, estimate, total) AS (
    SELECT port, 64, -(1::HUGEINT << 63), count(*), count(*) FROM items GROUP BY port
    UNION ALL
    SELECT port, bits, first_item, least(whole, min(coalesce(counter, 0))) AS estimate, total
    FROM (
        SELECT port, h.bits - 8 AS bits, 1::HUGEINT << (h.bits - 8) AS size,
            (h.first_item // size + part)::BIGINT AS prefix, prefix * size AS first_item,
            {_range_name("prefix")}::HUGEINT AS name, estimate AS whole, total
        FROM heavy h, factors, range(256) parts(part) WHERE h.bits > 0)
    JOIN hash_pairs p ON p.family_name = 'wide' AND pair_no < 5
    LEFT JOIN cells ON kind = 'count_min' AND key = [port, bits] AND hash_row = pair_no
        AND bucket_no = ((coef_a * name + coef_b) % prime + prime) % prime % 4096
    GROUP BY port, bits, first_item, whole, total HAVING estimate > 0.01::DOUBLE * total),
bounded AS (SELECT *, first_item + (1::HUGEINT << bits) - 1 AS last_item FROM heavy)
SELECT h.port, h.bits, h.first_item::BIGINT AS first_item, h.last_item::BIGINT AS last_item,
    h.estimate, greatest(h.estimate - coalesce(sum(p.estimate), 0), 0)::BIGINT AS spread, h.total
FROM bounded h LEFT JOIN heavy p
    ON p.port = h.port AND p.bits = h.bits - 8 AND p.first_item BETWEEN h.first_item AND h.last_item
GROUP BY h.port, h.bits, h.first_item, h.last_item, h.estimate, h.total"""

# Each range spans at most 201 items, so it decomposes into aligned blocks of 16 and single items.
PROBE_RANGE_ESTIMATES = f"""
WITH {ITEMS}, {_LIMB_FACTORS},
requests AS (
    SELECT probe_id,
        if(item IS NULL, NULL, greatest(item::HUGEINT - 100, {-(2**63)}))::BIGINT AS low,
        if(item IS NULL, NULL, least(item::HUGEINT + 100, {2**63 - 1}))::BIGINT AS high
    FROM item_probes),
members AS (
    SELECT low, high, low + unnest(range(high - low + 1)) AS member
    FROM (SELECT DISTINCT low, high FROM requests)),
cover AS (
    SELECT DISTINCT low, high, if((member & -16) >= low AND (member | 15) <= high, 4, 0) AS key,
        {_range_name("member >> key")} AS item, 0 AS freq
    FROM members, factors),
asked AS (
    SELECT bits AS key, {_range_name("item >> bits")} AS item, count(*) AS freq
    FROM items, factors, (VALUES (0), (4)) levels(bits) GROUP BY 1, 2
    UNION ALL SELECT DISTINCT key, item, freq FROM cover),
{sketch_sql("wide", "5", "4096", "asked")},
sums AS (
    SELECT low, high, sum(cm_estimate)::BIGINT AS estimate
    FROM cover JOIN estimated USING (key, item, freq) GROUP BY ALL)
SELECT probe_id, low, high, estimate FROM requests LEFT JOIN sums USING (low, high)"""
