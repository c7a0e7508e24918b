"""DuckDB building blocks: points, items and sketches as named subqueries.

They favour the plainest statement of a result over speed, and share no code with the operators.
"""

TRIMMED_LINE = "trim(line, ' ' || chr(9))"
_NUMBER = r"[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*"
_SIDE = "CASE WHEN grp = 'A' THEN 'A' ELSE 'B' END AS side"

PARSED_POINT_LINES = f"""
split AS (SELECT *, {TRIMMED_LINE} AS text, string_split(text, ',') AS fields FROM point_lines),
parsed AS (
    SELECT *, fields[4] AS grp,
        [try_cast(f AS DOUBLE) FOR f IN fields[1:3]
            IF regexp_full_match(f, '{_NUMBER}') AND isfinite(try_cast(f AS DOUBLE))] AS position,
        len(fields) = 4 AND len(position) = 3 AS is_point
    FROM split)"""

FILE_POINTS = f"""{PARSED_POINT_LINES},
points AS (
    SELECT line_id AS row_no, 'point_lines' AS point_table, position, grp, {_SIDE}
    FROM parsed WHERE is_point)"""

PICKUP_POINTS = f"""
points AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no, 'pickups' AS point_table, [lat, lon] AS position,
        {_SIDE}
    FROM pickups WHERE isfinite(lat) AND isfinite(lon))"""

RIDER_POINTS = f"""
points AS (
    SELECT rider_id AS row_no, 'rider_vectors' AS point_table, features::DOUBLE[] AS position,
        grp, {_SIDE}
    FROM rider_vectors
    WHERE len(features) = 32 AND len([f FOR f IN features IF isfinite(f)]) = 32)"""

GROUP_SIZES = "count(*) FILTER (side = 'A') AS n_a, count(*) FILTER (side = 'B') AS n_b"

MEAN_COSTS = """
    coalesce(avg(sq_dist) FILTER (side = 'A'), 0) AS cost_a,
    coalesce(avg(sq_dist) FILTER (side = 'B'), 0) AS cost_b,
    greatest(cost_a, cost_b) AS phi"""

SQUARED_DISTANCE = (
    "list_sum([(z[1] - z[2]) * (z[1] - z[2]) FOR z IN list_zip(position, center)])"
)

ITEMS = f"""
classified AS (
    SELECT *, {TRIMMED_LINE} AS text,
        CASE WHEN regexp_full_match(text, '[+-]?[0-9]+') THEN try_cast(text AS BIGINT) END AS item
    FROM item_lines),
items AS MATERIALIZED (
    SELECT line_id, port, batch_no, sent_at, item FROM classified WHERE item IS NOT NULL)"""


def nearest_center_sql(condition: str, table: str = "center_sets") -> str:
    """``distances`` from all points to the chosen centers, and each set's ``nearest``."""
    return f"""
centers AS (SELECT * FROM {table} WHERE {condition}),
distances AS MATERIALIZED (
    SELECT points.*, set_name, cluster_no, {SQUARED_DISTANCE} AS sq_dist
    FROM points JOIN centers USING (point_table)),
nearest AS (
    SELECT * FROM distances
    QUALIFY row_number() OVER (PARTITION BY row_no, set_name ORDER BY sq_dist, cluster_no) = 1)"""


def frequencies(key: str = "0") -> str:
    """``freqs``: each item's count and rank within each value of ``key``."""
    return f"""{ITEMS},
freqs AS MATERIALIZED (
    SELECT key, item, count(*) AS freq,
        rank() OVER (PARTITION BY key ORDER BY count(*) DESC) AS freq_rank
    FROM (SELECT {key} AS key, item FROM items) GROUP BY key, item)"""


def sketch_sql(family: str, depths: str, widths: str, source: str = "freqs") -> str:
    """``cells`` of both sketches of ``source`` (key, item, freq), and its rows' ``estimates``."""

    def hashed(pair: str) -> str:
        value = f"({pair}.coef_a * item::HUGEINT + {pair}.coef_b)"
        return f"(({value} % {pair}.prime + {pair}.prime) % {pair}.prime)"

    return f"""
by_depth AS (SELECT *, unnest([{depths}]) AS depth FROM {source}),
by_width AS (SELECT *, unnest([{widths}]) AS width FROM by_depth),
by_row AS (SELECT *, unnest(range(depth))::INT AS hash_row FROM by_width),
touches AS MATERIALIZED (
    SELECT by_row.*, b.family_name, 'count_min' AS kind,
        ({hashed("b")} % width)::INT AS bucket_no, 1 AS sign
    FROM by_row JOIN hash_pairs b ON b.pair_no = hash_row AND b.family_name SIMILAR TO '{family}'
    UNION ALL
    SELECT by_row.*, b.family_name, 'count_sketch',
        ({hashed("b")} % width)::INT, if({hashed("s")} % 2 = 0, 1, -1)
    FROM by_row
    JOIN hash_pairs b ON b.pair_no = depth + 2 * hash_row AND b.family_name SIMILAR TO '{family}'
    JOIN hash_pairs s ON s.pair_no = b.pair_no + 1 AND s.family_name = b.family_name),
cells AS MATERIALIZED (
    SELECT family_name, depth, width, kind, key, hash_row, bucket_no,
        sum(sign * freq::BIGINT)::BIGINT AS counter
    FROM touches GROUP BY ALL),
estimated AS (
    SELECT touches.* EXCLUDE (kind, hash_row, bucket_no, sign),
        min(counter) FILTER (kind = 'count_min') AS cm_estimate,
        median(sign * counter) FILTER (kind = 'count_sketch') AS cs_estimate
    FROM touches JOIN cells USING (family_name, depth, width, kind, key, hash_row, bucket_no)
    GROUP BY ALL),
estimates AS (
    SELECT *, abs(freq - cm_estimate) / freq AS cm_error, abs(freq - cs_estimate) / freq AS cs_error
    FROM estimated)"""
