"""DuckDB SQL reference queries for ``audits``."""

from fairsketch.queries.tables_sql import (
    FILE_POINTS,
    GROUP_SIZES,
    MEAN_COSTS,
    PICKUP_POINTS,
    RIDER_POINTS,
    SQUARED_DISTANCE,
    nearest_center_sql,
)

PICKUPS_AT_HUBS = PICKUP_POINTS + "," + nearest_center_sql("set_name = 'hubs_now'")
_PICKUPS_AT_START = PICKUP_POINTS + "," + nearest_center_sql("set_name = 'start_8'")
_PICKUPS_AT_STOPS = PICKUP_POINTS + "," + nearest_center_sql("set_name = 'stops'")
_PICKUPS_AT_OFFERS = (
    PICKUP_POINTS
    + ","
    + nearest_center_sql("set_name BETWEEN 'offer_01' AND 'offer_12'")
)
_PICKUPS_AT_PLAN = (
    PICKUP_POINTS + "," + nearest_center_sql("set_name IN ('hubs_now', 'hubs_plan')")
)
_PICKUPS_AT_SITES = (
    PICKUP_POINTS + "," + nearest_center_sql("set_name IN ('hubs_now', 'sites')")
)
_RIDERS_AT_10 = RIDER_POINTS + "," + nearest_center_sql("set_name = 'riders_10'")
_RIDERS_AT_128 = RIDER_POINTS + "," + nearest_center_sql("set_name = 'riders_128'")
_RIDERS_AT_ALL = (
    RIDER_POINTS + "," + nearest_center_sql("point_table = 'rider_vectors'")
)
_FILE_POINTS_AT_4 = FILE_POINTS + "," + nearest_center_sql("set_name = 'file_4'")

_OVERALL = f"""
overall AS (
    SELECT count(*) AS n, {GROUP_SIZES}, avg(sq_dist) AS delta, {MEAN_COSTS} FROM nearest)"""

ASSIGN_CLUSTERS = (
    f"WITH {PICKUPS_AT_HUBS} SELECT pickup_id, grp, cluster_no, sq_dist FROM nearest"
)

ASSIGN_WIDE_VECTORS = f"""
WITH {_RIDERS_AT_128}
SELECT rider_id, cluster_no, sq_dist FROM rider_vectors LEFT JOIN nearest ON row_no = rider_id"""

ASSIGN_MANY_CENTERS = f"""
WITH {_PICKUPS_AT_STOPS},
served AS (
    SELECT row_no, side,
        min((pow(lat - center[1], 2) + pow(lon - center[2], 2), cluster_no)) AS best
    FROM points JOIN centers USING (point_table) GROUP BY ALL)
SELECT cluster_no, {GROUP_SIZES},
    avg(best[1]) FILTER (side = 'A') AS cost_a, avg(best[1]) FILTER (side = 'B') AS cost_b
FROM centers LEFT JOIN served ON best[2] = cluster_no GROUP BY cluster_no"""

STANDARD_OBJECTIVE = f"""
WITH {_RIDERS_AT_ALL}
SELECT set_name, max(cluster_no) + 1 AS k, count(row_no) AS n, avg(sq_dist) AS delta
FROM centers LEFT JOIN nearest USING (set_name, cluster_no) GROUP BY set_name"""

GROUP_COSTS = f"""
WITH {_RIDERS_AT_10}
SELECT grp, count(*) AS n, sum(sq_dist) AS total_cost, avg(sq_dist) AS mean_cost
FROM nearest GROUP BY grp"""

FAIR_OBJECTIVE = f"""
WITH {_PICKUPS_AT_OFFERS},
scores AS (
    SELECT set_name, max(cluster_no) + 1 AS k, {MEAN_COSTS},
        greatest(cost_a, coalesce(avg(sq_dist) FILTER (grp = 'B'), 0)) AS phi_strict
    FROM centers LEFT JOIN nearest USING (set_name, cluster_no) GROUP BY set_name)
SELECT *, row_number() OVER (ORDER BY round(phi, 13), set_name) = 1 AS is_best FROM scores"""

CLUSTER_COMPOSITION = f"""
WITH {PICKUPS_AT_HUBS}
SELECT cluster_no, center[1] AS lat, center[2] AS lon, count(*) FILTER (grp = 'A') AS n_a,
    count(*) FILTER (grp = 'B') AS n_b, count(row_no) - n_a - n_b AS n_other
FROM centers LEFT JOIN nearest USING (cluster_no) GROUP BY cluster_no, center"""

CLUSTER_MOMENTS = f"""
WITH {_RIDERS_AT_10},
coordinates AS (
    SELECT cluster_no, side, unnest(range(32))::INT AS dim_no, unnest(position) AS x FROM nearest)
SELECT cluster_no, side AS grp, dim_no, count(*) AS n, sum(x) AS coord_sum, avg(x) AS coord_mean,
    sum(sum(x * x)) OVER cell AS sq_sum, sum(var_pop(x) * count(*)) OVER cell AS scatter
FROM coordinates GROUP BY cluster_no, side, dim_no WINDOW cell AS (PARTITION BY cluster_no, side)"""

CLUSTERING_AUDIT = f"""
WITH {_FILE_POINTS_AT_4}, {_OVERALL}
SELECT cluster_no, center[1] AS x, center[2] AS y, center[3] AS z, {GROUP_SIZES},
    (SELECT n FROM overall) AS total_n, (SELECT n_a FROM overall) AS total_a,
    (SELECT n_b FROM overall) AS total_b, (SELECT delta FROM overall) AS delta,
    (SELECT phi FROM overall) AS phi
FROM centers LEFT JOIN nearest USING (cluster_no) GROUP BY cluster_no, center"""

CUSTOMER_SEGMENTATION_AUDIT = f"""
WITH points AS (
    SELECT c_custkey AS row_no, 'customer' AS point_table,
        [c_acctbal / 1000, c_nationkey] AS position,
        if(c_mktsegment <> 'BUILDING', 'A', 'B') AS side
    FROM customer WHERE isfinite(c_acctbal) AND c_nationkey IS NOT NULL),
firsts AS (
    SELECT 'firsts' AS set_name, point_table, position AS center,
        (row_number() OVER (ORDER BY row_no) - 1)::INT AS cluster_no
    FROM points),
{nearest_center_sql("cluster_no < 4", table="firsts")}, {_OVERALL}
SELECT cluster_no, center[1] AS x, center[2] AS y, {GROUP_SIZES},
    (SELECT delta FROM overall) AS delta, (SELECT phi FROM overall) AS phi
FROM centers LEFT JOIN nearest USING (cluster_no) GROUP BY cluster_no, center"""

FLEET_FAIRNESS_AUDIT = f"""
WITH {PICKUPS_AT_HUBS}
SELECT fleet, {GROUP_SIZES}, avg(sq_dist) AS delta, {MEAN_COSTS} FROM nearest GROUP BY fleet"""

FLEET_GAP_CONFIDENCE = f"""
WITH {PICKUPS_AT_HUBS}
SELECT fleet, {GROUP_SIZES},
    avg(sq_dist) FILTER (side = 'B') - avg(sq_dist) FILTER (side = 'A') AS gap,
    sqrt(var_samp(sq_dist) FILTER (side = 'A') / n_a + var_samp(sq_dist) FILTER (side = 'B') / n_b)
        AS standard_error,
    CASE WHEN n_a < 30 OR n_b < 30 THEN NULL
        WHEN gap > 3 * standard_error THEN 'B'
        WHEN gap < -3 * standard_error THEN 'A' END AS worse_grp
FROM nearest GROUP BY fleet"""

COST_GAP_BREAKDOWN = f"""
WITH {PICKUPS_AT_HUBS},
clusters AS (
    SELECT cluster_no, {GROUP_SIZES}, {MEAN_COSTS}
    FROM centers LEFT JOIN nearest USING (cluster_no) GROUP BY cluster_no)
SELECT cluster_no, n_a / nullif(sum(n_a) OVER (), 0) AS share_a,
    n_b / nullif(sum(n_b) OVER (), 0) AS share_b,
    (share_a + share_b) / 2 * if(n_a > 0 AND n_b > 0, cost_b - cost_a, 0) AS service_gap,
    share_b * cost_b - share_a * cost_a - service_gap AS location_gap
FROM clusters"""

DAILY_FAIRNESS_DRIFT = f"""
WITH {PICKUPS_AT_HUBS},
days AS (SELECT picked_at::DATE AS picked_day, {GROUP_SIZES}, {MEAN_COSTS} FROM nearest GROUP BY 1)
SELECT today.*, today.phi / nullif(yesterday.phi, 0) AS phi_ratio
FROM days today LEFT JOIN days yesterday ON yesterday.picked_day = today.picked_day - 1"""

WORST_SERVED_POINTS = f"""
WITH {PICKUPS_AT_HUBS}
SELECT cluster_no, side AS grp,
    row_number() OVER (PARTITION BY cluster_no, side ORDER BY sq_dist DESC, pickup_id)::INT
        AS place_no,
    pickup_id, sq_dist
FROM (SELECT DISTINCT cluster_no, side, pickup_id, sq_dist FROM nearest) QUALIFY place_no <= 5"""

CENTER_CHANGE_IMPACT = f"""
WITH {_PICKUPS_AT_PLAN}
SELECT old.cluster_no AS old_cluster_no, new.cluster_no AS new_cluster_no, old.side AS grp,
    count(*) AS n, count(*) FILTER (new.sq_dist < old.sq_dist) AS n_better,
    count(*) FILTER (new.sq_dist > old.sq_dist) AS n_worse,
    avg(old.sq_dist) AS old_cost, avg(new.sq_dist) AS new_cost
FROM nearest old JOIN nearest new USING (row_no)
WHERE old.set_name = 'hubs_now' AND new.set_name = 'hubs_plan' GROUP BY ALL"""

CENTER_REMOVAL_IMPACT = f"""
WITH {PICKUPS_AT_HUBS},
remaining AS (
    SELECT cluster_no, side,
        row_number() OVER (PARTITION BY row_no ORDER BY sq_dist, cluster_no) = 1 AS is_moved,
        min(sq_dist) OVER (PARTITION BY row_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS sq_dist
    FROM distances)
SELECT cluster_no, count(*) FILTER (is_moved) AS n_moved, {MEAN_COSTS}
FROM centers LEFT JOIN remaining USING (cluster_no) GROUP BY cluster_no"""

CENTER_ADDITION_IMPACT = f"""
WITH {_PICKUPS_AT_SITES},
extended AS (
    SELECT site.cluster_no, site.side, site.sq_dist < hub.sq_dist AS is_won,
        least(site.sq_dist, hub.sq_dist) AS sq_dist
    FROM distances site JOIN nearest hub USING (row_no)
    WHERE site.set_name = 'sites' AND hub.set_name = 'hubs_now')
SELECT cluster_no AS site_no, count(*) FILTER (is_won AND side = 'A') AS n_won_a,
    count(*) FILTER (is_won AND side = 'B') AS n_won_b, {MEAN_COSTS}
FROM centers LEFT JOIN extended USING (cluster_no) WHERE set_name = 'sites' GROUP BY cluster_no"""

FAIRNESS_TRADEOFF_CURVE = f"""
WITH {_PICKUPS_AT_START},
means AS (
    SELECT cluster_no, side, avg(lat) AS lat, avg(lon) AS lon,
        count(*) / sum(count(*)) OVER (PARTITION BY side) AS share,
        count(*) OVER (PARTITION BY cluster_no) = 1 AS is_alone
    FROM nearest GROUP BY cluster_no, side),
steps AS (SELECT *, unnest(range(11))::INT AS step_no FROM centers),
pulls AS (
    SELECT *, if(is_alone, 1, share * if(side = 'A', step_no, 10 - step_no) / 10) AS pull
    FROM steps LEFT JOIN means USING (cluster_no)),
moved AS (
    SELECT step_no, point_table,
        if(count(side) = 0, first(center),
            [sum(pull * lat) / sum(pull), sum(pull * lon) / sum(pull)]) AS center
    FROM pulls GROUP BY step_no, point_table, cluster_no),
costs AS (
    SELECT step_no, side, min({SQUARED_DISTANCE}) AS sq_dist
    FROM moved LEFT JOIN points USING (point_table) GROUP BY step_no, side, row_no)
SELECT step_no, avg(sq_dist) AS delta, {MEAN_COSTS} FROM costs GROUP BY step_no"""

FAIRNESS_CUBE = f"""
WITH {PICKUPS_AT_HUBS}, dated AS (SELECT *, picked_at::DATE AS picked_day FROM nearest)
SELECT grouping(fleet) = 0 AS by_fleet, grouping(picked_day) = 0 AS by_day,
    grouping(cluster_no) = 0 AS by_cluster, fleet, picked_day, cluster_no,
    {GROUP_SIZES}, avg(sq_dist) AS delta, {MEAN_COSTS}
FROM dated GROUP BY CUBE (fleet, picked_day, cluster_no) HAVING count(*) > 0"""

NEAREST_OTHER_GROUP = f"""
WITH {PICKUP_POINTS}, once AS (SELECT DISTINCT pickup_id, side, lat, lon FROM points),
best AS (
    SELECT p.pickup_id, p.side, min({{
        'sq_dist': (p.lat - c.lat) * (p.lat - c.lat) + (p.lon - c.lon) * (p.lon - c.lon),
        'id': c.pickup_id}}) AS match
    FROM once p LEFT JOIN once c ON c.side = if(p.side = 'A', 'B', 'A') GROUP BY ALL)
SELECT pickup_id, side AS grp, match.id AS nearest_id, match.sq_dist FROM best"""
