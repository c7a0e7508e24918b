"""Build Count-Min sketches and Count Sketches as grouped sums, and query them for estimates.

A sketch is a sparse DataFrame of cells with columns ``hash_row``, ``bucket_no`` and ``counter``;
missing cells are 0. Several named sketches can share one DataFrame, identified by the ``sketch``
column, and can be built together in a single pass over the items.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsketch.functions.hashing import HashRow, Sketch
from fairsketch.plans.joins import (
    broadcast_if_small,
    can_broadcast,
    join_on_keys,
    salted_join,
)

# Up to this prime, a task's table of residues is small enough for pre-aggregation to pay off.
MAX_PRIME_TO_FOLD = 2**17
# Unrolling lookups for more hash rows than this would exceed the JVM's method size limit.
MAX_UNROLLED_LOOKUPS = 12

_HASH_COLUMNS = HashRow(*(f"_hash.{field}" for field in HashRow._fields))


def build_sketch(
    items: DataFrame, sketch: Sketch, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Build the sparse cells of a single sketch; see ``build_sketches``."""
    return build_sketches(items, {sketch.kind: sketch}, by, weight).drop("sketch")


def build_sketches(
    items: DataFrame,
    sketches: Mapping[str, Sketch],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Build the sparse cells of each named sketch, globally or per grouping key.

    Each row contributes 1, or its ``weight``, which may be negative. Rows with a null item or
    weight are skipped. On a stream this is a single stateful aggregation over the cells.
    """
    weight_col = (F.col(weight) if weight else F.lit(1)).cast("bigint").alias("weight")
    updates = items.select(*by, F.col("item").cast("bigint"), weight_col)
    updates = updates.filter(F.col("item").isNotNull() & F.col("weight").isNotNull())
    if items.isStreaming:
        return _sum_cells(updates, sketches, by)

    cell_dfs = []
    for prime in sorted({sketch.family.prime for sketch in sketches.values()}):
        prime_sketches = {
            name: s for name, s in sketches.items() if s.family.prime == prime
        }
        cell_dfs.append(
            _sum_cells(_aggregate_by_residue(updates, prime, by), prime_sketches, by)
        )
    return reduce(DataFrame.unionByName, cell_dfs)


def densify_cells(cells: DataFrame, sketch: Sketch) -> DataFrame:
    """Return every cell of a single sketch, filling missing cells with 0."""
    grid_df = cells.sparkSession.range(sketch.size).selectExpr(
        f"int(id div {sketch.width}) AS hash_row",
        f"int(id % {sketch.width}) AS bucket_no",
    )
    sparse_df = broadcast_if_small(cells, sketch.size)
    return grid_df.join(sparse_df, ["hash_row", "bucket_no"], "left").fillna(0)


def estimate(requests: DataFrame, cells: DataFrame, sketch: Sketch) -> DataFrame:
    """Add an ``estimate`` column for each requested item, using the cells of a single sketch."""
    named_cells = cells.withColumn("sketch", F.lit("estimate"))
    return estimate_requests(requests, named_cells, {"estimate": sketch})


def estimate_requests(
    requests: DataFrame,
    cells: DataFrame,
    sketches: Mapping[str, Sketch],
    by: Sequence[str] = (),
    key_count: int | None = None,
) -> DataFrame:
    """Apply ``with_estimates`` to requests that may contain many duplicates of an item.

    If the lookup needs a join, items are deduplicated first. The estimates are then joined back to
    the requests, with hot keys salted to avoid skew.
    """
    if _fits_in_arrays(sketches, key_count if by else 1):
        return with_estimates(requests, cells, sketches, by, key_count)
    request_counts = requests.groupBy(*by, "item").agg(F.count("*").alias("_requests"))
    estimates_df = with_estimates(request_counts, cells, sketches, by, key_count)
    return salted_join(requests, estimates_df, [*by, "item"], "_requests").drop(
        "_requests"
    )


def with_estimates(
    requests: DataFrame,
    cells: DataFrame,
    sketches: Mapping[str, Sketch],
    by: Sequence[str] = (),
    key_count: int | None = None,
) -> DataFrame:
    """Add one column per named sketch with its estimate for ``item``, or null for a null item.

    Sketches known to be small (``key_count`` is an upper bound on the number of keys) are broadcast
    as one array per key, which avoids shuffling the requests. Otherwise requests are joined to
    cells on key and cell, which distributes even a hot key across all of its cells.
    """
    max_keys = key_count if by else 1
    if _fits_in_arrays(sketches, max_keys):
        lookup_df, counter_exprs = _look_up_in_arrays(requests, cells, sketches, by)
    else:
        lookup_df, counter_exprs = _look_up_by_join(
            requests, cells, sketches, by, max_keys
        )
    estimate_cols = [
        F.expr(sketch.estimate_sql(counters_sql)).alias(name)
        for (name, sketch), counters_sql in zip(sketches.items(), counter_exprs)
    ]
    return lookup_df.select(*requests.columns, *estimate_cols)


def _fits_in_arrays(sketches: Mapping[str, Sketch], key_count: int | None) -> bool:
    is_small = key_count and can_broadcast(
        key_count, sum(s.size for s in sketches.values())
    )
    return bool(is_small) and len(_hash_rows(sketches)) <= MAX_UNROLLED_LOOKUPS


def _hash_rows(sketches: Mapping[str, Sketch]) -> list[tuple[str, int, HashRow]]:
    if not sketches or not all(name.isidentifier() for name in sketches):
        raise ValueError(
            f"expected sketches named by identifiers, got {list(sketches)}"
        )
    return [
        (name, *row) for name, s in sketches.items() for row in enumerate(s.hash_rows)
    ]


def _explode_hash_rows(items: DataFrame, sketches: Mapping[str, Sketch]) -> DataFrame:
    """Explode to one row per item and hash row; ``slot`` indexes hash rows across all sketches."""
    structs_sql = ", ".join(
        "struct("
        + ", ".join(f"{value}L AS {name}" for name, value in row._asdict().items())
        + ")"
        for _, _, row in _hash_rows(sketches)
    )
    exploded_df = items.selectExpr(
        "*", f"posexplode(array({structs_sql})) AS (slot, _hash)"
    )
    residue = f"pmod(item, {_HASH_COLUMNS.prime})"
    bucket = _HASH_COLUMNS.bucket_sql(residue)
    sign = _HASH_COLUMNS.sign_sql(residue)
    return exploded_df.selectExpr("*", f"{bucket} AS bucket_no", f"{sign} AS sign")


def _decode_slots(df: DataFrame, sketches: Mapping[str, Sketch]) -> DataFrame:
    sketch_names, row_indices, _ = zip(*_hash_rows(sketches))
    return df.selectExpr(
        "*",
        f"array({', '.join(map(repr, sketch_names))})[slot] AS sketch",
        f"array({', '.join(map(str, row_indices))})[slot] AS hash_row",
    )


def _aggregate_by_residue(
    updates: DataFrame, prime: int, by: Sequence[str]
) -> DataFrame:
    """Pre-aggregate weights by item modulo ``prime``, since congruent items hash identically."""
    if prime > MAX_PRIME_TO_FOLD:
        return updates
    residue = F.pmod("item", F.lit(prime)).alias("item")
    return updates.groupBy(*by, residue).agg(F.sum("weight").alias("weight"))


def _sum_cells(
    updates: DataFrame, sketches: Mapping[str, Sketch], by: Sequence[str]
) -> DataFrame:
    hashed = _explode_hash_rows(updates, sketches)
    cells = hashed.groupBy(*by, "slot", "bucket_no").agg(
        F.expr("sum(sign * weight) AS counter")
    )
    return _decode_slots(cells, sketches).select(
        *by, "sketch", "hash_row", "bucket_no", "counter"
    )


def _look_up_in_arrays(
    requests: DataFrame,
    cells: DataFrame,
    sketches: Mapping[str, Sketch],
    by: Sequence[str],
) -> tuple[DataFrame, list[str]]:
    """Concatenate the sketches into one dense array per key and look up counters by index."""
    offsets = dict(
        zip(sketches, accumulate((s.size for s in sketches.values()), initial=0))
    )
    row_offset_cases = " ".join(
        f"WHEN {name!r} THEN {offsets[name]} + hash_row * {sketch.width}"
        for name, sketch in sketches.items()
    )
    entry_sql = (
        f"struct(CASE sketch {row_offset_cases} END + bucket_no AS place, counter)"
    )
    gap = "entry.place - coalesce(get(entries, i - 1).place, -1) - 1"
    dense_sql = f"transform(entries, (entry, i) -> array_repeat(0L, {gap}) || array(entry.counter))"
    selected_entry = F.when(F.col("sketch").isin(*sketches), F.expr(entry_sql))
    packed_df = (
        cells.groupBy(*by)
        .agg(F.sort_array(F.collect_list(selected_entry)).alias("entries"))
        .select(*by, F.expr(f"flatten({dense_sql}) AS _counters"))
    )
    if by:
        requests = join_on_keys(requests, F.broadcast(packed_df), by, "left")
    else:
        requests = requests.withColumn("_counters", packed_df.scalar())

    def signed_counter_sql(offset: int, row: HashRow) -> str:
        bucket = row.bucket_sql(f"_mod_{row.prime}")
        sign = row.sign_sql(f"_mod_{row.prime}")
        return f"{sign} * coalesce(get(_counters, {offset} + {bucket}), 0)"

    residue_cols, counter_cols = {}, {}
    for name, sketch in sketches.items():
        prime = sketch.family.prime
        row_offsets = range(offsets[name], offsets[name] + sketch.size, sketch.width)
        counters_sql = ", ".join(map(signed_counter_sql, row_offsets, sketch.hash_rows))
        residue_cols[f"_mod_{prime}"] = F.expr(f"coalesce(pmod(item, {prime}L), 0)")
        counter_cols[f"_{name}"] = F.expr(
            f"if(item IS NULL, NULL, array({counters_sql}))"
        )
    return requests.withColumns(residue_cols).withColumns(counter_cols), list(
        counter_cols
    )


def _look_up_by_join(
    requests: DataFrame,
    cells: DataFrame,
    sketches: Mapping[str, Sketch],
    by: Sequence[str],
    key_count: int | None,
) -> tuple[DataFrame, list[str]]:
    """Join each request to its cell in every hash row and collect the counters in row order.

    The aggregation collapses duplicate requests, so they are restored afterwards with an explode.
    """
    if key_count:
        cells = broadcast_if_small(
            cells, key_count * sum(s.size for s in sketches.values())
        )
    hashed_requests = _decode_slots(_explode_hash_rows(requests, sketches), sketches)
    agg_sql = "sort_array(collect_set(struct(slot, sign * coalesce(counter, 0) AS signed))).signed"
    lookup_df = (
        join_on_keys(
            hashed_requests, cells, [*by, "sketch", "hash_row", "bucket_no"], "left"
        )
        .groupBy(*requests.columns)
        .agg(F.expr(f"{agg_sql} AS _counters"), F.expr("count_if(slot = 0) AS _copies"))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    )
    depths = [sketch.depth for sketch in sketches.values()]
    starts = accumulate(depths, initial=1)
    return lookup_df, [
        f"slice(_counters, {start}, {depth})" for start, depth in zip(starts, depths)
    ]
