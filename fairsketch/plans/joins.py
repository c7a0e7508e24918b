"""Null-safe joins, salted joins for skewed keys, and size-checked broadcast hints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_VALUES = 4_000_000
HOT_KEYS = 10_000
ROWS_PER_SALT = 2_000_000


def can_broadcast(num_rows: int, values_per_row: int) -> bool:
    """Return whether a table of this size is small enough to broadcast."""
    return num_rows * values_per_row <= MAX_BROADCAST_VALUES


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough.

    Assumes scalar columns and that ``max_rows`` is a guaranteed upper bound on the row count.
    """
    return F.broadcast(df) if can_broadcast(max_rows, len(df.columns)) else df


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join: null keys match each other, as they do in ``groupBy``."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def mark_hot_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Add the other columns of ``lookup_df`` to rows with hot keys, without shuffling ``df``.

    Only the top ``HOT_KEYS`` keys by ``size`` are broadcast. Rows with any other key get nulls;
    those keys account for too small a share of the rows to overload a task.
    """
    hot_keys_df = lookup_df.orderBy(F.desc(size), *keys).limit(HOT_KEYS).drop(size)
    return join_on_keys(df, F.broadcast(hot_keys_df), keys, "left")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    size: str,
    how: str = "inner",
) -> DataFrame:
    """Shuffle-join ``df`` to ``lookup_df``, salting hot keys to spread them across tasks.

    ``lookup_df`` must have one row per key, with the key's row count in the column named by
    ``size``. ``how`` must be inner or left.
    """
    lookup_df = lookup_df.withColumn("_salts", F.ceil(F.col(size) / ROWS_PER_SALT))
    salted = mark_hot_keys(
        df, lookup_df.select(*keys, size, "_salts"), keys, size
    ).withColumn("_salt", F.spark_partition_id() % F.coalesce("_salts", F.lit(1)))
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    joined = join_on_keys(
        salted.drop("_salts"), replicated.drop("_salts"), [*keys, "_salt"], how
    )
    return joined.drop("_salt")
