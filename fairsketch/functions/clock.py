"""Conversions between timezone-naive timestamps and integer microseconds since the Unix epoch.

Arithmetic on epoch microseconds is exact and unaffected by daylight saving time, and the resulting
filters can be pushed down to Parquet scans.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROS_PER_DAY = 86_400_000_000


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration, which must be positive, to microseconds."""
    if duration <= timedelta(0):
        raise ValueError(f"expected a positive span of time, got {duration}")
    return duration // timedelta(microseconds=1)


def datetime_to_micros(dt: datetime) -> int:
    """Convert a naive datetime to epoch microseconds."""
    return (dt - datetime(1970, 1, 1)) // timedelta(microseconds=1)


def timestamp_to_micros(timestamp_col: str) -> Column:
    """Convert the named timestamp column to epoch microseconds."""
    return F.expr(
        f"(cast(`{timestamp_col}` AS timestamp_ntz) - {_EPOCH_SQL}) div INTERVAL '0.000001' SECOND"
    )


def micros_to_timestamp(micros_col: str) -> Column:
    """Convert the named column of epoch microseconds to a timestamp."""
    since_epoch = F.make_dt_interval(
        time_bucket_index(micros_col, _MICROS_PER_DAY),
        secs=micros_to_seconds(F.pmod(micros_col, F.lit(_MICROS_PER_DAY))),
    )
    return F.expr(_EPOCH_SQL) + since_epoch


def micros_to_seconds(micros: Column) -> Column:
    """Convert microseconds to seconds as an exact decimal."""
    return (micros.cast("decimal(18)") / 1_000_000).cast("decimal(18, 6)")


def time_bucket_index(micros_col: str, length: int) -> Column:
    """Return the time bucket index of ``micros_col``, for buckets of ``length`` microseconds."""
    return F.expr(f"({micros_col} - pmod({micros_col}, {length}L)) div {length}L")


def time_bucket_start(bucket_index: Column, length: timedelta) -> Column:
    """Return the start timestamp of the time bucket with the given index and length."""
    return F.expr(_EPOCH_SQL) + F.lit(length) * bucket_index
