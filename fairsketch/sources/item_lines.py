"""Read and parse lines with one integer item each, from a table, a folder or a socket."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fairsketch.functions.guards import add_pushdown_barrier, fail_on_invalid_rows
from fairsketch.functions.parsing import is_blank, parse_item
from fairsketch.validation import require_at_least

OK = "ok"
BLANK = "blank"
MALFORMED = "malformed"


def valid_items(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with a signed 64-bit integer ``item``, dropping rows that do not parse."""
    parsed = lines.withColumn("item", add_pushdown_barrier(parse_item(F.col("line"))))
    return parsed.filter(F.col("item").isNotNull()).drop("line")


def classify_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``item`` and a ``status`` of ok, blank or malformed.

    The raw ``line`` is retained only for malformed rows, for debugging. With ``strict``, a
    malformed line fails the query instead.
    """
    line = F.col("line")
    is_malformed = F.col("status") == MALFORMED
    status = (
        F.when(F.col("item").isNotNull(), OK)
        .when(is_blank(line), BLANK)
        .otherwise(MALFORMED)
    )
    parsed = lines.withColumn(
        "item", add_pushdown_barrier(parse_item(line))
    ).withColumn("status", status)
    if strict:
        parsed = fail_on_invalid_rows(
            parsed, is_malformed, F.concat(F.lit("malformed line: "), line)
        )
    return parsed.withColumn("line", F.when(is_malformed, line))


def read_item_stream(
    spark: SparkSession,
    source: str,
    schema: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return a streaming DataFrame with a ``line`` column.

    ``source`` is a folder of text files, a folder of Parquet files if ``schema`` is given, or
    ``socket://host:port``. For text files, partition directories such as ``batch_no=3`` become
    columns. A micro-batch reads all new files, or the oldest ``files_per_batch`` of them. Sockets
    are not replayable, so only file sources can resume after a restart.
    """
    reader, url = spark.readStream, urlsplit(source)
    if files_per_batch is not None:
        require_at_least(1, files_per_batch=files_per_batch)
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if url.scheme == "socket":
        if not url.hostname or not url.port:
            raise ValueError(f"expected socket://host:port, got {source!r}")
        stream = reader.load(format="socket", host=url.hostname, port=url.port)
    elif schema:
        stream = (
            reader.schema(schema)
            .parquet(source)
            .select(*StructType.fromDDL(schema).names)
        )
    else:
        stream = reader.text(source)
    return stream.withColumnRenamed("value", "line")
