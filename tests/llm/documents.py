"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsketch.plans.frames import local_frame

SYLLABLES = "ka lo mi ne ru sa te vo wi zu bé fö".split()
# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "doc size draw target copies threshold seed block ones row_no kept keep_id text_sha256 "
    "text_hash keep_bitmap n_dropped component tile high piece ids start key _salt a.b"
).split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate ``n_words`` random words; texts from different seeds have little overlap."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(n_words))


LONG_TEXT = generate_text(350_000, seed=-1)
# Nulls, blanks, a text longer than one chunk, a duplicate row, a duplicate id and int64 limit ids.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r "),
    (None, "a row without an id"),
    (4, LONG_TEXT),
    (5, "the same row twice"),
    (5, "the same row twice"),
    (6, "one id with this text"),
    (6, "and also with another"),
    (-(2**63), "Ünïcödé stays 🙂 whole\x00"),
    (2**63 - 1, "x"),
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_docs_df(
    spark, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return local_frame(spark, rows, schema)


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def check_and_drop_clashing_columns(docs_df: DataFrame) -> list[tuple]:
    """Assert that the clashing columns are unchanged, and return the rows without them."""
    n_base_cols = len(docs_df.columns) - len(CLASHING_COLUMNS)
    rows = docs_df.collect()
    assert docs_df.columns[n_base_cols:] == CLASHING_COLUMNS
    assert all(list(row[n_base_cols:]) == CLASHING_COLUMNS for row in rows)
    return [row[:n_base_cols] for row in rows]
