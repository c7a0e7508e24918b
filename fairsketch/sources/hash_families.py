"""Tables of hash coefficients, which let separate systems build mergeable sketches."""

from itertools import groupby

from pyspark.sql import DataFrame

from fairsketch.functions.hashing import HashFamily
from fairsketch.plans.frames import collect_bounded

HASH_PAIR_SCHEMA = (
    "family_name string, pair_no int, prime bigint, coef_a bigint, coef_b bigint"
)
MAX_PAIRS = 100_000


def collect_hash_families(df: DataFrame) -> dict[str, HashFamily]:
    """Collect hash families, ordered by name.

    Each family must have a single prime and coefficient pairs numbered consecutively from 0.
    """
    pairs = df.select("family_name", "pair_no", "prime", "coef_a", "coef_b")
    rows = sorted(collect_bounded(pairs, MAX_PAIRS, "hash pairs"))
    families = {}
    for name, family_rows in groupby(rows, lambda row: row.family_name):
        _, pair_numbers, primes, a_coefs, b_coefs = zip(*family_rows)
        if pair_numbers != tuple(range(len(pair_numbers))) or len(set(primes)) != 1:
            raise ValueError(
                f"family {name!r} needs one prime and pairs numbered from 0"
            )
        families[name] = HashFamily(name, primes[0], tuple(zip(a_coefs, b_coefs)))
    return families
