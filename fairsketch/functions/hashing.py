"""Hash families and configurations for Count-Min and Count Sketch."""

import hashlib
import random
from dataclasses import dataclass
from typing import NamedTuple

from fairsketch.validation import require_at_least

COUNT_MIN = "count_min"
COUNT_SKETCH = "count_sketch"

DEFAULT_PRIME = 8191
DEFAULT_SEED = 42
# Cap the prime so that a coefficient times a residue fits in 64 bits.
MAX_PRIME = 2**31 - 1


@dataclass(frozen=True)
class HashFamily:
    """Indexed coefficient pairs ``(a, b)``, each defining the hash ``(a * x + b) mod prime``."""

    name: str
    prime: int
    pairs: tuple[tuple[int, int], ...]

    def __post_init__(self):
        if not 2 <= self.prime <= MAX_PRIME:
            raise ValueError(
                f"the prime must lie between 2 and {MAX_PRIME}, got {self.prime}"
            )
        if not all(0 < a < self.prime and 0 <= b < self.prime for a, b in self.pairs):
            raise ValueError(
                f"family {self.name!r} has a coefficient outside the prime's range"
            )

    @classmethod
    def draw(
        cls, size: int, seed: int = DEFAULT_SEED, prime: int = DEFAULT_PRIME
    ) -> "HashFamily":
        """Generate ``size`` random pairs, a prefix of any larger family with the same seed."""
        rng = random.Random(seed)
        pairs = tuple(
            (rng.randrange(1, prime), rng.randrange(prime)) for _ in range(size)
        )
        return cls(f"seed_{seed}", prime, pairs)


class HashRow(NamedTuple):
    """The bucket and sign hashes of one sketch row. Each field is a literal or a column name.

    The hashes are applied to an item's non-negative residue modulo the prime, which gives the same
    result as hashing the item itself and avoids overflow.
    """

    prime: int | str
    width: int | str
    bucket_a: int | str
    bucket_b: int | str
    sign_a: int | str = 0
    sign_b: int | str = 0

    def bucket_sql(self, residue: str) -> str:
        """Return the SQL expression for an item's bucket index."""
        return f"int({self._hash_sql(residue, self.bucket_a, self.bucket_b)} % {self.width})"

    def sign_sql(self, residue: str) -> str:
        """Return SQL for an item's sign: +1 if the sign hash is even or unset, -1 if it is odd."""
        if self.sign_a == 0:
            return "1"
        return f"(1 - 2 * ({self._hash_sql(residue, self.sign_a, self.sign_b)} & 1))"

    def _hash_sql(self, residue: str, a: int | str, b: int | str) -> str:
        return f"(({a} * {residue} + {b}) % {self.prime})"


@dataclass(frozen=True)
class Sketch:
    """The kind, shape and hash family of a sketch with ``depth`` rows of ``width`` buckets.

    Count-Min row r hashes with pair r. Count Sketch row r uses pair ``depth + 2r`` for the bucket
    and the next pair for the sign, so the two kinds share no pairs at the same depth.
    """

    kind: str
    depth: int
    width: int
    family: HashFamily

    def __post_init__(self):
        if self.kind not in (COUNT_MIN, COUNT_SKETCH):
            raise ValueError(f"unknown sketch kind {self.kind!r}")
        require_at_least(1, depth=self.depth, width=self.width)
        required_pairs = self.depth if self.kind == COUNT_MIN else 3 * self.depth
        if len(self.family.pairs) < required_pairs:
            raise ValueError(
                f"family {self.family.name!r} has fewer than {required_pairs} pairs"
            )

    @property
    def hash_rows(self) -> list[HashRow]:
        """The hash functions of each row, in row order."""
        prime = self.family.prime
        pairs = self.family.pairs
        if self.kind == COUNT_MIN:
            return [HashRow(prime, self.width, *pair) for pair in pairs[: self.depth]]
        pair_indices = range(self.depth, 3 * self.depth, 2)
        return [
            HashRow(prime, self.width, *pairs[i], *pairs[i + 1]) for i in pair_indices
        ]

    @property
    def size(self) -> int:
        """The total number of counters."""
        return self.depth * self.width

    @property
    def fingerprint(self) -> str:
        """A digest that matches if and only if two sketches can be merged by adding counters."""
        return hashlib.sha256(
            repr([list(row) for row in self.hash_rows]).encode()
        ).hexdigest()

    def estimate_sql(self, signed_counters: str) -> str:
        """Return SQL that estimates an item's frequency from its array of signed counters.

        Count-Min uses the minimum and Count Sketch uses the median.
        """
        if self.kind == COUNT_MIN:
            return f"array_min({signed_counters})"
        median_indices = sorted({(self.depth - 1) // 2, self.depth // 2})
        sum_sql = " + ".join(
            f"double(sort_array({signed_counters})[{i}])" for i in median_indices
        )
        return f"({sum_sql}) / {len(median_indices)}"


def sketch_pair(
    depth: int, width: int, family: HashFamily | None = None
) -> dict[str, Sketch]:
    """Return a Count-Min sketch and a Count Sketch of the same shape, keyed by estimate column."""
    require_at_least(1, depth=depth)
    family = family or HashFamily.draw(3 * depth)
    return {
        "cm_estimate": Sketch(COUNT_MIN, depth, width, family),
        "cs_estimate": Sketch(COUNT_SKETCH, depth, width, family),
    }
