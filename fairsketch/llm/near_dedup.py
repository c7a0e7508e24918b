"""Near-duplicate detection: LSH banding on SetSketch registers, likelihood estimation, exact verification.

Documents with identical shingle sets are deduplicated first. The rest are linked in two passes,
neither of which materializes all pairs in a cluster:

1. Each document is compared with one leader, the id that is most often the minimum in its buckets.
   This resolves a cluster of near duplicates of any size with one comparison per member.
2. Buckets that still contain multiple components are searched exhaustively, skipping pairs in the
   same component.

A passage shared by many texts can skew a bucket with documents that are not near duplicates, making
an exhaustive search quadratic in the bucket size. The members of such buckets are rebucketed by
their rarest shingles, which loses no links, and both passes run on the new buckets instead.

Comparisons run in tiles of bounded size, in two stages. Screening reads only sketches and finds the
documents that have a candidate match. Verification fetches the texts of only those documents and
returns a spanning forest of the verified links.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairsketch.llm.components import connected_components
from fairsketch.llm.ragged import (
    Ragged,
    concat_ranges,
    run_bounds,
    run_start_mask,
    slices_by_weight,
)
from fairsketch.llm.rare_shingles import build_rare_shingle_buckets
from fairsketch.llm.set_sketch import SetSketch, estimate_similarity
from fairsketch.llm.tables import (
    SaveFunction,
    broadcast_if_small,
    select_id_and_text,
    skew_safe_left_join,
    materialize,
    workspace,
)
from fairsketch.llm.words import shingle_sets, text_chunks, utf8_bytes
from fairsketch.plans.joins import salted_join
from fairsketch.validation import require_at_least

SKETCH = "doc_id long, n_shingles long, high long, low long, registers binary"
# Tile assignment schema. Within a tile, documents are compared only if both side and component differ.
SEAT = "tile long, side long, band int, doc_id long, component long"
SEAT_COLUMNS = [field.split()[0] for field in SEAT.split(",")]
# A pair is verified unless its estimate is more than this many standard errors below the threshold.
DOUBT = 5
FOLLOWERS_PER_TILE = 16
PAIRS_AT_ONCE = 30_000


@dataclass(frozen=True)
class SimilaritySettings:
    """Near-duplicate criteria and the Arrow batch operations that apply them."""

    shingle_words: int
    threshold: Fraction
    sketch: SetSketch

    def holds(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Check whether the Jaccard similarity of two sets meets the threshold, using exact arithmetic."""
        intersection_size = len(np.intersect1d(a, b, assume_unique=True))
        union_size = len(a) + len(b) - intersection_size
        return (
            intersection_size * self.threshold.denominator
            >= self.threshold.numerator * union_size
            > 0
        )

    def sketch_texts(self, docs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute the size, 128-bit fingerprint and sketch registers of each document's shingle set."""
        for chunk in text_chunks(docs):
            sets = shingle_sets(chunk["text"], self.shingle_words)
            fingerprints = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, sets.rows())), "<i8"
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": sets.lengths,
                    "high": fingerprints[::2],
                    "low": fingerprints[1::2],
                    "registers": list(map(bytes, self.sketch.registers(sets))),
                }
            )

    def screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the tile assignments whose sketch has a candidate match in the same tile."""
        for tiles in _rebatch_by_tile(batches):
            has_candidate = np.zeros(len(tiles), bool)
            for a, b in self._likely_pairs(tiles):
                has_candidate[a] = has_candidate[b] = True
            yield tiles.select(SEAT_COLUMNS).filter(has_candidate)

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield verified links between components, skipping pairs that are already connected."""
        for tiles in _rebatch_by_tile(map(self._with_sets, text_chunks(batches))):
            sets = Ragged(
                tiles["set"].values.to_numpy(), tiles["set"].offsets.to_numpy()
            )
            components = tiles["component"].to_numpy()
            merged, links = components.copy(), []
            for a, b in self._likely_pairs(tiles):
                disconnected = merged[a] != merged[b]
                for i, j in zip(a[disconnected].tolist(), b[disconnected].tolist()):
                    if merged[i] != merged[j] and self.holds(sets.row(i), sets.row(j)):
                        merged[merged == merged[j]] = merged[i]
                        links.append((i, j))
            endpoints = components[np.array(links, int).reshape(-1, 2)]
            yield pa.record_batch({"a": endpoints[:, 0], "b": endpoints[:, 1]})

    def _with_sets(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch["text"], self.shingle_words)
        shingle_columns = {
            "set": pa.LargeListArray.from_arrays(sets.offsets, sets.values),
            "n_shingles": sets.lengths,
            "registers": list(map(bytes, self.sketch.registers(sets))),
        }
        return pa.record_batch(
            {name: batch[name] for name in SEAT_COLUMNS} | shingle_columns
        )

    def _likely_pairs(
        self, tiles: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of candidate pairs. A pair counts only in its first matching band."""
        tile, side, band, component, size = (
            tiles[name].to_numpy()
            for name in ("tile", "side", "band", "component", "n_shingles")
        )
        registers = utf8_bytes(tiles["registers"]).values.reshape(len(tiles), -1)
        band_registers = registers.reshape(len(tiles), self.sketch.bands, -1).astype(
            np.uint64
        )
        band_keys = (
            band_registers << np.arange(0, 8 * self.sketch.band_size, 8, np.uint64)
        ).sum(axis=2)
        threshold = float(self.threshold)
        min_estimate = threshold - DOUBT * self.sketch.standard_error(threshold)

        _, next_side_start = run_bounds(run_start_mask(tile, side))
        pair_counts = run_bounds(run_start_mask(tile))[1] - next_side_start
        for rows in slices_by_weight(pair_counts, PAIRS_AT_ONCE):
            a = np.arange(rows.start, rows.stop).repeat(pair_counts[rows])
            b = concat_ranges(next_side_start[rows], pair_counts[rows])
            sizes_compatible = (
                np.minimum(size[a], size[b])
                > threshold * np.maximum(size[a], size[b]) - 0.5
            )
            is_eligible = (
                sizes_compatible
                & (size[a] * size[b] > 0)
                & (component[a] != component[b])
            )
            a, b = a[is_eligible], b[is_eligible]
            is_first_match = (band_keys[a] == band_keys[b]).argmax(axis=1) >= band[a]
            a, b = a[is_first_match], b[is_first_match]
            is_candidate = (
                estimate_similarity(registers[a], registers[b], size[a], size[b])
                >= min_estimate
            )
            yield a[is_candidate], b[is_candidate]


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-5,
    band_size: int = 6,
    tile_side: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, n_shingles, component_id, kept`` for each input row.

    A text's shingle set contains its distinct n-grams of ``shingle_words`` words, with A-Z
    lowercased; a shorter text forms a single shingle. Texts are linked if the Jaccard similarity of
    their sets is at least ``threshold``. Each component is identified by its smallest document id,
    and that document is kept. A link at the threshold is missed with probability ``miss_rate``, and
    more similar pairs far less often. Tiles hold up to about ``2 * tile_side`` documents; the tile
    size does not affect the result.

    Rows with a null or blank text or a null id are never linked and always kept. Rows that share an
    id are treated as one document, which can be linked through any of their texts. Other columns
    are ignored, and empty input produces empty output.
    """
    require_at_least(1, shingle_words=shingle_words, tile_side=tile_side)
    if not (0 < threshold <= 1 and 0 < miss_rate < 1 and 1 <= band_size <= 8):
        raise ValueError(
            "need threshold in (0, 1], miss_rate in (0, 1) and band_size from 1 to 8"
        )
    sketch = SetSketch.finding(threshold, miss_rate, band_size, seed)
    similarity = SimilaritySettings(shingle_words, Fraction(str(threshold)), sketch)
    texts = select_id_and_text(docs)

    with workspace(docs.sparkSession, "near-dedup") as save:
        sketches = save(texts.mapInArrow(similarity.sketch_texts, SKETCH))
        distinct_sketches, duplicate_links = _deduplicate_shingle_sets(sketches, save)
        members = _build_bucket_members(distinct_sketches, sketch, save)
        member_ids = broadcast_if_small(save(members.select("doc_id").distinct()))
        member_texts = save(texts.join(member_ids, "doc_id", "semi"))

        def find_verified_links(assignments: DataFrame) -> DataFrame:
            with_sketches = assignments.join(distinct_sketches, "doc_id")
            candidates = save(
                _partition_by_tile(with_sketches).mapInArrow(similarity.screen, SEAT)
            )
            with_texts = member_texts.join(broadcast_if_small(candidates), "doc_id")
            return _partition_by_tile(with_texts).mapInArrow(
                similarity.verify, "a long, b long"
            )

        def link_to_leaders(
            members: DataFrame, links: DataFrame
        ) -> tuple[DataFrame, DataFrame]:
            links = save(
                links.union(find_verified_links(_assign_leader_tiles(members)))
            )
            return _with_component(members, connected_components(links, save)), links

        members, links = link_to_leaders(members, duplicate_links)
        mixed, is_skewed = (
            save(_find_multi_component_buckets(members)),
            F.expr("n - n_main") > tile_side,
        )
        remaining_tiles = _seats_in_mixed_buckets(
            members, mixed.filter(~is_skewed), tile_side
        )
        if not (skewed_buckets := mixed.filter(is_skewed)).isEmpty():
            skewed_docs = (
                salted_join(members, skewed_buckets, ["bucket"], "n")
                .select("doc_id")
                .distinct()
            )
            skewed_docs = member_texts.join(skewed_docs, "doc_id", "semi")
            members = build_rare_shingle_buckets(
                skewed_docs, shingle_words, similarity.threshold, save
            )
            members, links = link_to_leaders(
                members.withColumn("band", F.lit(0)), links
            )
            mixed = save(_find_multi_component_buckets(members))
            remaining_tiles = remaining_tiles.union(
                _seats_in_mixed_buckets(members, mixed, tile_side)
            )
        components = connected_components(
            links.union(save(find_verified_links(remaining_tiles))), save
        )

        result = _with_component(sketches, components).select(
            "doc_id",
            "n_shingles",
            F.col("component").alias("component_id"),
            F.col("doc_id").eqNullSafe(F.col("component")).alias("kept"),
        )
        return materialize(result, "near-duplicates")


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Return the rows kept by ``near_duplicates``, preserving all input columns regardless of name."""
    duplicate_ids = (
        near_duplicates(docs, **settings).filter(~F.col("kept")).select("doc_id")
    )
    rows = docs.select(F.struct("*").alias("doc"), "doc_id")
    return rows.join(broadcast_if_small(duplicate_ids), "doc_id", "anti").select(
        "doc.*"
    )


def _deduplicate_shingle_sets(
    sketches: DataFrame, save: SaveFunction
) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct set, keyed by its smallest id, and links to its duplicate ids."""
    linkable = sketches.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    sets = linkable.groupBy("high", "low", "n_shingles", "registers")
    sets = save(sets.agg(F.min("doc_id").alias("a"), F.count("*").alias("copies")))
    duplicated = sets.filter(F.col("copies") > 1).select("high", "low", "a", "copies")
    links = skew_safe_left_join(
        linkable, duplicated, ["high", "low"], "copies"
    ).withColumnRenamed("doc_id", "b")
    distinct_sketches = sets.select(
        F.col("a").alias("doc_id"), "n_shingles", "registers"
    )
    return distinct_sketches, links.select("a", "b").filter(F.col("a") != F.col("b"))


def _build_bucket_members(
    sketches: DataFrame, sketch: SetSketch, save: SaveFunction
) -> DataFrame:
    """Return ``bucket, band, doc_id, leader`` for each member of an LSH bucket with multiple documents."""
    width = sketch.band_size
    band_values = [
        F.substring("registers", 1 + band * width, width)
        for band in range(sketch.bands)
    ]
    bands = sketches.select(
        "doc_id", F.posexplode(F.array(*band_values)).alias("band", "value")
    )
    bands = bands.select("doc_id", "band", F.xxhash64("band", "value").alias("bucket"))
    buckets = bands.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("n")
    )
    shared_buckets = save(buckets.filter(F.col("n") > 1))
    return save(salted_join(bands, shared_buckets, ["bucket"], "n").drop("n"))


def _assign_leader_tiles(members: DataFrame) -> DataFrame:
    """Assign documents to tiles that each compare a leader with a bounded subset of its followers."""
    followers = members.filter(F.col("doc_id") != F.col("leader")).groupBy("doc_id")
    followers = followers.agg(F.mode("leader", deterministic=True).alias("leader"))
    leaders = followers.groupBy("leader").agg(F.count("*").alias("n"))
    n_parts = F.ceil(F.col("n") / FOLLOWERS_PER_TILE)
    follower_rows = salted_join(followers, leaders, ["leader"], "n").withColumn(
        "part", _doc_hash_partition(n_parts)
    )
    leader_rows = leaders.withColumns(
        {"doc_id": F.col("leader"), "part": _explode_range(n_parts)}
    )
    return follower_rows.unionByName(leader_rows).select(
        F.xxhash64("leader", "part").alias("tile"),
        (F.col("doc_id") != F.col("leader")).cast("long").alias("side"),
        F.lit(0).alias("band"),
        "doc_id",
        F.col("doc_id").alias("component"),
    )


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return multi-component buckets with their size ``n`` and largest component's id and size."""
    component_sizes = members.groupBy("bucket", "component").agg(
        F.count("*").alias("n")
    )
    buckets = component_sizes.groupBy("bucket").agg(
        F.max_by("component", "n").alias("main"),
        F.max("n").alias("n_main"),
        F.sum("n").alias("n"),
    )
    return buckets.filter(F.col("n_main") < F.col("n"))


def _seats_in_mixed_buckets(
    members: DataFrame, mixed: DataFrame, tile_side: int
) -> DataFrame:
    """Assign bucket members to tiles that cover every cross-component pair in each bucket.

    A small bucket is a single tile. A large bucket is hash-partitioned into parts, with those of its
    largest component numbered last, and each tile is a pair of parts. Parts of the largest component
    are never paired with each other, so a huge cluster with a few unrelated documents has roughly
    linear rather than quadratic cost.
    """
    is_large = F.col("n") > tile_side
    n_other_parts = F.ceil((F.col("n") - F.col("n_main")) / tile_side)
    n_main_parts = F.when(is_large, F.ceil(F.col("n_main") / tile_side)).otherwise(0)
    in_main = is_large & (F.col("component") == F.col("main"))
    own_part = F.when(
        in_main, n_other_parts + _doc_hash_partition(n_main_parts)
    ).otherwise(_doc_hash_partition(n_other_parts))
    n_paired_parts = F.when(in_main, n_other_parts).otherwise(
        n_other_parts + n_main_parts
    )
    assignments = salted_join(members, mixed, ["bucket"], "n")
    assignments = assignments.withColumns(
        {"own": own_part, "faced": _explode_range(n_paired_parts)}
    )
    is_same_part = F.col("own") == F.col("faced")
    return assignments.select(
        F.xxhash64("bucket", F.least("own", "faced"), F.greatest("own", "faced")).alias(
            "tile"
        ),
        F.when(is_same_part, F.col("component")).otherwise(F.col("own")).alias("side"),
        "band",
        "doc_id",
        "component",
    )


def _doc_hash_partition(n_parts: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_parts)


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    component_lookup = broadcast_if_small(
        components.withColumnRenamed("node", "doc_id")
    )
    joined = df.join(component_lookup, "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _partition_by_tile(assignments: DataFrame) -> DataFrame:
    return (
        assignments.repartition("tile").distinct().sortWithinPartitions("tile", "side")
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted tile assignments so that no tile is split across batches."""
    buffer = []
    for batch in batches:
        tile = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile, tile[-1]))
        if last_tile_start or buffer and buffer[-1]["tile"][-1].as_py() != tile[0]:
            yield pa.concat_batches([*buffer, batch[:last_tile_start]])
            buffer = []
        buffer.append(batch[last_tile_start:])
    if buffer:
        yield pa.concat_batches(buffer)
