"""Test SetSketch's theoretical properties, and connected components against brute-force comparison."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from fairsketch.llm import near_dedup
from fairsketch.llm.components import connected_components
from fairsketch.llm.near_dedup import drop_near_duplicates, near_duplicates
from fairsketch.llm.ragged import Ragged
from fairsketch.llm.rare_shingles import build_rare_shingle_buckets
from fairsketch.llm.set_sketch import SetSketch, estimate_similarity
from fairsketch.llm.tables import workspace
from tests.comparing import assert_same_rows
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    ascii_lower,
    make_docs_df,
    generate_text,
    with_clashing_columns,
    check_and_drop_clashing_columns,
    words_of,
)

SKETCH = SetSketch.finding(0.8, miss_rate=1e-5, band_size=6, seed=0)


def sketches(sets: np.ndarray) -> np.ndarray:
    return SKETCH.registers(
        Ragged.of_lengths(sets.ravel(), [sets.shape[1]] * len(sets))
    )


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        union = components[a] | components[b]
        components |= dict.fromkeys(union, union)
    return {node: min(component) for node, component in components.items()}


def build_shingle_sets_and_edges(rows, n):
    shingle_sets = {}
    for doc_id, text in rows:
        words = words_of(ascii_lower(text))
        starts = range(max(len(words) - n + 1, bool(words)))
        shingle_sets[doc_id] = {tuple(words[i : i + n]) for i in starts}
    pairs = combinations(shingle_sets.items(), 2)
    edges = [
        (a, b) for (a, x), (b, y) in pairs if x and 100 * len(x & y) >= 80 * len(x | y)
    ]
    return shingle_sets, edges


def brute_force_near_dedup(rows, n):
    shingle_sets, edges = build_shingle_sets_and_edges(rows, n)
    component_ids = reference_connected_components(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in component_ids.items()
    ]


def make_near_duplicate_corpus():
    """Build exact duplicates, a transitive chain, and clusters that straddle the similarity threshold."""
    rng = random.Random(0)

    def replace_random_words(text, n_edits):
        words = text.split()
        for position in rng.sample(range(len(words)), n_edits):
            words[position] = f"edit{rng.random()}"
        return " ".join(words)

    chain_words = generate_text(400, 1).split()
    boundary_words = [f"w{i}" for i in range(11)]
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        replace_random_words(generate_text(100, 2), rng.randrange(1, 7))
        for _ in range(90)
    ]
    texts += [
        f"{generate_text(60, 3)} {generate_text(rng.randrange(3, 25), 100 + i)}"
        for i in range(70)
    ]
    texts += [generate_text(30, 4)] * 100 + [
        generate_text(30, 4).replace("a", "A").replace(" ", "\n\t")
    ]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:9]),
        " ".join(boundary_words[3:]),
        "one",
        "ONE",
        "",
        "",
        None,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-20))


def test_sketch_of_union_equals_elementwise_max_of_sketches():
    sets = np.random.default_rng(0).integers(2**64, size=(20, 300), dtype=np.uint64)
    merged = np.maximum(sketches(sets[:, :200]), sketches(sets[:, 150:]))
    assert np.array_equal(merged, sketches(sets))


@pytest.mark.parametrize(("only_a", "only_b"), [(10, 10), (0, 20), (40, 30), (0, 0)])
def test_estimates_and_band_collisions_track_jaccard_similarity(only_a, only_b):
    union = np.random.default_rng(1).integers(2**64, size=(2000, 100), dtype=np.uint64)
    a = sketches(union[:, only_b:])
    b = sketches(union[:, : 100 - only_a])
    similarity = 1 - (only_a + only_b) / 100
    estimates = estimate_similarity(
        a, b, np.full(2000, 100 - only_b), np.full(2000, 100 - only_a)
    )
    assert estimates.mean() == pytest.approx(similarity, abs=0.01)
    assert estimates.std() <= 1.05 * SKETCH.standard_error(similarity)
    collisions = (a == b).reshape(2000, SKETCH.bands, -1).all(axis=2)
    assert collisions.mean() >= 0.9 * similarity**SKETCH.band_size
    assert similarity < 0.8 or collisions.any(axis=1).all()


def test_components_match_brute_force(spark):
    rows = make_near_duplicate_corpus()
    assert_same_rows(
        near_duplicates(make_docs_df(spark, rows)), brute_force_near_dedup(rows, 5)
    )


def test_components_match_brute_force_with_small_tiles_and_batches(
    spark, tiny_batches, no_broadcasts
):
    rows = make_near_duplicate_corpus()
    result_df = near_duplicates(make_docs_df(spark, rows), shingle_words=2, tile_side=8)
    assert_same_rows(result_df, brute_force_near_dedup(rows, 2))


def test_every_similar_pair_shares_a_rare_shingle_bucket(spark):
    rows = [row for row in make_near_duplicate_corpus() if row[1]]
    buckets_by_doc = defaultdict(set)
    with workspace(spark, "buckets") as save:
        members_df = build_rare_shingle_buckets(
            make_docs_df(spark, rows * 2), 2, Fraction(4, 5), save
        )
        for bucket, doc_id, _ in members_df.collect():
            buckets_by_doc[doc_id].add(bucket)
    assert all(
        buckets_by_doc[a] & buckets_by_doc[b]
        for a, b in build_shingle_sets_and_edges(rows, 2)[1]
    )


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    assignment_counts = []
    original_fn = near_dedup._seats_in_mixed_buckets

    def counting_spy(*args):
        assignment_counts.append(original_fn(*args).count())
        return original_fn(*args)

    monkeypatch.setattr(near_dedup, "_seats_in_mixed_buckets", counting_spy)
    rows = [
        (n, f"{generate_text(100, 9999)} {generate_text(16 + n % 10, n)}")
        for n in range(3000)
    ]
    result_df = near_duplicates(
        make_docs_df(spark, [*rows, (3000, f"{rows[5][1]} more")]), tile_side=64
    )
    assert_same_rows(
        result_df.filter("NOT kept").select("doc_id", "component_id"), [(3000, 5)]
    )
    assert sum(assignment_counts) < SKETCH.bands * len(rows)


def test_keeps_edge_case_rows_and_compares_long_texts_in_full(spark):
    different_suffix_row = (
        7,
        LONG_TEXT[: len(LONG_TEXT) // 2] + generate_text(150_000, 9),
    )
    retained_rows = [
        *EDGE_CASE_ROWS,
        different_suffix_row,
        (None, "x"),
        (20, "a row without an id"),
    ]
    dropped_rows = [
        (8, f"new {LONG_TEXT}"),
        (9, "AND also with another"),
        (9, "its other text"),
    ]
    deduped_df = drop_near_duplicates(
        with_clashing_columns(make_docs_df(spark, retained_rows + dropped_rows))
    )
    assert_same_rows(check_and_drop_clashing_columns(deduped_df), retained_rows)


def test_empty_input_returns_empty_output(spark):
    assert near_duplicates(make_docs_df(spark, [])).isEmpty()


def test_contracts_graph_too_large_for_one_task(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(300, 400))]
    edges += [(500 + i, 600 + i) for i in range(30)] + [(700, 700)]
    with workspace(spark, "components") as save:
        edges_df = make_docs_df(spark, edges, "a long, b long")
        components = connected_components(edges_df, save, max_task_links=60).collect()
    nodes = {node for edge in edges for node in edge}
    assert_same_rows(components, reference_connected_components(nodes, edges).items())
