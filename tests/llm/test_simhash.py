"""Tests for SimHash fingerprints, the anchor join and connected components against brute force."""

import random
from itertools import combinations

import pytest
import xxhash

from gridseries.llm import queries, simhash
from gridseries.llm.components import connected_components
from gridseries.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    make_corpus_df,
    lowercase_ascii,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
    split_words,
)
from tests.made_up import make_df


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def reference_fingerprint(text):
    words = split_words(lowercase_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(component) for node, component in components.items()}


def find_near_pairs(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def reference_duplicate_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_connected_components(
        fingerprints, find_near_pairs(set(fingerprints), 3)
    )
    doc_roots = [
        (doc_id, roots[fp])
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    min_id_by_root = {root: doc_id for doc_id, root in sorted(doc_roots, reverse=True)}
    return [
        (doc_id, fp, min_id_by_root.get(roots[fp]))
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]


def make_fingerprints_df(fingerprints):
    return make_df("fingerprint long", ({"fingerprint": fp} for fp in fingerprints))


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_anchor_join_components_match_brute_force(distance):
    rng, fingerprints = random.Random(distance), set()
    for i in range(400):
        base = rng.getrandbits(64)
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), distance + i % 2))
        fingerprints |= {to_signed_int64(base), to_signed_int64(base ^ flip_mask)}
    edges = link_fingerprints(make_fingerprints_df(fingerprints), distance).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_near_pairs(fingerprints, distance)
    )


@pytest.mark.usefixtures("cluster_scale")
def test_skewed_anchor_is_split_without_emitting_all_pairs():
    rng = random.Random(2)
    sparse = {rng.getrandbits(22) << 40 for _ in range(300)}
    dense = {to_signed_int64(~(rng.getrandbits(9) << 3)) for _ in range(300)}
    fingerprints = sparse | dense
    pairs = find_near_pairs(sparse | dense, 3)
    edges = (
        link_fingerprints(make_fingerprints_df(fingerprints), tile_rows=40)
        .distinct()
        .collect()
    )
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, pairs)
    assert len(edges) < len(pairs) / 4
    cells_df = simhash._assign_tile_cells(
        simhash._replicate_to_anchors(make_fingerprints_df(fingerprints), 1),
        tile_rows=40,
    )
    assert cells_df.groupBy("cell").count().groupBy().max("count").first()[0] < 120


def test_connected_components_on_chain_star_and_random_graphs():
    rng = random.Random(5)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((400, leaf) for leaf in range(300, 500) if leaf != 400),
    ]
    edges += [tuple(rng.sample(range(1000, 1300), 2)) for _ in range(200)]
    edges_df = make_df(
        "node long, root long",
        ({"node": max(edge), "root": min(edge)} for edge in edges),
    )
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert to_sorted_tuples(connected_components(edges_df)) == to_sorted_tuples(
        expected
    )


def test_groups_match_brute_force_for_edge_cases_and_near_duplicates():
    original = generate_text("original", 3000)
    texts = [original, original.upper(), original + " more", "a b c d", "x " * 70_000]
    rows = [*make_edge_case_rows(), *enumerate(texts, 50), (None, original)]
    expected = [
        (doc_id, to_signed_int64(fp), group_id)
        for doc_id, fp, group_id in reference_duplicate_groups(rows)
    ]
    assert [group_id for _, _, group_id in expected].count(50) == 4
    groups_df = near_duplicate_groups(with_conflicting_columns(make_corpus_df(rows)))
    assert to_sorted_tuples(groups_df) == to_sorted_tuples(expected)


def test_deduplication_keeps_one_unmodified_row_per_group():
    text_a, text_b, text_c = (generate_text(seed, 80) for seed in range(3))
    expected = [(1, text_a), (4, text_b), (None, text_c), (6, None)]
    docs_df = make_corpus_df(
        [
            *expected,
            (1, text_a),
            (2, text_a),
            (None, text_b),
            (4, text_a),
            (None, text_c),
            (7, ""),
        ]
    )
    deduplicated_df = drop_near_duplicates(with_conflicting_columns(docs_df))
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(
        with_conflicting_columns(make_corpus_df(expected))
    )


def test_empty_corpus_returns_no_groups():
    assert near_duplicate_groups(make_corpus_df([])).count() == 0


def test_simhash_groups_query_matches_brute_force(spark, sample_dir):
    rows = queries.read_table(spark, sample_dir).select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{fp:016x}", group_id)
        for doc_id, fp, group_id in reference_duplicate_groups(rows)
    ]
    assert any(doc_id != group_id for doc_id, _, group_id in expected)
    assert to_sorted_tuples(
        queries.simhash_groups(spark, sample_dir)
    ) == to_sorted_tuples(expected)
