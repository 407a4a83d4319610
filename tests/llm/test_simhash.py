import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from starmetrics.llm import bk_trees
from starmetrics.llm.bk_trees import BKForest, hamming
from starmetrics.llm.classes import DisjointSets, with_component_ids
from starmetrics.llm.simhash import (
    bucket_masks,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from tests.helpers import CLUSTER_LIKE_CONF, assert_rows, frame
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    ascii_lower,
    find_component_ids,
    spaced_words,
)


def fingerprint(text):
    words = spaced_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1))
        if words
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    adjacency = np.array(
        [
            [(left ^ right).bit_count() <= 3 for right in fingerprints]
            for left in fingerprints
        ]
    )
    ids = [doc_id for doc_id, _ in rows]
    return list(zip(ids, fingerprints, find_component_ids(ids, adjacency)))


@pytest.mark.parametrize(
    ("settings", "shard_size"),
    [({}, 2048), (CLUSTER_LIKE_CONF, 6)],
    ids=["whole", "cut shards"],
)
def test_clusters_match_brute_force_on_edit_chains_and_edge_cases(
    spark, configure, settings, shard_size
):
    configure(settings)
    generator, texts = TextGenerator(5), []
    for _ in range(3):
        words = generator.words(500)
        for _ in range(25):
            words[generator.randrange(500)] = generator.text(1).upper()
            texts.append(" ".join(words))
    generator.shuffle(texts)
    rows = [
        *enumerate(
            [*texts, *EDGE_CASE_TEXTS, "two words", "TWO\twords", "a tie of bits"]
        ),
        (3, texts[3]),
        (4, "one"),
    ]
    expected = brute_force(rows)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 20

    result = find_near_duplicate_clusters(
        documents(spark, rows), shard_size=shard_size
    ).collect()
    assert_rows(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result],
        expected,
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rows = [
        (5, "a b c d"),
        (2, "A  b c d"),
        (None, "a b c d"),
        (9, None),
        (7, ""),
        (5, "p q r"),
        (None, "x y z"),
    ]
    assert_rows(drop_near_duplicates(documents(spark, rows * 2)), [rows[1], *rows[4:]])


@given(
    st.lists(st.tuples(st.integers(-40, 300), st.integers(0, 2)), min_size=1),
    st.integers(0, 5),
)
def test_bk_forest_finds_exact_neighbours_within_bucket(entries, radius):
    fingerprints, buckets = np.array(entries).T
    batches = BKForest.grow(fingerprints[::2], buckets[::2]).search(
        fingerprints, buckets, radius
    )
    is_neighbour = (hamming(fingerprints[:, None], fingerprints[::2]) <= radius) & (
        buckets[:, None] == buckets[::2]
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == list(
        zip(*np.nonzero(is_neighbour))
    )


def test_bk_forest_search_prunes_most_nodes_in_large_tree(monkeypatch):
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    buckets = np.zeros(20_000, np.int64)
    forest = BKForest.grow(fingerprints, buckets)
    visit_counts = []
    monkeypatch.setattr(
        bk_trees,
        "hamming",
        lambda left, right: visit_counts.append(len(left)) or hamming(left, right),
    )
    assert (
        sum(
            len(matches)
            for _, matches in forest.search(fingerprints[:50], buckets[:50], 3)
        )
        == 50
    )
    assert sum(visit_counts) < 50 * 20_000 / 4


@given(
    st.sets(st.integers(0, 63), max_size=3), st.sampled_from([0, 10**6, 10**9, 10**12])
)
def test_fingerprints_within_radius_share_bucket_at_any_corpus_size(
    flipped_bits, corpus_size
):
    difference = sum(1 << bit for bit in flipped_bits)
    assert any(difference & mask == 0 for mask in bucket_masks(3, corpus_size))


def test_bucket_mask_count_grows_with_corpus_size():
    assert [
        len(bucket_masks(3, corpus_size)) for corpus_size in (10**6, 10**9, 10**11)
    ] == [4, 10, 20]


@given(st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11)), min_size=1))
def test_disjoint_sets_merge_transitively(edges):
    disjoint_sets = DisjointSets(12)
    adjacency = np.zeros((12, 12), bool)
    left, right = np.array(edges).T
    disjoint_sets.link(left, right)
    adjacency[left, right] = adjacency[right, left] = True
    ids = np.arange(12)[::-1]
    assert disjoint_sets.representatives(ids).tolist() == find_component_ids(
        ids, adjacency
    )


def test_component_id_is_minimum_id_across_nodes(spark):
    nodes = frame(
        spark,
        "node bigint, smallest_id bigint",
        [(-1, 1), (2, 8), (3, None), (4, 9), (5, 6), (6, 7), (7, 0)],
    )
    edges = frame(spark, "node bigint, other bigint", [(-1, 2), (3, 2), (4, 5), (6, 5)])
    expected = [(-1, 1), (2, 1), (3, 1), (4, 6), (5, 6), (6, 6), (7, 0)]
    assert_rows(with_component_ids(nodes, edges).drop("smallest_id"), expected)
