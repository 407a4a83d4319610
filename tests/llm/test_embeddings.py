import math

import numpy as np
import pytest

from starmetrics.llm.embeddings import near_duplicate_vectors
from starmetrics.llm.multi_index import MultiIndex, normalise_rows
from tests.helpers import assert_rows, frame
from tests.llm.corpora import find_component_ids

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_clustered_vectors(count, dim=32):
    """Generate labelled, clustered vectors, with a third in one cluster and many cosine similarities near 0.98."""
    rng = np.random.default_rng(6)
    centroids = normalise_rows(rng.normal(size=(count // 6, dim)))
    cluster_ids = np.where(
        rng.random(count) < 1 / 3, 0, rng.integers(len(centroids), size=count)
    )
    vectors = centroids[cluster_ids] + rng.normal(
        0, math.sqrt(0.02 / dim), (count, dim)
    )
    return vectors * rng.uniform(0.1, 10, (count, 1)), rng.integers(2, size=count)


def search(spark, vectors, labels, **options):
    df = frame(
        spark, SCHEMA, zip(range(len(labels)), vectors.tolist(), labels.tolist())
    ).repartition(3)
    result = np.array(sorted(near_duplicate_vectors(df, **options).collect()))
    adjacency = (normalise_rows(vectors) @ normalise_rows(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    return result, adjacency


def test_recall_against_brute_force_with_fine_grid_and_small_sample(spark):
    result, adjacency = search(
        spark,
        *make_clustered_vectors(3000),
        cell_size=2,
        sample_size=400,
        shard_size=256
    )
    true_degrees = adjacency.sum(axis=1) - 1
    assert (result[:, 1] <= true_degrees).all()
    for mask in true_degrees < 20, true_degrees >= 20:
        assert result[mask, 1].sum() >= 0.98 * true_degrees[mask].sum() > 0


def test_sharded_cell_counts_each_edge_once(spark):
    vectors, labels = make_clustered_vectors(300)
    vectors[200:220], labels[200:220] = vectors[0], labels[0]
    result, adjacency = search(spark, vectors, labels, cell_size=1000, shard_size=32)
    component_ids = find_component_ids(range(300), adjacency)
    assert result.tolist() == [
        [i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i]
        for i in range(300)
    ]


def test_invalid_vectors_have_no_matches_and_duplicate_rows_count_once(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(id_, vector, 1) for id_, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    duplicates = [
        (31, [1.0, 2.0], 1),
        (31, [1.0, 2.0], 1),
        (30, [1e300, 2e300], 1),
        (32, [1e-310, 2e-310], 1),
    ]
    result = near_duplicate_vectors(
        frame(spark, SCHEMA, [*rows, *duplicates, (None, [1.0, 2.0], 1)])
    )
    expected = [(id_, 0, id_, True) for id_, _, _ in rows] + [
        (id_, 2, 30, id_ == 30) for id_, _, _ in duplicates
    ]
    assert_rows(result, [*expected, (None, 0, None, True)])


@pytest.mark.parametrize("slack", [0.0, 0.3, 99.0])
def test_traversal_visits_cells_within_slack_nearest_first(slack):
    rng = np.random.default_rng(7)
    index = MultiIndex(rng.random((5, 2)), rng.random((5, 3)), slack)
    vectors = rng.random((40, 5))
    centroids = np.array(
        [[*left, *right] for left in index.left for right in index.right]
    )
    vec_ids, cells = index.traverse(vectors)
    for i, vector in enumerate(vectors):
        distances = ((centroids - vector) ** 2).sum(axis=1)
        assert cells[vec_ids == i].tolist() == [
            c for c in distances.argsort() if distances[c] <= distances.min() + slack
        ]
