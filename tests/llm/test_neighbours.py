"""Test graph-based nearest neighbour search against brute-force inner products."""

import math

import numpy as np
import pytest

from tests.llm.corpus import ordered
from winledger.llm.neighbours import GraphIndex
from winledger.llm.proximity_graph import robust_prune
from winledger.operators.frames import create_literal_df


def create_vectors_df(spark, rows):
    df = create_literal_df(spark, rows, "vec_id long, embedding array<float>")
    return df.selectExpr(
        "*", "'extra' AS shard", "'extra' AS vector", "'extra' AS score"
    ).repartition(3)


@pytest.mark.parametrize("shape", ["uneven lengths", "tight clusters"])
def test_search_has_high_recall_and_exact_scores(spark, shape):
    rng = np.random.default_rng(15)
    points = rng.normal(size=(8_000, 32))
    if shape == "uneven lengths":
        points *= rng.lognormal(0, 0.5, (len(points), 1))
    else:
        points += 8 * rng.normal(size=(40, 32))[rng.integers(40, size=len(points))]
    points = points.astype(np.float32).astype(np.float64)
    scores = points @ points[::40].T
    scores[np.arange(0, 8_000, 40), np.arange(200)] = -np.inf
    expected = {
        (40 * query, int(vec_id))
        for query in range(200)
        for vec_id in np.argsort(-scores[:, query])[:20]
    }

    vectors_df = create_vectors_df(spark, enumerate(points.tolist()))
    index = GraphIndex.build(vectors_df)
    queries_df = vectors_df.filter("vec_id % 40 = 0")
    actual = index.search(queries_df).collect()
    recall = len(expected & {(row.query_id, row.vec_id) for row in actual}) / len(
        expected
    )
    assert (
        len(actual) == len(expected)
        and recall >= 0.95
        and index.recall(queries_df) == pytest.approx(recall)
    )
    assert all(
        row.score == pytest.approx(scores[row.vec_id, row.query_id // 40], rel=1e-12)
        for row in actual
    )


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark):
    random_vectors = np.random.default_rng(16).uniform(-1, 1, (300, 3)).tolist()
    vectors_df = create_vectors_df(
        spark,
        [(i, [2.0, 2.0, 2.0] if i % 2 else random_vectors[i // 2]) for i in range(600)],
    )
    neighbours_df = GraphIndex.build(vectors_df).search(
        vectors_df.filter("vec_id IN (3, 599)"), k=4, block_rows=1
    )
    assert [row[2] for row in ordered(neighbours_df.collect())] == [
        1,
        5,
        7,
        9,
        1,
        3,
        5,
        7,
    ]


def test_invalid_vectors_are_ignored(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [3.0, 1.0]),
        (2, [3.0, 1.0]),
        (3, [-(2.0**100), 0.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    vectors_df = create_vectors_df(
        spark, [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    assert ordered(
        GraphIndex.build(vectors_df).search(vectors_df.filter("vec_id != 3")).collect()
    ) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, -(2.0**100)),
        (2, 1, 1, 3.0),
        (2, 2, 3, -3 * 2.0**100),
    ]


def test_robust_prune_drops_occluded_neighbour_unless_alpha_is_large():
    angles = np.radians([0, 10, 20, -30])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    actual = [
        robust_prune(points, np.array([0]), np.array([[3, 2, 1, -1]]), 3, alpha)[
            0
        ].tolist()
        for alpha in (1.2, 3)
    ]
    assert actual == [[1, 3, -1], [1, 2, 3]]


def test_empty_input_returns_no_rows(spark):
    assert (
        GraphIndex.build(create_vectors_df(spark, []))
        .search(create_vectors_df(spark, []))
        .isEmpty()
    )
