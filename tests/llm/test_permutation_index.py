import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from fairstars.llm import queries
from fairstars.llm.permutation_index import InvertedFiles, build_index
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, data_dir, make_df


def embeddings(spark, rows):
    return with_conflicting_columns(
        make_df(spark, list(rows), "vec_id long, embedding array<double>").repartition(
            3
        )
    )


def recall(result, matrix, k=20):
    """Validate scores and ranks, then return recall@k against brute force. Every 20th matrix row is a query."""
    neighbors, hits = defaultdict(list), []
    for query_id, rank, vec_id, score in sorted(result.collect()):
        assert rank == len(neighbors[query_id]) + 1 and score == pytest.approx(
            matrix[query_id] @ matrix[vec_id], rel=1e-12
        )
        neighbors[query_id].append((-score, vec_id))
    for query_id in range(0, len(matrix), 20):
        assert len(neighbors[query_id]) == k and neighbors[query_id] == sorted(
            set(neighbors[query_id])
        )
        scores = (matrix * matrix[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        hits += np.isin(
            np.argsort(-scores, kind="stable")[:k],
            [vec_id for _, vec_id in neighbors[query_id]],
        ).tolist()
    return np.mean(hits)


def test_inverted_files_compute_footrule_distance():
    rng = np.random.default_rng(0)
    permutations = np.array([rng.permutation(12)[:5] for _ in range(40)], np.int16)
    ranks = [
        [list(perm).index(pivot) if pivot in perm else 5 for pivot in range(12)]
        for perm in permutations
    ]
    distances = np.abs(np.subtract(ranks, ranks[0])).sum(axis=1)
    assert (
        InvertedFiles(permutations, 12).footrule(permutations[0]).tolist()
        == distances.tolist()
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(strained):
    valid_rows = [
        (0, [1.0, 2.0]),
        (1, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (3, [5.0]),
        (3, [5.0]),
        (4, [-1e200, 0.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    vectors = embeddings(
        strained,
        [*valid_rows, (None, [9.0, 9.0]), *zip(range(20, 200, 20), invalid_vectors)],
    )
    result = build_index(vectors, segment_rows=2).search(
        vectors.filter("vec_id % 20 = 0"), 20
    )
    assert_rows(
        result,
        [
            (0, 1, 3, 5.0),
            (0, 2, 3, 5.0),
            (0, 3, 1, 3.0),
            (0, 4, 2, 3.0),
            (0, 5, 4, -1e200),
        ],
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors = embeddings(spark, rows)
    assert build_index(vectors).search(vectors, 20).isEmpty()


@pytest.mark.parametrize("shape", ["uneven lengths", "common direction", "hot vector"])
def test_recall_on_skewed_distributions(spark, shape):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(8000, 48))
    if shape == "uneven lengths":
        matrix *= rng.lognormal(0, 0.7, (8000, 1))
    elif shape == "common direction":
        matrix += 2
    else:
        matrix[::3] = matrix[0]
    vectors = embeddings(spark, enumerate(matrix.tolist()))
    assert (
        recall(
            build_index(vectors, segment_rows=4000).search(
                vectors.filter("vec_id % 20 = 0"), 20
            ),
            matrix,
        )
        >= 0.9
    )


@pytest.mark.parametrize("target", [0.5, 0.95])
def test_coarse_index_meets_target_and_measures_recall_correctly(spark, target):
    matrix = np.random.default_rng(2).normal(size=(2000, 32))
    vectors = embeddings(spark, enumerate(matrix.tolist()))
    index = build_index(vectors, n_pivots=64, depth=24)
    query_vectors = vectors.filter("vec_id % 20 = 0")
    result = index.search(query_vectors, 20, target)
    measured = index.recall(query_vectors, 20, result)
    assert measured == pytest.approx(
        recall(result, matrix)
    ) and measured == pytest.approx(target, abs=0.04)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_sample_embeddings(spark, scale):
    table = pq.read_table(f"{data_dir(scale)}/embeddings.parquet").sort_by("vec_id")
    result = queries.nearest_embeddings(spark, data_dir(scale))
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert recall(result, np.array(table["embedding"].to_pylist())) >= 0.9
