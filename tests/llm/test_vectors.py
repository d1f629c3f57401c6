"""Vector search and near-duplicate vectors, against all pairs."""

import math

import numpy as np
import pytest

from tickerlens.llm import top_vectors, vector_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def rows():
    """Random vectors with groups of near copies and equal copies, and vectors that cannot be compared."""
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((700, 32)).astype(np.float32)
    for i in range(300, 420):
        vectors[i] = vectors[i % 12] + 0.08 * rng.standard_normal(32)
    vectors[420:430] = vectors[3]
    found = [(i, (v / np.linalg.norm(v)).tolist(), None if i % 50 == 0 else i % 3) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 32, [math.nan] * 32, [math.inf] + [0.0] * 31, [None] * 32]
    return found + [(1000 + i, v, 1) for i, v in enumerate(odd)]


def test_search_equals_sorting_all_scores(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    usable = [(i, np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int)) for i, v, _ in rows if v and None not in v and np.isfinite(v).all()]
    expected = []
    for q, a in usable:
        if q % 100 == 0:
            best = sorted((-int(a @ b), i) for i, b in usable if i != q)[:10]
            expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, top_vectors.nearest_embeddings(spark, str(tmp_path)).collect())) == sorted(expected)


def test_search_breaks_ties_by_id():
    ones = np.ones((40, 4), np.int64)
    query, found, score = top_vectors.threshold_search(ones[:1], np.array([5]), ones, np.arange(40)[::-1], 6)
    assert sorted(found.tolist()) == [0, 1, 2, 3, 4, 6] and set(score.tolist()) == {4} and set(query.tolist()) == {5}


def test_links_equal_all_pairs(spark, rows):
    found = {r["vec_id"]: r for r in vector_duplicates.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    usable = [(i, np.array(v, np.float32).astype(float), label) for i, v, label in rows if i < 1000]
    links = total = 0
    for i, a, label in usable:
        near = [j for j, b, other in usable if j != i and label is not None and label == other and a @ b >= 0.98 * np.linalg.norm(a) * np.linalg.norm(b)]
        assert found[i]["n_links"] <= len(near)
        links, total = links + found[i]["n_links"], total + len(near)
    assert total > 100 and links >= 0.9 * total
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i for i in range(1000, 1006))


def test_empty_tables(spark, rows):
    none = spark.createDataFrame(rows, SCHEMA).limit(0)
    assert vector_duplicates.near_vectors(none).count() == 0
    assert top_vectors.top_vectors(none.selectExpr("vec_id", "array(1L) as vector"), none.selectExpr("vec_id", "array(1L) as vector")).count() == 0
