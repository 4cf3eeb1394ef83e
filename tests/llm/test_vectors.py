import numpy as np
import pytest

from vibralert.llm import nearest_vectors
from vibralert.llm.nearest_vectors import nearest

SCHEMA = "vec_id long, embedding array<float>"


def test_recall_and_exact_scores(spark):
    draw = np.random.default_rng(0)
    centres = draw.normal(size=(20, 32))
    vectors = (centres[draw.integers(0, 20, 3000)] + 0.6 * draw.normal(size=(3000, 32))).astype(np.float32)
    vectors[1500:1700] = vectors[100]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(10_000, None), (10_100, [0.0] * 32), (10_200, [float("nan")] * 32), (10_300, [None] * 32), (None, rows[0][1])]
    stored = spark.createDataFrame(rows, SCHEMA)
    found = nearest(stored.where("vec_id % 100 = 0"), stored).collect()
    assert {row.query_id for row in found} == set(range(0, 3000, 100))
    hits = 0
    for query in range(0, 3000, 100):
        score = np.sqrt(np.square(vectors.astype(np.float64) - vectors[query].astype(np.float64)).sum(axis=1))
        order = [i for i in np.argsort(score, kind="stable") if i != query][:10]
        own = sorted((row.rank, row.vec_id, row.score) for row in found if row.query_id == query)
        assert [rank for rank, *_ in own] == list(range(1, 11))
        assert all(abs(score[i] - s) < 1e-12 for _, i, s in own)
        hits += len({i for _, i, _ in own} & set(order))
        if query == 100:
            assert [i for _, i, _ in own] == order  # ties go to smaller ids
    assert hits >= 0.9 * 300


def test_buckets_grow_in_small_steps():
    wide = [max(1, 2 * nearest_vectors.directions(count, 64)) for count in range(100_000, 40_000_000, 100_000)]
    assert wide[0] == 1 and wide[-1] == 128 and all(a <= b <= 2 * a for a, b in zip(wide, wide[1:]))


@pytest.mark.parametrize("bucket", [1, 4, 15])
def test_recall_with_a_second_rotation(spark, monkeypatch, bucket):
    monkeypatch.setattr(nearest_vectors, "BUCKET", bucket)
    assert nearest_vectors.directions(3000, 64) == {1: 12, 4: 3, 15: 1}[bucket]
    draw = np.random.default_rng(0)
    vectors = draw.normal(size=(20, 64))[draw.integers(0, 20, 3000)] + 1.5 * draw.normal(size=(3000, 64))
    stored = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(row.query_id, row.vec_id) for row in nearest(stored.where("vec_id % 100 = 0"), stored).collect()}
    hits = 0
    for query in range(0, 3000, 100):
        order = np.argsort(np.square(vectors - vectors[query]).sum(axis=1), kind="stable")
        hits += sum((query, int(i)) in found for i in order[1:11])
    assert hits >= 0.9 * 300


def test_few_vectors_are_all_returned(spark):
    stored = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(4)], SCHEMA)
    found = nearest(stored.where("vec_id = 0"), stored).orderBy("rank").collect()
    assert [row.vec_id for row in found] == [1, 2, 3]
    assert nearest(stored, stored.where("false")).count() == 0


def test_repeated_rows_take_no_places(spark):
    once = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(40)], SCHEMA)
    found = nearest(once.where("vec_id = 0"), once.union(once)).orderBy("rank").collect()
    assert [row.vec_id for row in found] == list(range(1, 11))
