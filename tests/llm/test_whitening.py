import numpy as np

from vibralert.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, fact string, whitened int"


def checked(spark, rows, count_copies=True, components=8):
    """Whiten ``rows`` and compare every value with one plain computation; returns the rows."""
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(4)
    result, fit = whitening.whiten(vectors, components=components, count_copies=count_copies)
    found = result.collect()
    usable = [(i, v) for i, v, *_ in rows if v and None not in v and np.isfinite(v).all() and len(v) == len(rows[0][1])]
    codes = np.floor(1024 * np.array([v for _, v in usable], np.float32).astype(float)).astype(np.int64) + 100_000
    fitted = codes if count_copies else np.unique(codes, axis=0)
    count, sums = len(fitted), fitted.sum(axis=0)
    centred = fitted - sums / count
    values, axes = np.linalg.eigh(centred.T @ centred / count)
    order = [i for i in np.argsort(-values)[:components] if values[i] > 1e-9]
    wanted = np.abs((codes - sums / count) @ axes[:, order] / np.sqrt(values[order]))
    assert fit.count == count and np.allclose(fit.explained(), values[order] / values.sum(), rtol=1e-9) and fit.identity_error < 1e-9
    own = {i: (w, int(d)) for (i, _), w, d in zip(usable, wanted, ((count * codes.astype(object) - sums) ** 2).sum(axis=1))}
    assert sorted(row.vec_id for row in found) == sorted(i for i, _ in usable)
    for row in found:
        assert np.allclose(np.abs(row.whitened), own[row.vec_id][0], atol=1e-8) and int(row.deviation) == own[row.vec_id][1]
        assert row.fact == f"row {row.vec_id}"  # other columns stay
    return found


def some_vectors(count=300, width=12):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(count, width)) @ draw.normal(size=(width, width)) / 9
    vectors[:100] = vectors[0]  # a third of all rows are copies
    vectors[100:120] = vectors[100]
    rows = [(i, v.tolist(), f"row {i}", 1) for i, v in enumerate(vectors.astype(np.float32))]
    odd = [None, [], [1.0] * 5, [None] * width, [float("nan")] * width, [float("inf")] * width, [0.0] * width]
    return rows + [(1000 + i, v, f"row {1000 + i}", 1) for i, v in enumerate(odd)]


def test_whitening_equals_plain_computation(spark):
    checked(spark, some_vectors())


def test_copies_may_count_once(spark):
    checked(spark, some_vectors(), count_copies=False, components=3)


def test_hot_vectors_join_like_others(spark, monkeypatch):
    monkeypatch.setattr("vibralert.llm.hot_keys.SHARE", 10)  # so that only the largest group is hot
    checked(spark, some_vectors())


def test_directions_without_variance_have_no_component(spark):
    rows = [(i, [float(i), 2.0 * i, 1.0], f"row {i}", 1) for i in range(10)]
    assert {len(row.whitened) for row in checked(spark, rows)} == {1}


def test_entries_of_any_size(spark):
    rows = [(i, [3e38 if i else -3e38, float(i)], f"row {i}", 1) for i in range(5)]
    result, fit = whitening.whiten(spark.createDataFrame(rows, SCHEMA))
    assert fit.count == result.count() == 5
    big, count = np.array([[1 << 30, 0], [-(1 << 30), 0]]), 1 << 40
    assert (whitening.deviations(big, count, np.array([0, 5])) == [[count << 30, -5], [-count << 30, -5]]).all()


def test_nothing_to_fit(spark):
    equal = spark.createDataFrame([(i, [1.0, 2.0], "", 1) for i in range(4)], SCHEMA)
    for vectors in (equal, equal.where("false")):
        result, fit = whitening.whiten(vectors)
        assert fit is None and result.count() == 0 and result.columns == ["vec_id", "embedding", "fact", "whitened", "deviation"]
