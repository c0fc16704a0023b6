import numpy as np
import pytest
from pyspark.sql import functions as F

from docket.llm import hard_negatives

COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def brute_force(rows, every):
    ids = np.array([x[0] for x in rows])
    labels = np.array([x[2] for x in rows])
    vectors = np.floor(256 * np.array([x[1] for x in rows])).astype(int)
    for a in np.flatnonzero(ids % every == 0):
        score = vectors @ vectors[a]
        order = np.lexsort((ids, -score))
        order = order[order != a]
        for p in order[labels[order] == labels[a]][:5]:
            fits = (labels[order] != labels[a]) & (50 * score[p] <= 100 * score[order]) & (100 * score[order] <= 95 * score[p])
            for rank, n in enumerate(order[fits][:3], 1):
                yield ids[a], ids[p], rank, ids[n], score[p], score[n]


def mined(spark, rows, every):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = hard_negatives.mine(table.withColumn("pack", F.lit("extra")), F.col("vec_id") % every == 0)
    return sorted(map(tuple, found.select(COLUMNS).collect()))


@pytest.mark.parametrize("dimensions", [2, 5, 64])
def test_equals_comparing_all(spark, monkeypatch, dimensions):
    monkeypatch.setattr(hard_negatives, "BLOCK", 64)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 16)
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(6, dimensions))
    rows = [(i, (centres[i % 6] + rng.normal(size=dimensions) / 4).astype(np.float32).tolist(), int(rng.integers(3))) for i in range(900)]
    assert mined(spark, rows, 10) == sorted(brute_force(rows, 10))


def test_one_vector_in_a_third_of_the_rows(spark):
    rng = np.random.default_rng(3)
    common = rng.normal(size=8).astype(np.float32).tolist()
    rows = [(i, common if i % 3 == 0 else rng.normal(size=8).astype(np.float32).tolist(), i % 4) for i in range(600)]
    assert mined(spark, rows, 20) == sorted(brute_force(rows, 20))


def test_rows_that_take_no_part(spark):
    good = [(10, [1.0, 0.0], 1), (11, [1.0, 0.0], 1), (12, [0.75, 0.5], 2)]
    odd = [(20, None, 1), (21, [1.0, None], 1), (22, [float("nan"), 0.0], 1), (23, [1.0, float("inf")], 2), (24, [0.8, 0.1], None), (25, [], 1)]
    assert mined(spark, good + odd + good, 10) == [(10, 11, 1, 12, 65536, 49152)]
    assert mined(spark, [], 10) == []


def test_blocks_out_of_reach_are_not_read():
    least, greatest = np.array([0.0, 2.0]), np.array([1.0, 3.0])
    low, high = hard_negatives._bounds(np.array([[1.0, -1.0], [2.0, 1.0]]), least, greatest)
    assert (low.tolist(), high.tolist()) == ([-3.0, 2.0], [-1.0, 5.0])


def test_the_curve_visits_neighbours():
    cells = np.array([[i, j, k] for i in range(8) for j in range(8) for k in range(8)]).T
    place = hard_negatives.hilbert_place(cells, 3)
    assert sorted(place.tolist()) == list(range(512))
    assert (np.abs(np.diff(cells[:, np.argsort(place)], axis=1)).sum(axis=0) == 1).all()
