"""Hard negatives against a ranking of all rows for every anchor."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from barwise.llm import hard_negatives as H
from barwise.llm import vector_blocks as V


def ranked(rows: list[tuple[int, list[float], int]], every: int) -> set[tuple[int, ...]]:
    """Expected rows for anchors whose id is divisible by ``every``."""
    width = max(len(v) for _, v, _ in rows)
    ids, labels = (np.array([r[i] for r in rows]) for i in (0, 2))
    matrix = np.floor(256 * np.array([v + [0.0] * (width - len(v)) for _, v, _ in rows])).astype(int)
    found = set()
    for at in np.flatnonzero(ids % every == 0):
        scores = matrix @ matrix[at]
        order = np.lexsort((ids, -scores))
        for p in [r for r in order if labels[r] == labels[at] and r != at][:5]:
            near = [r for r in order if labels[r] != labels[at] and 80 * scores[p] <= 100 * scores[r] <= 100 * scores[p]]
            found |= {(int(ids[at]), int(ids[p]), n, int(ids[r]), int(scores[p]), int(scores[r])) for n, r in enumerate(near[:5], 1)}
    return found


def test_negatives_equal_a_full_ranking(spark, monkeypatch):
    monkeypatch.setattr(H, "CANDIDATE_ROWS", 200)
    monkeypatch.setattr(H, "ANCHOR_ROWS", 20)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 12))
    common = centres[0].tolist()
    rows = [
        (i, common if i % 3 == 0 else (centres[i % 6] + rng.normal(size=12) * rng.choice([0.01, 0.3, 2])).tolist(), int(rng.integers(0, 4)))
        for i in range(1200)
    ]
    rows += [(2000, [0.0] * 12, 1), (2010, common[:5], 2), (2020, common, 77)]  # no scores above zero; short; no positives
    odd = [
        (3000, None, 1), (3010, common, None), (3020, [math.nan] * 12, 1), (3030, [math.inf] * 12, 1), (3040, [1.0, None], 1),
        (None, common, 1), rows[0],
    ]
    table = spark.createDataFrame(
        [(*r, 1, "x", 2.0) for r in rows + odd], "vec_id long, embedding array<double>, label int, id int, v string, block double"
    )
    found = [tuple(r) for r in H.hard_negatives(table, F.col("id") % 10 == 0).collect()]
    assert set(found) == ranked(rows, 10) and len(found) == len(set(found))
    few = table.where("vec_id in (0, 1)")
    assert H.hard_negatives(few, F.col("id") % 10 == 0).count() == len(ranked(rows[:2], 10))
    assert H.hard_negatives(table.where("false"), F.col("id") % 10 == 0).count() == 0


def test_tree_bounds_hold_and_spare_candidates():
    rng = np.random.default_rng(3)
    anchors = np.floor(256 * (rng.normal(size=10) + 0.05 * rng.normal(size=(40, 10))))
    there = np.floor(256 * rng.normal(size=(500, 10)))
    scored = 0

    def wanted(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        exact = there @ anchors[at]
        assert (low <= exact).all() and (exact <= high).all()
        return high >= np.sort(exact)[-20]

    for at, rows, scores in H.bounded_scores(anchors, there, wanted):
        assert (scores == there[rows] @ anchors[at]).all()
        scored += len(rows)
    assert scored < 0.5 * anchors.shape[0] * there.shape[0]


def test_all_blocks_meet_once_in_a_bounded_number_of_tasks(spark, monkeypatch):
    monkeypatch.setattr(V, "HELD_ROWS", 20)
    monkeypatch.setattr(V, "MOST_TASKS", 7)
    rows = spark.range(300).select("id", F.array(F.col("id").cast("double")).alias("v"))

    def pairs(part: V.Block, block: V.Block):
        a, b = (x.ravel() for x in np.meshgrid(part[0], block[0]))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    for every in (3, 30):  # more groups of queries than tasks, and fewer
        met = V.meet(rows.where(F.col("id") % every == 0), rows, (5, 20), pairs, "a long, b long")
        assert met.select(F.spark_partition_id()).distinct().count() <= 7
        assert met.count() == met.distinct().count() == 300 // every * 300
