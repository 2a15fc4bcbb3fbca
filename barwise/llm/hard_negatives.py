"""Mines hard negatives: for an anchor and each of its positives, other labels' rows that score just below it.

A block of anchors is joined into a minimum spanning tree.  Along an edge an inner
product changes by at most the edge's length times the candidate's norm, so the
scores at a parent bound those at its child.  Only candidates whose bounds
overlap a window of wanted scores are scored again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.vector_blocks import Block, best, meet, usable_vectors
from barwise.session import materialize

CANDIDATE_ROWS, ANCHOR_ROWS = 4096, 512
#: From anchor, candidates' lower and upper bounds to those that need their score.
Wanted = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def spanning_tree(points: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """(point, parent, distance) of a minimum spanning tree, parents first; the root is its own parent."""
    near, parent = np.full(len(points), np.inf), np.zeros(len(points), np.int64)
    at = 0
    for _ in range(len(points)):
        yield at, int(parent[at]), 0.0 if parent[at] == at else float(np.sqrt(near[at]))
        far = ((points - points[at]) ** 2).sum(axis=1)
        near[at] = -1
        closer = far < near
        near[closer], parent[closer] = far[closer], at
        at = int(np.argmin(np.where(near < 0, np.inf, near)))


def bounded_scores(
    anchors: np.ndarray, candidates: np.ndarray, wanted: Wanted
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(anchor, candidates, scores) for each anchor and those candidates that ``wanted`` asks for by their bounds."""
    norms = np.sqrt((candidates**2).sum(axis=1))
    low, high = np.empty((2, len(anchors), len(candidates)))
    for at, parent, edge in spanning_tree(anchors):
        if at == parent:
            low[at] = high[at] = candidates @ anchors[at]
        else:
            reach = edge * norms * (1 + 1e-9) + 1e-3  # rounding doesn't make a bound too tight
            low[at], high[at] = low[parent] - reach, high[parent] + reach
        rows = np.flatnonzero(wanted(at, low[at], high[at]))
        scores = candidates[rows] @ anchors[at]
        low[at, rows] = high[at, rows] = scores
        yield at, rows, scores.astype(np.int64)


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices, the narrower one filled up with zeros."""
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    k: int = 5,
    window: tuple[int, int] = (80, 100),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor and positive.

    Components become floor(``scale`` * x); a score is the integer inner
    product with the anchor, and higher ones come first, ties by smaller id.
    ``is_anchor`` is a condition on the column ``id``.  An anchor's positives
    are its first ``positives`` other rows of the same label.  Negatives are the
    first ``k`` rows of other labels whose score lies between the two
    percentages ``window`` of the positive's score; there are none if that is
    negative.  Fewer rows give them all.

    Labels are numbers.  Rows without an id, a label or a vector, or with a
    null or non-finite component take no part; of rows that repeat an id the one
    with the smallest label and vector counts.  A shorter vector is filled up with
    zeros.  Integers and scores must fit 53 bits.  Other columns are ignored.
    """
    # the label travels as the first component
    coded = vectors.select(
        F.col(id_col).alias("id"),
        F.concat(F.array(F.col(label_col).cast("double")), F.col(vector_col).cast("array<double>")).alias("v"),
    )
    whole = F.transform("v", lambda x, i: F.when(i == 0, x).otherwise(F.floor(x * scale).cast("double")))
    rows = usable_vectors(coded, "id", "v", "hard-negatives").select("id", whole.alias("v"))
    anchors = rows.where(is_anchor)

    def find_positives(part: Block, block: Block) -> Iterator[pa.RecordBatch]:
        (anchor_ids, asked), (ids, there) = part, block
        left, right = same_width(asked[:, 1:], there[:, 1:])
        of_label = {label: there[:, 0] == label for label in np.unique(asked[:, 0])}

        def wanted(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            same = of_label[asked[at, 0]] & (ids != anchor_ids[at])
            sure = low[same]
            return same & (high >= (np.partition(sure, -positives)[-positives] if len(sure) > positives else -np.inf))

        for at, found, scores in bounded_scores(left, right, wanted):
            top = best(scores, ids[found], positives)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(top), anchor_ids[at])), pa.array(ids[found[top]]), pa.array(scores[top])],
                ["anchor_id", "positive_id", "positive_score"],
            )

    sizes = (ANCHOR_ROWS, CANDIDATE_ROWS)
    found = meet(anchors, rows, sizes, find_positives, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = materialize(
        found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives), "hard-negatives"
    )

    def find_negatives(part: Block, block: Block) -> Iterator[pa.RecordBatch]:
        (anchor_ids, asked), (ids, there) = part, block
        left, right = same_width(asked[:, 1 + positives :], there[:, 1:])
        least, most = (np.array(window)[:, None, None] * asked[:, 1 : 1 + positives]) / 100

        def wanted(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            hit = np.zeros(len(ids), bool)
            for a, b in zip(least[at], most[at]):
                hit |= (high >= a - 1) & (low <= b + 1)  # false where there is no positive
            return hit & (there[:, 0] != asked[at, 0])

        for at, rows, scores in bounded_scores(left, right, wanted):
            for place, score in enumerate(asked[at, 1 : 1 + positives], 1):
                inside = np.flatnonzero((window[0] * score <= 100 * scores) & (100 * scores <= window[1] * score))
                top = inside[best(scores[inside], ids[rows[inside]], k)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(top), anchor_ids[at])), pa.array(np.full(len(top), place, np.int32)),
                     pa.array(ids[rows[top]]), pa.array(scores[top])],
                    ["anchor_id", "place", "negative_id", "negative_score"],
                )

    # an anchor's vector carries its label, its positives' scores (NaN for missing ones), then its components
    scores = near.groupBy(F.col("anchor_id").alias("id")).agg(F.map_from_entries(F.collect_list(F.struct("place", "positive_score"))).alias("scores"))
    slots = F.array(*[F.coalesce(F.try_element_at("scores", F.lit(p)).cast("double"), F.lit(float("nan"))) for p in range(1, positives + 1)])
    asked = anchors.join(scores, "id").select("id", F.concat(F.slice("v", 1, 1), slots, F.expr("slice(v, 2, size(v))")).alias("v"))
    hard = meet(asked, rows, sizes, find_negatives, "anchor_id long, place int, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    return (
        hard.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .join(near, ["anchor_id", "place"])
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
