"""Approximate nearest neighbours through a permutation index.

Pivots are directions at right angles, fitted on a bounded sample of the
vectors, and their opposites; each vector is described by its nearest pivots in
order.  The index posts every distinct vector in the inverted
files of those pivots, with the pivot's place in its order.  A query reads the
files of its own nearest pivots, ranks what it finds by the footrule distance of
the two orders, scaled by the vectors' lengths, and the closest are ranked again
by their true inner product.  How many that takes is measured in every block on
some of the queries, so recall holds for wide vectors and for lengths that vary.
Only then do the best vectors stand for the rows that have them, so many equal
rows take no other vector's place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.vector_blocks import Block, best, search_blocks, usable_vectors


def signed_directions(sample: list[list[float]]) -> np.ndarray:
    """Orthonormal directions that span the sample, and their opposites."""
    width = max(map(len, sample), default=1)
    rows = np.array([v + [0.0] * (width - len(v)) for v in sample]).reshape(-1, width)
    directions = np.linalg.qr(rows.T)[0].T
    return np.concatenate([directions, -directions])


def nearest_pivots(matrix: np.ndarray, pivots: np.ndarray, places: int) -> np.ndarray:
    """For each row the numbers of its nearest pivots by direction, nearest first."""
    width = min(matrix.shape[1], pivots.shape[1])
    near = matrix[:, :width] @ pivots[:, :width].T
    return np.argsort(-near, axis=1, kind="stable")[:, :places]


def inverted_files(orders: np.ndarray, n_pivots: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each pivot the rows that have it in their order, and its place there."""
    rows, places = np.divmod(np.argsort(orders, axis=None, kind="stable"), orders.shape[1])
    cuts = np.searchsorted(np.sort(orders, axis=None), np.arange(1, n_pivots))
    return list(zip(np.split(rows, cuts), np.split(places, cuts)))


def footrule_gains(order: np.ndarray, files: list[tuple[np.ndarray, np.ndarray]], n_rows: int) -> np.ndarray:
    """How much shared pivots bring each row's footrule distance below that of disjoint orders.

    A pivot missing from an order counts as standing right behind its end, so a
    shared one at places i and j saves (m - i) + (m - j) - |i - j|, which is
    2 * (m - max(i, j)) for orders of m pivots.
    """
    gains = np.zeros(n_rows, np.int32)
    for place, pivot in enumerate(order):
        rows, places = files[pivot]
        gains[rows] += 2 * (len(order) - np.maximum(places, place))
    return gains


def closest(nearness: np.ndarray, most: int) -> np.ndarray:
    """Positions of the ``most`` highest values, and of all that equal the last of them."""
    if len(nearness) <= most:
        return np.arange(len(nearness))
    return np.flatnonzero(nearness >= np.partition(nearness, len(nearness) - most)[len(nearness) - most])


def rows_to_rerank(nearness: list[np.ndarray], scores: np.ndarray, k: int, recall: float) -> int:
    """How many of the nearest must be compared exactly to find the share ``recall`` of the ``k`` best scores.

    Each row of ``scores`` holds one trial query's true inner products, beside
    its ``nearness`` to the same vectors.
    """
    needed = []
    for near, true in zip(nearness, scores):
        top = np.argpartition(-true, k - 1)[:k] if len(true) > k else np.arange(len(true))
        needed.append(len(near) - np.searchsorted(np.sort(near), near[top], side="right") + 1)
    return int(np.quantile(np.concatenate(needed), recall, method="higher"))


def equal_rows(ids: np.ndarray, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers with equal rows side by side, by rising id, and where each distinct row starts, with the end last.

    Distinct rows come in an order that depends on their contents only.
    """
    plain = np.ascontiguousarray(matrix + 0.0)  # no negative zeros
    number = np.unique(plain.view(f"V{plain.itemsize * plain.shape[1]}").ravel(), return_inverse=True)[1]
    order = np.lexsort((ids, number))
    return order, np.append(np.flatnonzero(np.diff(number[order], prepend=-1)), len(ids))


def near_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    sample_rows: int = 1024,
    recall: float = 0.97,
    trials: int = 32,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """(query_id, rank, vec_id, score): about the ``k`` largest inner products of every query.

    ``is_query`` is a condition on the column ``id``.  ``sample_rows`` bounds the
    sample that pivots are fitted on; every usable row is indexed.  In each block
    of candidates ``trials`` of the queries are compared with all vectors, which
    tells how many of the closest by footrule distance the other queries must
    compare exactly to find the share ``recall`` of the block's ``k`` best.  Where
    vectors have no structure that pivots could use, that may be most of them.

    Scores are exact, in double precision; ties go to the smaller id.  Rows
    without an id, without a vector, with a null or non-finite component, or
    with zeros only take no part; of rows that repeat an id the smallest vector
    counts.
    """
    rows = usable_vectors(vectors, id_col, vector_col, "near-vectors").where(F.exists("v", lambda x: x != 0))
    sample = rows.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(sample_rows).collect()
    pivots = signed_directions([r["v"] for r in sample])
    places = max(1, len(pivots) // 4)  # half of the directions, each with one of its two signs

    def search(asked: Block, there: Block) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        ids, matrix = there
        order, starts = equal_rows(ids, matrix)
        first, ends = order[starts[:-1]], np.minimum(starts[1:], starts[:-1] + k + 1)
        distinct, n = matrix[first], len(first)
        files = inverted_files(nearest_pivots(distinct, pivots, places), len(pivots))
        lengths = np.sqrt((distinct**2).sum(axis=1))
        width = min(matrix.shape[1], asked[1].shape[1])
        orders = nearest_pivots(asked[1], pivots, places)
        by_id = np.argsort(asked[0])
        tried = by_id[np.unique(np.linspace(0, len(by_id) - 1, trials).astype(int))]
        most = rows_to_rerank(
            [footrule_gains(orders[q], files, n) * lengths for q in tried],
            asked[1][tried, :width] @ distinct[:, :width].T,
            k + 1,  # the query's own vector is among them
            recall,
        )
        for q, near in enumerate(orders):
            close = closest(footrule_gains(near, files, n) * lengths, max(most, k + 1))
            scores = (distinct[close, :width] * asked[1][q, :width]).sum(axis=1)
            top = best(scores, ids[first[close]], k + 1)
            rows_of = [order[starts[c] : ends[c]] for c in close[top]]
            found, scores = np.concatenate(rows_of), np.repeat(scores[top], [len(r) for r in rows_of])
            other = ids[found] != asked[0][q]
            found, scores = found[other], scores[other]
            top = best(scores, ids[found], k)
            yield np.full(len(top), q), found[top], scores[top]

    return search_blocks(rows, is_query, k, search, "double")
