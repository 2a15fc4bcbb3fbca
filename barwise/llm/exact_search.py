"""Exact top-k search by inner product over sparse integer rows, one term at a time.

A block of candidates is turned into posting lists: for each dimension, the rows
with a weight there.  Each query walks its own non-zero dimensions and adds
weighted postings into an array with one score for every candidate of the
block, from which a partition step picks the best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.vector_blocks import Block, best, search_blocks, usable_vectors


#: From this share of rows with a weight, adding to every row takes less time than picking those rows.
WHOLE_SHARE = 0.25


def postings(matrix: np.ndarray) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """For each dimension the rows that have a weight, and the weights.

    Where many rows have one, the list covers all rows, given as a slice, with
    zeros for the others.
    """
    lists = []
    for weights in matrix.T:
        rows = np.flatnonzero(weights)
        full = len(rows) >= WHOLE_SHARE * len(weights)
        lists.append((slice(None) if full else rows, np.ascontiguousarray(weights if full else weights[rows])))
    return lists


def sum_type(queries: np.ndarray, candidates: np.ndarray) -> type:
    """The smaller integer type if no sum of products of two rows can leave it, else the larger."""
    largest = np.abs(queries).max(initial=1) * np.abs(candidates).max(initial=1)
    return np.int32 if largest * candidates.shape[1] < 2**31 else np.int64


def exact_top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest integer inner products of every query.

    Components become floor(``scale`` * x).  ``is_query`` is a condition on the
    column ``id``; every other usable row is a candidate, so fewer than ``k``
    others give them all.  Ties go to the smaller id.  Rows without an id,
    without a vector, or with a null or non-finite component take no part; of
    rows that repeat an id the smallest vector counts.  Integers and scores must
    fit 53 bits.
    """

    def search(asked: Block, there: Block) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        ids, matrix = there
        number = sum_type(asked[1], matrix)
        lists = postings(matrix.astype(number))
        scores = np.empty(len(ids), number)
        for q, (own, query) in enumerate(zip(asked[0], asked[1].astype(number))):
            scores[:] = 0
            for term in np.flatnonzero(query[: len(lists)]):
                rows, weights = lists[term]
                scores[rows] += query[term] * weights
            found = best(scores, ids, k + 1)
            found = found[ids[found] != own][:k]
            yield np.full(len(found), q), found, scores[found].astype(np.int64)

    rows = usable_vectors(vectors, id_col, vector_col, "exact-search")
    whole = rows.select("id", F.transform("v", lambda x: F.floor(x * scale).cast("double")).alias("v"))
    return search_blocks(whole, is_query, k, search, "long")
