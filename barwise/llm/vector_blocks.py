"""Search of a stated query set against all vectors, block against block.

Vectors are dealt by their id into blocks of near-equal size, one row each.  A
task holds some blocks of queries while a share of the candidates' blocks passes
by, keeps each query's best few, and the partial answers are merged by query.
Memory depends on the block sizes only, and the number of tasks is bounded, so
that Spark's driver has no more to keep track of for larger tables.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.session import materialize

CANDIDATE_ROWS, QUERY_ROWS = 8192, 4096
#: Query vectors that a task holds at a time, and the most tasks of a search.
HELD_ROWS, MOST_TASKS = 32_768, 1000
Block = tuple[np.ndarray, np.ndarray]
#: From queries and candidates to rows (query number, candidate number, score).
Search = Callable[[Block, Block], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str, job: str) -> DataFrame:
    """Stored (id, v) of rows with an id and a vector of finite components only.

    Of rows that repeat an id the smallest vector counts.
    """
    v = F.col(vector_col).cast("array<double>")
    fit = F.col(id_col).isNotNull() & v.isNotNull() & F.forall(
        v, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(x)
    )
    rows = vectors.where(fit).select(F.col(id_col).cast("long").alias("id"), v.alias("v"))
    return materialize(rows.groupBy("id").agg(F.min("v").alias("v")), job)


def packed(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """One row for each block of about ``size`` vectors, with ids and components as bytes; number of blocks.

    A shorter vector is filled up with zeros.
    """
    n = max(1, math.ceil(rows.count() / size))

    def pack(table: pa.Table) -> pa.Table:
        vectors = table.column("v").combine_chunks()
        lengths = np.diff(vectors.offsets.to_numpy())
        width = int(lengths.max())
        filled = np.zeros((len(lengths), width))
        filled[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
        ids = table.column("id").to_numpy()
        return pa.table(
            {name: [table.column(name)[0].as_py()], f"{name}_ids": [ids.tobytes()], f"{name}_data": [filled.tobytes()]},
            pa.schema([(name, pa.int64()), (f"{name}_ids", pa.binary()), (f"{name}_data", pa.binary())]),
        )

    dealt = rows.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(n)))
    return dealt.groupBy(name).applyInArrow(pack, f"{name} long, {name}_ids binary, {name}_data binary"), n


def unpacked(ids: bytes, data: bytes) -> Block:
    """Ids and matrix of one block."""
    keys = np.frombuffer(ids, np.int64)
    return keys, np.frombuffer(data).reshape(len(keys), -1)


def meet(
    queries: DataFrame,
    candidates: DataFrame,
    rows: tuple[int, int],
    search: Callable[[Block, Block], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Rows of ``search(queries, candidates)`` for every pair of blocks, which have about as many vectors as ``rows`` says.

    Every task gets a group of query blocks and a share of the candidate blocks.
    The queries come first and stay in memory, the candidates pass one by one.
    """
    asked, m = packed(queries, rows[0], "part")
    there, n = packed(candidates, rows[1], "block")
    groups = math.ceil(m / max(1, HELD_ROWS // rows[0]))
    shares = min(n, max(1, MOST_TASKS // groups))

    def dealt(blocks: DataFrame, name: str, meeting: Column, others: int) -> DataFrame:
        number = F.col(name) if name == "block" else F.lit(None).cast("long")  # null sorts first
        spread = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
        return spread.select(
            meeting.cast("int").alias("meeting"), number.alias("block"), F.col(f"{name}_ids").alias("ids"), F.col(f"{name}_data").alias("data")
        )

    both = dealt(asked, "part", F.col("part") % groups * shares + F.col("other"), shares).unionByName(
        dealt(there, "block", F.col("other") * shares + F.col("block") % shares, groups)
    )
    tasks = min(groups * shares, MOST_TASKS)
    met = both.repartitionById(tasks, F.col("meeting") % tasks).sortWithinPartitions("meeting", "block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, at = [], None
        for batch in batches:
            for row in range(batch.num_rows):
                meeting, block, ids, data = (batch.column(c)[row].as_py() for c in ("meeting", "block", "ids", "data"))
                if meeting != at:
                    held, at = [], meeting
                if block is None:
                    held.append(unpacked(ids, data))
                    continue
                for part in held:
                    yield from search(part, unpacked(ids, data))

    return met.mapInArrow(run, schema)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to smaller ids, best first."""
    at = np.arange(len(scores))
    if len(at) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(at) - k)[len(at) - k])
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def search_blocks(
    rows: DataFrame, is_query: Column, k: int, search: Search, score_type: str
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best of all ``rows(id, v)`` for those where ``is_query`` holds.

    ``search`` yields good candidates of one block for each query, never the
    query's own id; ties go to the smaller id.
    """

    def run(asked: Block, there: Block) -> Iterator[pa.RecordBatch]:
        for q, c, score in search(asked, there):
            yield pa.RecordBatch.from_arrays(
                [pa.array(asked[0][q]), pa.array(there[0][c]), pa.array(score)], ["query_id", "vec_id", "score"]
            )

    schema = f"query_id long, vec_id long, score {score_type}"
    found = meet(rows.where(is_query), rows, (QUERY_ROWS, CANDIDATE_ROWS), run, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
