"""Packs documents into training sequences of several permitted lengths.

Pieces are packed longest first.  Each goes into the open sequence with the
least room that still holds it; if there is none, a new sequence is opened with
the length that costs least for each token it can expect to carry, judged by the
pieces still to come.  In the end every sequence is cut down to the shortest
permitted length for its contents.

``token_sequences`` takes texts and returns sequences of token ids, ready for
training; ``packed_sequences`` takes lengths and returns the layout only.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.common import small_batches
from barwise.llm.token_counts import PATTERN, piece_ranks

CAPACITIES = (512, 1024, 2048, 4096, 8192)
#: Pieces packed together; more make a task pack several times.
PACK_ROWS = 1 << 17
#: Tokens that a task holds, and packs together, at a time; a longer document is still packed whole.
PACK_TOKENS = 1 << 23
PIECES = "array<struct<doc_id: long, start: long, length: int>>"
BIN_TYPE = pa.schema(
    [
        ("capacity", pa.int32()),
        ("used", pa.int32()),
        ("pieces", pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int32())]))),
    ]
)


def cost(capacity: int, attention: int = 16384) -> float:
    """Relative cost of one sequence: a part in proportion to its length, and attention's square part."""
    return capacity * (1 + capacity / attention)


def pack(lengths: np.ndarray, capacities: Sequence[int] = CAPACITIES) -> tuple[np.ndarray, list[int]]:
    """Bin number of each piece, and each bin's capacity.

    ``lengths`` are positive, in falling order, and none exceeds the largest capacity.
    """
    most = max(capacities)
    # tokens in pieces of at most r tokens, from any piece on
    tail = np.append(np.cumsum(lengths[::-1])[::-1], 0).tolist()
    first = np.searchsorted(-lengths, -np.arange(most + 1)).tolist()
    by_room: list[list[int]] = [[] for _ in range(most + 1)]
    open_rooms = 0  # bit r is set if a bin has room r
    room, bins = [], []
    for at, length in enumerate(lengths.tolist()):
        fitting = open_rooms >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[left].pop()
            if not by_room[left]:
                open_rooms ^= 1 << left
        else:
            left = min(
                (c for c in capacities if c >= length),
                key=lambda c: (cost(c) / (length + min(c - length, tail[max(at + 1, first[c - length])])), c),
            )
            chosen = len(room)
            room.append([left, 0])
        left -= length
        room[chosen][1] += length
        bins.append(chosen)
        if left:
            by_room[left].append(chosen)
            open_rooms |= 1 << left
    return np.array(bins, np.int64), [min(c for c in capacities if c >= used) for _, used in room]


def filled_bins(rows: pa.Table, capacities: Sequence[int]) -> tuple[np.ndarray, pa.Table]:
    """The pieces ``rows(doc_id, start, length)`` packed: their numbers from bin to bin, and one row for each bin."""
    order = np.argsort(-rows["length"].to_numpy(), kind="stable")
    lengths = rows["length"].to_numpy()[order].astype(np.int64)
    bin_of, sizes = pack(lengths, capacities)
    by_bin = np.argsort(bin_of, kind="stable")
    edges = np.searchsorted(bin_of[by_bin], np.arange(len(sizes) + 1))
    pieces = rows.take(pa.array(order[by_bin])).to_struct_array().combine_chunks()
    used = np.add.reduceat(lengths[by_bin], edges[:-1])
    lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pieces)
    return order[by_bin], pa.Table.from_arrays([pa.array(sizes, pa.int32()), pa.array(used, pa.int32()), lists], schema=BIN_TYPE)


def packed_sequences(
    docs: DataFrame, length: Column, id_col: str = "doc_id", capacities: Sequence[int] = CAPACITIES
) -> DataFrame:
    """(bin_id, capacity, used, pieces) for every training sequence.

    ``length`` is a document's number of tokens.  Documents longer than the
    largest capacity are cut into pieces of that length and a rest; ``pieces``
    lists (doc_id, start, length).  Every token is packed once.

    Documents of null or zero length need no room and are in no sequence.
    Repeated rows are packed again, rows without an id keep a null in their
    pieces, and other columns are ignored.
    """
    most = max(capacities)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def bins() -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(held)
            held.clear()
            yield from filled_bins(rows, capacities)[1].to_batches(max_chunksize=4096)

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= PACK_ROWS:
                yield from bins()
        if sum(b.num_rows for b in held):
            yield from bins()

    sized = docs.select(F.col(id_col).cast("long").alias("doc_id"), length.cast("long").alias("size")).where("size > 0")
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(most).cast("long")))
    pieces = sized.withColumn("start", start).select(
        "doc_id", "start", F.least(F.col("size") - F.col("start"), F.lit(most)).cast("int").alias("length")
    )
    packed = pieces.mapInArrow(run, f"capacity int, used int, pieces {PIECES}")
    return packed.select(F.monotonically_increasing_id().alias("bin_id"), "capacity", "used", "pieces")


def token_sequences(
    docs: DataFrame,
    vocabulary: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacities: Sequence[int] = CAPACITIES,
) -> DataFrame:
    """(bin_id, capacity, used, pieces, tokens) for every training sequence of the whole texts.

    ``tokens`` holds the ``used`` token ids of a sequence, those of its
    ``pieces`` (doc_id, start, length) one after another.  Each document ends
    with the first id behind the vocabulary's, and is cut only if it is longer
    than the largest capacity; its pieces by ``start`` give back all its tokens.

    ``vocabulary`` is the path of a byte-level rank file, by default
    ``byte_bpe_50k.tiktoken`` in the folder that the environment variable
    TOKENIZER_DIR names.  It is read once, where the job is built.  Documents
    with a null or empty text are in no sequence.  Repeated rows are packed
    again, rows without an id keep a null in their pieces, and other columns are
    ignored.
    """
    ranks = piece_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    most, end = max(capacities), max(ranks.values()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_to_numpy
        places: list[tuple[int | None, int, int]] = []
        parts: list[np.ndarray] = []
        held = 0

        def bins() -> Iterator[pa.RecordBatch]:
            columns = [pa.array(c, t.type) for c, t in zip(zip(*places), BIN_TYPE.field("pieces").type.value_type)]
            order, table = filled_bins(pa.table(columns, ["doc_id", "start", "length"]), capacities)
            edges = np.append(0, np.cumsum(table["used"].to_numpy(), dtype=np.int32))
            tokens = pa.ListArray.from_arrays(pa.array(edges), pa.array(np.concatenate([parts[i] for i in order])))
            yield from table.append_column("tokens", tokens).to_batches(max_chunksize=256)

        for batch in small_batches(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.append(encode(text), end).astype(np.int32)
                for start in range(0, len(ids), most):
                    parts.append(ids[start : start + most])
                    places.append((doc_id, start, len(parts[-1])))
                held += len(ids)
                if held >= PACK_TOKENS:
                    yield from bins()
                    places, parts, held = [], [], 0
        if places:
            yield from bins()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("text <> ''")
    packed = rows.mapInArrow(run, f"capacity int, used int, pieces {PIECES}, tokens array<int>")
    return packed.select(F.monotonically_increasing_id().alias("bin_id"), "capacity", "used", "pieces", "tokens")
