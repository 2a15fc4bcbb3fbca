"""Removes lines that many documents share, deciding on hashes and positions instead of texts.

Every long enough line becomes a 128-bit hash with its document and position.
The hashes are range-partitioned and sorted by document and position behind
them, so a task streams over each line's occurrences, first document first, and
names those to drop.  A line whose occurrences fill several partitions is settled
from one summary row of each.  The outcome is a compressed bitmap for each
document that loses lines; texts are read again only to apply it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.common import as_bytes, fresh_name, small_batches
from barwise.session import materialize

ROW_SCHEMA = "high long, low long, doc long, version long, at int"
#: Rows judged at a time.
STREAM_ROWS = 1 << 18


def line_keys(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """One row of ``ROW_SCHEMA`` for each line whose key has at least ``min_chars`` code points.

    The key is the line without ASCII white space at its ends, A-Z lower-cased.
    ``version`` tells apart rows that share an id but not a text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            digests, where = [], []
            for row, text in enumerate(as_bytes(batch.column(2))):
                for at, line in enumerate(text.split(b"\n")):
                    key = line.strip().lower()
                    if len(key) >= min_chars and (
                        key.isascii() or len(key.decode("utf-8", "replace")) >= min_chars
                    ):
                        digests.append(xxhash.xxh3_128_digest(key))
                        where.append((row, at))
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            rows, at = np.array(where, np.int64).reshape(-1, 2).T
            columns = [pa.array(halves[:, 0]), pa.array(halves[:, 1])]
            columns += [batch.column(i).take(pa.array(rows)) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(at.astype(np.int32))], ["high", "low", "doc", "version", "at"]
            )

    texts = docs.select(
        F.col(id_col).cast("long").alias("doc"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text")
    )
    return texts.where("doc is not null and text is not null").mapInArrow(run, ROW_SCHEMA)


def judge(batches: Iterator[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    """Occurrences to drop, from rows sorted by hash and then by document, the one to keep first.

    The partition's first and last hash may go on in its neighbours.  Their rows
    leave undecided, with the hash, and a summary (``at`` -1) tells how many
    documents hold it here and which comes first.
    """
    names = ["high", "low", "doc", "version", "at", "n_docs"]
    nothing = np.zeros((5, 0), np.int64)

    def settle(rows: np.ndarray, edges: tuple[bool, bool]) -> pa.RecordBatch:
        n = rows.shape[1]
        new_key = np.ones(n, bool)
        new_key[1:] = (rows[0, 1:] != rows[0, :-1]) | (rows[1, 1:] != rows[1, :-1])
        new_doc = new_key.copy()
        new_doc[1:] |= rows[2, 1:] != rows[2, :-1]
        key = np.cumsum(new_key) - 1
        starts = np.flatnonzero(new_key)
        n_docs = np.bincount(key[new_doc], minlength=len(starts))
        open_key = np.zeros(len(starts), bool)
        if n:
            open_key[0], open_key[-1] = open_key[0] or edges[0], open_key[-1] or edges[1]
        drop = (rows[2] != rows[2, starts][key]) & (n_docs[key] >= min_docs)
        out = rows[:, open_key[key] | drop]
        settled = ~open_key[key[open_key[key] | drop]]
        heads = rows[:, starts[open_key]].copy()
        heads[4] = -1
        both = np.concatenate([out, heads], axis=1)
        no_hash = np.concatenate([settled, np.zeros(heads.shape[1], bool)])
        docs = np.concatenate([np.zeros(out.shape[1], np.int64), n_docs[open_key]])
        columns = [pa.array(both[i], mask=no_hash if i < 2 else None) for i in range(4)]
        return pa.RecordBatch.from_arrays([*columns, pa.array(both[4].astype(np.int32)), pa.array(docs)], names)

    kept, held, first = [nothing], 0, True
    for batch in batches:
        kept.append(np.stack([c.to_numpy().astype(np.int64) for c in batch.columns]))
        held += batch.num_rows
        if held >= STREAM_ROWS:
            rows = np.concatenate(kept, axis=1)
            last = (rows[0] == rows[0, -1]) & (rows[1] == rows[1, -1])
            cut = int(np.argmax(last))
            if cut:
                yield settle(rows[:, :cut], (first, False))
                first = False
            kept, held = [rows[:, cut:]], 0
    yield settle(np.concatenate(kept, axis=1), (first, True))


def keep_bitmaps(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """(doc, version, keep) for every document that loses lines.

    A line whose key (see ``line_keys``) is found in at least ``min_docs``
    documents stays only in the one with the largest id.  ``keep`` is a
    zlib-compressed bitmap over the lines, first line first, 1 for lines that
    stay; lines past its end stay.  Rows without an id or a text lose nothing.
    """
    spread = ["high", "low", F.desc("doc")]
    found = materialize(line_keys(docs, id_col, text_col, min_chars), "repeated-lines")
    judged = materialize(
        found.repartitionByRange(*spread)
        .sortWithinPartitions(*spread, "at")
        .mapInArrow(lambda batches: judge(batches, min_docs), ROW_SCHEMA + ", n_docs long"),
        "repeated-lines",
    )
    # two rows from each partition at most
    edges = judged.where("at < 0").groupBy("high", "low").agg(
        F.sum("n_docs").alias("all_docs"), F.max("doc").alias("stays")
    )
    dropped = (
        judged.where("at >= 0")
        .join(F.broadcast(edges), ["high", "low"], "left")
        .where(F.col("high").isNull() | ((F.col("all_docs") >= min_docs) & (F.col("doc") != F.col("stays"))))
    )

    @F.arrow_udf("binary")
    def bitmap(positions: pa.Array) -> pa.Array:
        out = []
        for at in positions.to_pylist():
            bits = np.ones(8 * (max(at) // 8 + 1), np.uint8)
            bits[at] = 0
            out.append(zlib.compress(np.packbits(bits).tobytes()))
        return pa.array(out, pa.binary())

    return dropped.groupBy("doc", "version").agg(F.collect_set("at").alias("at")).select(
        "doc", "version", bitmap("at").alias("keep")
    )


def kept_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    """The text without the lines its bitmap drops, and the numbers of lines before and dropped."""
    out = []
    for text, packed in zip(as_bytes(texts), bitmaps.to_pylist()):
        lines = (text or b"").split(b"\n")
        n = len(lines)
        if packed is not None:
            keep = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8))[:n].tolist()
            lines = [x for x, k in zip(lines, keep) if k] + lines[len(keep) :]
            text = b"\n".join(lines)
        out.append((text, n, n - len(lines)))
    text, before, dropped = zip(*out) if out else ((), (), ())
    return pa.StructArray.from_arrays(
        [pa.array(text, pa.binary()).cast(pa.string()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())],
        ["text", "n_lines", "n_dropped"],
    )


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 20,
    min_docs: int = 3,
    counts: tuple[str, str] | None = None,
) -> DataFrame:
    """``docs`` with shared lines removed from the text column; no row is dropped.

    ``counts`` names two columns to add: lines before, and lines dropped.  A
    null text stays null and an empty one empty; both count as one line.
    Repeated rows are treated alike; an empty table stays empty.
    """
    keep = keep_bitmaps(docs, id_col, text_col, min_chars, min_docs)
    names = {c: fresh_name(docs, f"_{c}") for c in keep.columns}
    keep = keep.withColumnsRenamed(names)
    joined = docs.join(
        keep, (docs[id_col] == keep[names["doc"]]) & (F.xxhash64(docs[text_col]) == keep[names["version"]]), "left"
    )
    done = fresh_name(joined, "_done")
    apply = F.arrow_udf(kept_lines, "text string, n_lines long, n_dropped long")
    joined = joined.withColumn(done, apply(docs[text_col], keep[names["keep"]]))
    columns: list[Column] = [
        joined[done]["text"].alias(c) if c.lower() == text_col.lower() else joined[c] for c in docs.columns
    ]
    if counts:
        columns += [joined[done]["n_lines"].alias(counts[0]), joined[done]["n_dropped"].alias(counts[1])]
    return joined.select(*columns)
