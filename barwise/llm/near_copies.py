"""Near copies of documents by SimHash fingerprints that differ in few bits.

A fingerprint's 64 bits are cut into 32 segments of two bits, and the segments'
bit counts place it at a point of a 32-dimensional grid.  The Manhattan
distance of two points never exceeds the number of differing bits.  The axes are
divided into ``max_bits + 3`` groups: points at most ``max_bits`` apart coincide
on at least three groups, and two of those have both even or both odd numbers.
So each fingerprint is posted to one grid cell for every such pair of groups.
Fingerprints of a cell that coincide on a third group are compared, first by
Manhattan distance, then bit by bit.

Equal fingerprints are merged before that, and a task returns a spanning star
for the links it finds, so neither exact nor near copies become pairs.  A cell
that many different fingerprints share is divided by the third group, and what is
still crowded then is compared by many tasks, block by block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.common import as_bytes, fresh_name, small_batches
from barwise.llm.components import connected_components
from barwise.session import materialize

#: Axis groups on which two points must coincide to be compared.
SHARED_GROUPS = 3
LOW_BITS = 0x5555555555555555
#: Fingerprints of one cell that a task compares itself; more of them are divided among tasks.
CELL_ROWS = 1 << 15


def fingerprint(text: bytes | None, width: int = 4, seed: int = 42) -> int:
    """Signed 64-bit SimHash over the XXH64 hashes of all ``width``-word shingles, repeats included.

    Words are lower-cased in A-Z.  Fewer words make one shingle; none give zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= width:
        digests = xxhash.xxh64_digest(joined, seed)
    else:
        after = np.cumsum([len(w) + 1 for w in words])
        starts = [0, *after[: len(words) - width].tolist()]
        ends = (after[width - 1 :] - 1).tolist()
        digest = xxhash.xxh64_digest
        digests = b"".join([digest(joined[a:b], seed) for a, b in zip(starts, ends)])
    hashes = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[start : start + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4, version: Column | None = None
) -> DataFrame:
    """(id, fp, version) for every row: the id, the fingerprint of its whole text, and a number given by the caller."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = pa.array([fingerprint(t, width) for t in as_bytes(batch.column(1))], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found, batch.column(2)], ["id", "fp", "version"])

    version = F.lit(None) if version is None else version
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), version.cast("long").alias("version"))
    return rows.mapInArrow(run, "id long, fp long, version long")


def segment_counts(fp: Column) -> Column:
    """Bit counts of the 32 two-bit segments, each written in unary (00, 01, 11).

    In this form the Manhattan distance of two points is the number of bits in
    which their codes differ.
    """
    high = F.shiftrightunsigned(fp, 1)
    some = fp.bitwiseOR(high).bitwiseAND(F.lit(LOW_BITS))
    both = fp.bitwiseAND(high).bitwiseAND(F.lit(LOW_BITS))
    return some.bitwiseOR(F.shiftleft(both, 1))


def segment_codes(fp: np.ndarray) -> np.ndarray:
    """The same as :func:`segment_counts` for an array of fingerprints."""
    high = fp >> 1  # the sign bit that this repeats is masked below
    some, both = (fp | high) & LOW_BITS, fp & high & LOW_BITS
    return some | both << 1


def cell_masks(max_bits: int) -> dict[int, list[int]]:
    """Signed masks of the pairs of groups that make up the grids, each with the masks of its third groups.

    Every choice of three of the ``max_bits + 3`` groups belongs to one grid.
    """
    groups = max_bits + SHARED_GROUPS
    parts = [sum(3 << (2 * s) for s in range(g, 32, groups)) for g in range(groups)]
    parts = [m - (1 << 64) if m >> 63 else m for m in parts]
    masks = defaultdict(list)
    for chosen in combinations(range(groups), SHARED_GROUPS):
        a, b = next(pair for pair in combinations(chosen, 2) if sum(pair) % 2 == 0)
        masks[parts[a] | parts[b]].append(parts[sum(chosen) - a - b])
    return dict(masks)


def bits_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of differing bits of signed 64-bit numbers."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, root) that join the same nodes as the links a-b, at most one for each node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.split(ends, 2)
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == root).all():
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def close_pairs(cell: np.ndarray, fp: np.ndarray, point: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Star links among fingerprints of the same cell; rows come sorted by cell."""
    left, right, held = [], [], 0
    at, shift = np.arange(len(cell)), 0
    while len(at):
        shift += 1
        at = at[at + shift < len(cell)]
        at = at[cell[at] == cell[at + shift]]
        near = at[bits_apart(point[at], point[at + shift]) <= max_bits]
        near = near[bits_apart(fp[near], fp[near + shift]) <= max_bits]
        left.append(fp[near])
        right.append(fp[near + shift])
        held += len(near)
        if held > 1 << 20:
            a, b = stars(np.concatenate(left), np.concatenate(right))
            left, right, held = [a], [b], 0
    if not left:
        return fp[:0], fp[:0]
    return stars(np.concatenate(left), np.concatenate(right))


def cell_links(
    cell: np.ndarray, fp: np.ndarray, grid: np.ndarray, thirds: list[list[int]], max_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Star links among fingerprints of the same cell that coincide on one of the ``thirds`` of their grid."""
    point, rows, keys = segment_codes(fp), [], []
    for number, masks in enumerate(thirds):
        at = np.flatnonzero(grid == number)
        for mask in masks:
            rows.append(at)
            keys.append(cell[at] ^ (point[at] & mask))
    at, key = np.concatenate(rows), np.concatenate(keys)
    order = np.argsort(key)
    at = at[order]
    return close_pairs(key[order], fp[at], point[at], max_bits)


def compared_cells(posted: DataFrame, thirds: list[list[int]], max_bits: int, cell_rows: int | None) -> DataFrame:
    """Star links (a, b, null) among the rows ``posted(cell, fp, grid)`` of each cell.

    ``thirds`` has the masks of each grid's third groups; a mask of zero compares
    whole cells.  Cells of ``cell_rows`` or more aren't compared: their rows come
    back as (fp, grid, cell), so a task never holds such a cell.
    """
    names = ["a", "b", "cell"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, crowded = np.zeros((3, 0), np.int64), None

        def links(rows: np.ndarray) -> pa.RecordBatch:
            a, b = cell_links(*rows, thirds, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.nulls(len(a), pa.int64())], names)

        def passed_on(rows: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(rows[i]) for i in (1, 2, 0)], names)

        for batch in batches:
            rows = np.stack([c.to_numpy() for c in batch.columns])
            if crowded is not None:
                cut = np.searchsorted(rows[0], crowded, side="right")
                yield passed_on(rows[:, :cut])
                rows = rows[:, cut:]
            kept = np.concatenate([kept, rows], axis=1)
            if kept.shape[1] < (cell_rows or CELL_ROWS):
                continue
            last = kept[0, -1]  # this cell may go on
            cut = np.searchsorted(kept[0], last)
            yield links(kept[:, :cut])
            kept = kept[:, cut:]
            if cell_rows and kept.shape[1] >= cell_rows:
                crowded = last
                yield passed_on(kept)
                kept = kept[:, :0]
        yield links(kept)

    return posted.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long, cell long")


def block_pairs(crowded: DataFrame, block_rows: int) -> DataFrame:
    """The rows ``crowded(cell, fp, grid)`` with a cell of their own for every two blocks of an old cell.

    Any two rows of an old cell meet in at least one new one, which has about
    ``2 * block_rows`` rows.
    """
    sizes = crowded.groupBy("cell").agg(F.greatest(F.ceil(F.count("*") / block_rows), F.lit(2)).alias("blocks"))
    dealt = crowded.join(sizes, "cell").withColumn("block", F.pmod(F.xxhash64("fp"), "blocks"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).where("other <> block")
    pair = F.xxhash64("cell", F.least("block", "other"), F.greatest("block", "other"))
    return met.select(pair.alias("cell"), "fp", "grid")


def fingerprint_links(distinct: DataFrame, max_bits: int = 4, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links (a, b) that join all fingerprints of ``distinct(fp)`` at ``max_bits`` or fewer differing bits.

    They span the same components as all such pairs would.  Cells of
    ``cell_rows`` or more fingerprints are divided by the third group.  Those that
    are still as large are cut into blocks, and every two blocks are compared in a
    task of their own.
    """
    masks = cell_masks(max_bits)
    thirds = list(masks.values())
    point = segment_counts(F.col("fp"))

    def compared(posted: DataFrame, thirds: list[list[int]]) -> tuple[DataFrame, DataFrame]:
        found = materialize(compared_cells(posted, thirds, max_bits, cell_rows), "near-copies")
        crowded = found.where("cell IS NOT NULL").select("cell", F.col("a").alias("fp"), F.col("b").cast("int").alias("grid"))
        return found.where("cell IS NULL").select("a", "b"), crowded

    posted = distinct.select("fp", F.posexplode(F.array(*map(F.lit, masks))).alias("grid", "mask"))
    links, crowded = compared(posted.select(F.xxhash64("grid", point.bitwiseAND(F.col("mask"))).alias("cell"), "fp", "grid"), thirds)
    if crowded.isEmpty():
        return links
    third = F.explode(F.get(F.array(*[F.array(*map(F.lit, m)) for m in thirds]), F.col("grid")))
    finer = crowded.select("cell", "fp", third.alias("mask"))
    finer = finer.select(F.xxhash64("cell", "mask", point.bitwiseAND(F.col("mask"))).alias("cell"), "fp", F.lit(0).alias("grid"))
    more, crowded = compared(finer, [[0]])
    links = links.union(more)
    if crowded.isEmpty():
        return links
    blocks = block_pairs(crowded, max(1, cell_rows // 4))
    return links.union(compared_cells(blocks, [[0]], max_bits, None).select("a", "b"))


def fingerprint_groups(rows: DataFrame, max_bits: int) -> DataFrame:
    """(fp, root, component_id) for every fingerprint of ``rows(id, fp)``: its group, and the smallest id in it."""
    distinct = materialize(rows.groupBy("fp").agg(F.min("id").alias("first_id")), "near-copies")
    roots = connected_components(fingerprint_links(distinct, max_bits), "near-copies")
    linked = roots.withColumnRenamed("node", "fp").join(distinct, "fp")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("least_id"))
    grouped = materialize(linked.join(smallest, "root").select("fp", "root", "least_id"), "near-copies")
    return materialize(
        distinct.join(grouped, "fp", "left").select(
            "fp", F.coalesce("root", "fp").alias("root"), F.coalesce("least_id", "first_id").alias("component_id")
        ),
        "near-copies",
    )


def near_copy_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4, max_bits: int = 4
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    ``fingerprint`` has 16 lower-case hex digits.  ``component_id`` is the
    smallest id that can be reached through fingerprints with at most
    ``max_bits`` differing bits, the document's own included.

    Null and wordless texts have fingerprint zero and are linked like others.
    Repeated rows each get a row with the same result.  A row without an id
    takes part and gets its group's smallest id, null if none has one.  Other
    columns are ignored; an empty table gives an empty result.
    """
    rows = materialize(fingerprints(docs, id_col, text_col, width), "near-copies")
    groups = fingerprint_groups(rows, max_bits)
    return rows.join(groups, "fp").select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4, max_bits: int = 4
) -> DataFrame:
    """``docs`` with exactly one row of every near-copy group: the one with the smallest id.

    Rows without an id come last.  Of different rows with the same id a hash of
    their contents decides, and of equal rows one stays.
    """
    plain = [c for c, kind in docs.dtypes if "map<" not in kind]  # maps have no hash
    version = F.xxhash64(*[docs[c] for c in plain])
    rows = materialize(fingerprints(docs, id_col, text_col, width, version), "near-copies")
    groups = fingerprint_groups(rows, max_bits)
    rows = rows.groupBy("fp", "id", "version").agg(F.count("*").alias("n"))
    order = F.struct(F.col("id").isNull().alias("last"), "id", "version")
    first = rows.join(groups, "fp").groupBy("root").agg(F.min(order).alias("first"))
    first = materialize(groups.join(first, "root").select("fp", "first"), "near-copies")
    key, number, stays = (fresh_name(docs, c) for c in ("gone_id", "gone_version", "gone_stays"))
    gone = materialize(
        rows.join(first, "fp").select(
            F.col("id").alias(key), F.col("version").alias(number), (order == F.col("first")).alias(stays), "n"
        ).where(~F.col(stays) | (F.col("n") > 1)).drop("n"),
        "near-copies",
    )
    same = lambda keys: docs[id_col].cast("long").eqNullSafe(keys[key]) & (version == keys[number])
    kept = docs.join(gone, same(gone), "left_anti")
    repeated = gone.where(F.col(stays))
    if repeated.isEmpty():
        return kept
    return kept.unionByName(docs.join(repeated, same(repeated), "left_semi").dropDuplicates(plain))
