"""Assigns documents to shards of near-equal size without parting equal texts.

Groups of equal texts are indivisible.  Groups too large to average out are
packed one by one; the rest are first dealt by hash into a fixed number of
parcels, so the number of packed items doesn't depend on the number of
documents.  Items enter shards largest first, each the one with the least room
that still holds it.  Shard capacity is the smallest for which all items fit.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.common import text_digest
from barwise.session import materialize

#: Parcels for small groups; a group larger than a parcel's mean share is packed alone.
PARCELS = 4096
#: Parts of a shard that are numbered separately, to give each row its slot.
SLOT_PARTS = 1024


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """Shard number of each item; items are given largest first and fit the capacity.

    Open shards are kept in order of remaining room, so the tightest fit is
    found by bisection.
    """
    room: list[tuple[int, int]] = []
    placed = []
    for size in sizes:
        at = bisect_left(room, (size, -1))
        left, shard = room.pop(at) if at < len(room) else (capacity, len(room))
        insort(room, (left - size, shard))
        placed.append(shard)
    return placed


def pack_shards(sizes: list[int], n_shards: int) -> list[int]:
    """Shards of the items, given largest first, under the smallest capacity found to need ``n_shards`` at most.

    An item larger than an even share of what is left gets a shard to itself.
    """
    alone, rest = 0, sum(sizes)
    while alone < min(n_shards - 1, len(sizes)) and sizes[alone] * (n_shards - alone) > rest:
        rest -= sizes[alone]
        alone += 1
    shared, n = sizes[alone:], n_shards - alone
    low = max([-(-rest // n), *shared[:1]])
    high = 2 * low
    placed = best_fit_decreasing(shared, high)
    while low < high:
        capacity = (low + high) // 2
        trial = best_fit_decreasing(shared, capacity)
        if max(trial, default=0) < n:
            placed, high = trial, capacity
        else:
            low = capacity + 1
    return [*range(alone), *(alone + shard for shard in placed)]


def assign_shards(docs: DataFrame, n_shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row.

    ``size`` is the text's UTF-8 length plus one; ``slot`` numbers a shard's rows
    from 0 without gaps, in no meaningful order.  Equal texts share a shard, null
    texts too.  A group larger than an even share has a shard to itself.  Rows without an id and repeated rows are placed like others;
    other columns are ignored.
    """
    text = F.col(text_col)
    rows = materialize(
        docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            (F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1).alias("size"),
            F.crc32(F.coalesce(text.cast("binary"), F.lit(b""))).alias("text_crc32"),
            text_digest(text).alias("group"),
        ),
        "shards",
    )
    large = F.lit((rows.agg(F.sum("size")).first()[0] or 0) // PARCELS)
    parcel = F.pmod(F.xxhash64("group"), F.lit(PARCELS))
    item = F.struct(
        F.when(F.col("size") > large, F.col("group")).alias("group"),
        F.when(F.col("size") <= large, parcel).alias("parcel"),
    )
    # 2 * PARCELS items at most: fewer than PARCELS groups exceed the mean share
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    items = groups.groupBy(item.alias("item")).agg(F.sum("size").alias("size")).collect()
    items.sort(key=lambda r: (-r["size"], r["item"]["parcel"] or 0, r["item"]["group"] or b""))
    placed = [(*r["item"], shard) for r, shard in zip(items, pack_shards([r["size"] for r in items], n_shards))]
    spark = docs.sparkSession
    alone = spark.createDataFrame([(g, s) for g, p, s in placed if p is None], "group binary, alone int")
    shared = spark.createDataFrame([(p, s) for g, p, s in placed if p is not None], "parcel long, shared int")
    part = F.pmod(F.xxhash64("doc_id", "text_crc32", "copy"), F.lit(SLOT_PARTS))
    placed_rows = materialize(
        rows.join(F.broadcast(alone), "group", "left")
        .join(F.broadcast(shared), parcel == F.col("parcel"), "left")
        .withColumn("shard", F.coalesce("alone", "shared"))
        .withColumn("copy", F.monotonically_increasing_id())
        .select("doc_id", "size", "text_crc32", "shard", part.alias("part"), "copy"),
        "shards",
    )
    # a fixed number of parts for each shard, so this window stays small
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed_rows.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")
    )
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "copy")
    return (
        placed_rows.withColumn("number", F.row_number().over(within))
        .join(F.broadcast(starts), ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("number") - 1).alias("slot"))
    )
