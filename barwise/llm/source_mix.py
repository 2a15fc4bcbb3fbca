"""Mixes overlapping sources to target weights, repeating documents where a source is short.

Documents are summed up by membership pattern: the set of sources they belong
to.  A min-cost flow routes each pattern's words to its sources' quotas; every
further repetition of a pattern costs more than the one before, so repetition is
spread as thinly as the quotas allow.  Within a pattern, a seeded draw decides
which documents get the last repetition, so that their words add up to what is
left of the quota.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.common import fresh_name, word_count
from barwise.session import materialize

#: Hash ranges that a pattern's documents are drawn by; one with more than this share of its words is drawn alone.
RANGES = 1024
#: Documents, at least, that are drawn one by one to fill what whole ranges leave open.
SINGLES = 1024


def capped_targets(sizes: list[int], weights: list[float], total: float, most: int = 3) -> list[float]:
    """Shares of ``total`` by weight, none above ``most`` times its size; the excess is shared again by weight."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        unit = total / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else weights[i] * unit
        total -= sum(targets[i] for i in full)
        if not full:
            break
        open_ -= full
    return targets


def cheapest_flow(supply: list[int], members: list[list[int]], quotas: list[int], most: int = 3) -> list[int]:
    """Words taken from each pattern, so that the quotas are met at the least repetition cost.

    The n-th use of a pattern's words costs n - 1 a word.  Each step sends words
    along the cheapest path from spare supply to an open quota, which may pass
    through other patterns and move what they send from one source to another.
    """
    used = [0] * len(supply)
    sent: dict[tuple[int, int], int] = {(p, s): 0 for p, own in enumerate(members) for s in own}
    patterns: list[list[int]] = [[] for _ in quotas]
    for p, s in sent:
        patterns[s].append(p)
    for layer in range(1, most + 1):
        # costs rise with each layer, so filling layers in order takes the cheapest paths first;
        # within a layer all words cost the same, so what a pattern can send by itself goes first
        for p, s in sent:
            words = min(quotas[s], layer * supply[p] - used[p])
            sent[p, s] += words
            used[p] += words
            quotas[s] -= words
        while any(quotas):
            reached: dict[int, tuple[int, int] | None] = {}
            queue = [p for p in range(len(supply)) if used[p] < layer * supply[p]]
            via: dict[int, tuple[int, int] | None] = dict.fromkeys(queue)
            goal = None
            while queue and goal is None:
                after = []
                for p in queue:
                    for s in members[p]:
                        if s in reached:
                            continue
                        reached[s] = (p, s)
                        if quotas[s] > 0:
                            goal = s
                            break
                        for other in patterns[s]:
                            if sent[other, s] > 0 and other not in via:
                                via[other] = (other, s)
                                after.append(other)
                    if goal is not None:
                        break
                queue = after
            if goal is None:
                break
            path, s = [], goal
            while True:
                p = reached[s][0]
                path.append((p, s, 1))
                if via[p] is None:
                    break
                s = via[p][1]
                path.append((p, s, -1))
            start = path[-1][0]
            words = min(
                quotas[goal], layer * supply[start] - used[start], *(sent[p, s] for p, s, sign in path if sign < 0)
            ) if len(path) > 1 else min(quotas[goal], layer * supply[start] - used[start])
            for p, s, sign in path:
                sent[p, s] += sign * words
            used[start] += words
            quotas[goal] -= words
    return used


def mix_sources(
    docs: DataFrame,
    sources: Column,
    weights: tuple[float, ...] = (1, 2, 3),
    id_col: str = "doc_id",
    text_col: str = "text",
    most: int = 3,
    seed: int = 7,
) -> DataFrame:
    """(doc_id, version, size, sources, copies, source_sizes, targets) for every row: how often the mix takes it.

    ``sources`` is an array of source names; a null name is a source of its own
    and comes last.  In order of code points, sources weigh ``weights``, again
    and again.  Together they get as many words as all documents have, and none
    more than ``most`` times its own; a document is taken ``most`` times at most.
    A document without a source isn't taken.

    Equal rows are treated alike in size, and each counts; the choice depends on
    ids, texts and ``seed`` alone, so reruns agree.  ``version`` tells apart rows
    that share an id.  One small row for each combination of sources passes
    through the driver; time there grows with their number where each document has
    one source, and faster where many sources overlap.
    """
    own = F.array_distinct(F.coalesce(sources, F.array().cast("array<string>")))
    ordered = F.array_sort(F.transform(own, lambda s: F.struct(s.isNull().alias("last"), s.alias("name"))))
    rows = materialize(
        docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            F.xxhash64(text_col).alias("version"),
            word_count(F.col(text_col)).alias("size"),
            F.transform(ordered, lambda s: s["name"]).alias("pattern"),
        ).withColumn("place", F.xxhash64("doc_id", "version", F.lit(seed))),
        "source-mix",
    )
    summed = rows.groupBy("pattern").agg(F.sum("size").alias("size")).collect()
    summed.sort(key=lambda r: [(s is None, s or "") for s in r["pattern"]])
    names = sorted({s for r in summed for s in r["pattern"]}, key=lambda s: (s is None, s or ""))
    number = {s: i for i, s in enumerate(names)}
    members = [[number[s] for s in r["pattern"]] for r in summed]
    sizes = [0] * len(names)
    for r, own in zip(summed, members):
        for i in own:
            sizes[i] += r["size"]
    total = sum(r["size"] for r in summed)
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(names))], total, most)
    used = cheapest_flow([r["size"] for r in summed], members, [round(t) for t in targets], most)
    plan = docs.sparkSession.createDataFrame(
        [
            (r["pattern"], u // r["size"] if r["size"] else 0, u % r["size"] if r["size"] else 0,
             [sizes[i] for i in own], [targets[i] for i in own])
            for r, u, own in zip(summed, used, members)
        ],
        "pattern array<string>, whole int, rest long, source_sizes array<long>, targets array<double>",
    )
    return choose(rows, plan, seed)


def draw(sizes: np.ndarray, goal: int, spare: int, seed: int) -> tuple[np.ndarray, int]:
    """Which of ``sizes`` to take so that 0 to ``spare`` of ``goal`` stays open, and what does.

    From the largest on, chance decides as long as the smaller ones can still make
    up for either choice.  If the goal is missed, taken and open ones are
    exchanged while that brings it nearer.
    """
    chance = np.random.default_rng(seed % (1 << 63)).random(len(sizes)).tolist()
    taken, left, smaller = np.zeros(len(sizes), bool), goal, int(sizes.sum()) + spare
    for at in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[at])
        smaller -= size
        if left > smaller:
            take = size <= left or size - left < left - smaller
        else:
            take = size <= left and chance[at] * (size + smaller) < left
        if take:
            taken[at] = True
            left -= size
    miss = lambda n: np.maximum(-n, 0) + np.maximum(n - spare, 0)
    while miss(left):
        # -1 stands for none
        out, into = np.append(np.flatnonzero(taken), -1), np.append(np.flatnonzero(~taken), -1)
        gone, come = np.append(sizes[out[:-1]], 0), np.append(sizes[into[:-1]], 0)
        order = np.argsort(come, kind="stable")
        after = np.searchsorted(come[order], gone + left - spare // 2)
        near = np.stack([np.maximum(after - 1, 0), np.minimum(after, len(order) - 1)])
        off = miss(left + gone - come[order[near]])
        side, at = np.unravel_index(np.argmin(off), off.shape)
        if off[side, at] >= miss(left):
            break
        other = order[near[side, at]]
        left += int(gone[at] - come[other])
        if out[at] >= 0:
            taken[out[at]] = False
        if into[other] >= 0:
            taken[into[other]] = True
    return taken, left


def choose(rows: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Adds ``copies``: the plan's whole repetitions, and one more for documents that make up its rest.

    Long documents and whole hash ranges of the others are drawn first.  The
    documents of some ranges are held back and drawn one by one to fill what is
    still open.
    """
    key = lambda c: F.coalesce(F.to_json(F.struct(F.col(c).alias("p"))), F.lit(""))
    plan = plan.withColumn("key", F.md5(key("pattern"))).drop("pattern")
    rows = rows.withColumn("key", F.md5(key("pattern"))).withColumn("range", F.pmod("place", F.lit(RANGES)).cast("int"))
    # equal rows share a place and are taken together
    sized = rows.where("size > 0").groupBy("key", "range", "place").agg(F.sum("size").alias("size"))
    whole = rows.groupBy("key").agg(F.sum("size").alias("words"))
    sized = materialize(
        sized.join(F.broadcast(whole.join(plan.where("rest > 0").select("key", "rest"), "key")), "key")
        .withColumn("alone", F.when(F.col("size") * RANGES > F.col("words"), F.col("place"))).drop("words"),
        "source-mix",
    )

    def draw_parts(table: pa.Table) -> pa.Table:
        table = table.sort_by([("range", "ascending"), ("alone", "ascending")])
        sizes, alone = table["size"].to_numpy(), table["alone"].is_valid().to_numpy()
        before = np.cumsum(np.where(alone, 0, table["n"].to_numpy())) - table["n"].to_numpy()
        held = ~alone & (before < SINGLES)
        more = np.zeros(len(sizes), bool)
        more[~held], left = draw(sizes[~held], table["rest"][0].as_py(), int(sizes[held].sum()), seed)
        return pa.table(
            {"key": table["key"], "range": table["range"], "place": table["alone"], "more": pa.array(more.astype(np.int32), mask=held),
             "open": pa.array(np.full(len(sizes), left))}
        )

    def draw_singles(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        more, _ = draw(table["size"].to_numpy(), table["open"][0].as_py(), 0, seed + 1)
        return pa.table({"key": table["key"], "place": table["place"], "more": pa.array(more.astype(np.int32))})

    # at most 2 * RANGES rows for each pattern
    parts = sized.groupBy("key", "range", "alone").agg(F.sum("size").alias("size"), F.count("*").alias("n"), F.first("rest").alias("rest"))
    parts = materialize(
        parts.groupBy("key").applyInArrow(draw_parts, "key string, range int, place long, more int, open long"), "source-mix"
    )
    held = parts.where("more is null").select("key", "range", "open")
    singles = sized.where("alone is null").join(held, ["key", "range"]).select("key", "place", "size", "open")
    singles = singles.groupBy("key").applyInArrow(draw_singles, "key string, place long, more int")
    singles = materialize(singles.union(parts.where("place is not null").select("key", "place", "more")), "source-mix")
    ranges = parts.where("place is null and more = 1").select("key", "range", F.col("more").alias("all"))
    more = F.when(F.col("size") > 0, F.coalesce("more", "all", F.lit(0))).otherwise(0)
    return rows.join(F.broadcast(plan), "key").join(singles, ["key", "place"], "left").join(ranges, ["key", "range"], "left").select(
        "doc_id", "version", "size", F.col("pattern").alias("sources"),
        (F.col("whole") + more).alias("copies"), "source_sizes", "targets",
    )


def mixed_documents(docs: DataFrame, sources: Column, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` as the mix takes them: rows left out, kept, or repeated; settings as for ``mix_sources``."""
    copies = mix_sources(docs, sources, id_col=id_col, text_col=text_col, **settings)
    names = {c: fresh_name(docs, f"_{c}") for c in ("doc_id", "version", "copies")}
    copies = copies.select(*names).distinct().withColumnsRenamed(names)
    same = docs[id_col].cast("long").eqNullSafe(copies[names["doc_id"]]) & (
        F.xxhash64(docs[text_col]) == copies[names["version"]]
    )
    taken = docs.join(copies, same).where(copies[names["copies"]] > 0)
    copy = fresh_name(taken, "_copy")
    return taken.withColumn(copy, F.explode(F.sequence(F.lit(1), copies[names["copies"]]))).select(
        *[docs[c] for c in docs.columns]
    )
