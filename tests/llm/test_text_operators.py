"""Operators on texts against plain Python that goes through every pair, line or segmentation."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer, models
from tests.llm.rows import EXTRA, documents, odd_documents, words

from barwise.llm.components import connected_components
from barwise.llm.near_copies import drop_near_copies, near_copy_groups
from barwise.llm.repeated_lines import drop_repeated_lines
from barwise.llm.token_counts import PieceCounts, piece_scores, token_counts
from barwise.llm.toxicity import fit, toxicity, train
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"


def simple_fingerprint(text: str | None) -> int:
    found = [w for w in "".join(" " if c in WHITE else c for c in text or "").split(" ") if w]
    found = ["".join(c.lower() if c.isascii() else c for c in w) for w in found]
    if not found:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(found[i : i + 4]), 42) for i in range(max(1, len(found) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(prints: list[int], most: int) -> list[set[int]]:
    """For each row the rows reachable over links of at most ``most`` bits."""
    groups: list[set[int]] = []
    for i in range(len(prints)):
        touching = [g for g in groups if any((prints[i] ^ prints[j]).bit_count() <= most for j in g)]
        groups = [g for g in groups if g not in touching] + [set().union({i}, *touching)]
    return [next(g for g in groups if i in g) for i in range(len(prints))]


def test_near_copy_groups_equal_all_pairs(spark):
    rows = odd_documents()
    prints = [simple_fingerprint(r[1]) for r in rows]
    expected = Counter(
        (r[0], f"{p:016x}", min((rows[j][0] for j in g if rows[j][0] is not None), default=None))
        for r, p, g in zip(rows, prints, reachable(prints, 4))
    )
    found = near_copy_groups(documents(spark, rows)).collect()
    assert Counter(map(tuple, found)) == expected
    assert len({c for _, _, c in expected}) < len(rows) - 10


def test_few_grids_cover_every_choice_of_three_groups():
    from barwise.llm.near_copies import cell_masks

    masks = cell_masks(4)
    triples = {pair | third for pair, thirds in masks.items() for third in thirds}
    assert len(masks) == 9 and len(triples) == sum(map(len, masks.values())) == 35
    assert all(pair & third == 0 for pair, thirds in masks.items() for third in thirds)


def test_segments_are_counted_alike_by_both_forms(spark):
    from barwise.llm.near_copies import segment_codes, segment_counts

    rng = random.Random(5)
    prints = [0, -1, 1, -(1 << 63), (1 << 63) - 1, *(rng.getrandbits(64) - (1 << 63) for _ in range(50))]
    rows = spark.createDataFrame([(p,) for p in prints], "fp long").select("fp", segment_counts(F.col("fp"))).collect()
    assert dict(map(tuple, rows)) == dict(zip(prints, segment_codes(np.array(prints)).tolist()))


@pytest.mark.parametrize("cell_rows", [1 << 15, 150, 16])
def test_links_between_random_and_chained_fingerprints(spark, cell_rows):
    """Also where documents of one template crowd the cells, so that cells are cut into blocks."""
    from barwise.llm.near_copies import fingerprint_links

    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(300)}
    for start in list(prints)[:40]:  # chains of up to eight steps, each of up to five bits
        for _ in range(rng.randint(1, 8)):
            start ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
            prints.add(start)
    template, free = rng.getrandbits(64), rng.sample(range(64), 20)
    prints |= {template ^ sum(1 << b for b in free if rng.random() < 0.5) for _ in range(300)}
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fp long"), 4, cell_rows)
    root = {r["node"]: r["root"] for r in connected_components(links).collect()}
    expected = reachable(prints, 4)
    for i, p in enumerate(signed):
        same = {j for j, q in enumerate(signed) if root.get(q, q) == root.get(p, p)}
        assert same == expected[i]


def test_components_of_a_long_path_and_no_links(spark):
    path = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["root"] for r in connected_components(path).collect()} and connected_components(path).select("root").distinct().count() == 1
    assert connected_components(path.where("a < 0")).count() == 0


def test_drop_near_copies_keeps_one_of_each_group(spark):
    rows = odd_documents()
    # another text under the id of a near copy, and copies without an id
    rows += [(65, "a text of its own that shares an id", "a"), (None, rows[3][1], "a"), (None, "no id, twice", "b"), (None, "no id, twice", "b")]
    kept = drop_near_copies(documents(spark, rows)).collect()
    groups = {frozenset(g) for g in reachable([simple_fingerprint(r[1]) for r in rows], 4)}
    group = {rows[i][:2]: g for g in groups for i in g}
    assert Counter(group[r["doc_id"], r["text"]] for r in kept) == Counter(groups)
    for r in kept:
        ids = [rows[i][0] for i in group[r["doc_id"], r["text"]] if rows[i][0] is not None]
        assert r["doc_id"] == min(ids, default=None)
    assert all(r["size"] == EXTRA["size"] and r["gone_id"] == EXTRA["gone_id"] for r in kept)


def simple_line_removal(rows: list[tuple]) -> list[tuple]:
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(WHITE))
    holders = defaultdict(set)
    for doc, text, _ in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= 20:
                holders[key(line)].add(doc)
    out = []
    for doc, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(h := holders[key(x)]) < 3 or max(h) == doc]
        out.append((doc, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def test_repeated_lines_equal_plain_counts(spark):
    rows = odd_documents()
    rows += [(i, "A line that every document of this kind holds.\nown line of document %d, long enough" % i, "a") for i in range(100, 400)]
    found = drop_repeated_lines(documents(spark, rows), counts=("before", "dropped"))
    expected = simple_line_removal(rows)
    assert Counter((r["doc_id"], r["text"], r["before"], r["dropped"]) for r in found.collect()) == Counter(expected)
    assert sum(r[3] for r in expected) > 300


def test_a_line_that_fills_several_partitions(spark):
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = [(i, "the same long line in all of them\n" * (i % 3 + 1), "a") for i in range(500)]
        rows += [(i, "a line that only two documents hold", "a") for i in (600, 601)]
        found = drop_repeated_lines(documents(spark, rows)).select("doc_id", "text").collect()
        assert Counter(map(tuple, found)) == Counter(r[:2] for r in simple_line_removal(rows))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)


def test_token_counts_equal_a_unigram_tokenizer(spark, vocabulary):
    scores = piece_scores(vocabulary)
    counts = PieceCounts(scores)
    # the other tokenizer works on characters, so every byte becomes one
    other = Tokenizer(models.Unigram([(p.decode("latin-1"), s) for p, s in scores.items()], unk_id=None))
    rng = random.Random(5)
    texts = ["".join(rng.choices(["the", "re", "ab", "c", "é", "ing", " ", "a", "b", "x"], k=rng.randint(1, 25))) for _ in range(400)]
    for text in texts:
        as_bytes = text.encode().decode("latin-1")
        assert counts[text] == len(other.encode(as_bytes).ids), text


def test_token_counts_of_odd_rows(spark, vocabulary):
    rows = odd_documents()
    found = token_counts(documents(spark, rows), vocabulary).collect()
    assert Counter(r["doc_id"] for r in found) == Counter(r[0] for r in rows)
    by_id = {r["doc_id"]: r for r in found}
    assert by_id[70]["n_tokens"] == by_id[71]["n_tokens"] == 0
    assert by_id[76][1:] == by_id[77][1:] == by_id[3][1:]
    assert 30_000 <= by_id[75]["n_pre_tokens"] <= by_id[75]["n_tokens"]


def test_a_long_run_of_letters_leaves_nothing_behind(vocabulary):
    scores = piece_scores(vocabulary)
    other = Tokenizer(models.Unigram([(p.decode("latin-1"), s) for p, s in scores.items()], unk_id=None))
    counts, run = PieceCounts(scores), "".join(random.Random(6).choices(["the", "re", "abc", "ing", "b", "x"], k=4000))
    assert [counts[run[:n]] for n in (255, 256, 257, len(run))] == [len(other.encode(run[:n]).ids) for n in (255, 256, 257, len(run))]
    assert len(counts) == 2 and len(counts.ends) == 257


def test_toxicity_on_texts_it_has_not_seen(spark):
    # The labels and the insult in these texts are made up for the test.
    rng = random.Random(2)
    rows = []
    for i in range(900):
        found = words(rng, rng.randint(5, 200)).split(" ")
        toxic = rng.random() < 0.2
        for _ in range(1 + len(found) // 40 if toxic else 0):
            found.insert(rng.randint(0, len(found)), rng.choice(["zogwump", "Frobnit"]))
        rows.append((i, " ".join(found), "a", int(toxic)))
    docs = documents(spark, [r[:3] for r in rows] + [(None, None, None), (2000, "", "a")])
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows] + [(None, 1), (3000, None), (2000, None)], "doc_id long, toxic int")
    model = train(docs, labels, F.col("doc_id") % 3 != 1)
    scored = {r[0]: r[1] for r in docs.select("doc_id", toxicity(F.col("text"), model)).collect()}
    unseen = [r for r in rows if r[0] % 3 == 1]
    right = sum((scored[r[0]] >= 0.7) == r[3] for r in unseen)
    assert right >= 0.97 * len(unseen)
    assert all(0 <= s <= 1 for s in scored.values()) and len(scored) == 902


def test_toxicity_of_repeated_rows_and_rare_insults(spark):
    # The labels and the insult in these texts are made up for the test: one text in fifty is toxic.
    rng = random.Random(8)
    rows = [(i, words(rng, 30) + (" zogwump" if i % 50 == 0 else ""), "a") for i in range(3000)]
    docs = documents(spark, rows + rows[:100] + [(0, None, "a")])
    labels = spark.createDataFrame([(i, int(i % 50 == 0)) for i, *_ in rows + rows[:100]] + [(50, 0)], "doc_id long, toxic int")
    score = train(docs, labels, F.col("doc_id") < 2900, max_rows=200).scorer()
    assert [score(rows[i][1]) >= 0.7 for i in range(2900, 3000)] == [i % 50 == 0 for i in range(2900, 3000)]
    assert score(words(rng, 30)) < 0.1 and score("word " * 300_000 + "zogwump") > score("word " * 300_000)


def test_toxicity_without_examples_of_both_classes():
    assert 0 < fit([], []).scorer()("any") < 1
    assert fit(["a b c", None], [1, 1]).scorer()("a b c") > 0.5


def test_empty_tables(spark, vocabulary):
    none = documents(spark, odd_documents()).where("false")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = train(none, labels, F.lit(True))
    for result in (
        near_copy_groups(none), drop_near_copies(none), drop_repeated_lines(none), token_counts(none, vocabulary),
        none.select(toxicity(F.col("text"), model)),
    ):
        assert result.count() == 0
