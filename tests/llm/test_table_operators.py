"""Archives, vector search, shards, mixes and packing against plain Python or exact accounts."""

from __future__ import annotations

import gzip
import hashlib
import http.client
import io
import math
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tests.llm.rows import documents, odd_documents

from barwise.llm.exact_search import exact_top_k, postings, sum_type
from barwise.llm.near_vectors import near_vectors
from barwise.llm.packing import CAPACITIES, packed_sequences, token_sequences
from barwise.llm.shards import assign_shards, best_fit_decreasing
from barwise.llm.source_mix import capped_targets, cheapest_flow, draw, mix_sources, mixed_documents
from barwise.llm.web_archives import read_records, write_archives


def test_archives_round_trip(spark, tmp_path):
    page = "<p>é</p>" * 40
    rows = [(i, f"http://x/{i}", f"{page}{i % 7}") for i in range(50)]
    rows += [(90, None, None), (91, "http://x/a b\r\nc", ""), (92, "u", "short"), (93, "u", "short"), (None, "u", page), (94, "u", "\r\n\r\nWARC/1.1\r\n" * 20)]
    pages = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, digest string, first int")
    index = write_archives(pages.repartition(4), f"file://{tmp_path}/archives")
    found = read_records(index).collect()
    first = defaultdict(lambda: math.inf)
    for i, _, html in rows:
        if i is not None:
            first[html] = min(first[html], i)
    expected = Counter()
    for i, url, html in rows:
        body = (html or "").encode()
        repeat = i is not None and len(body) >= 100 and first[html] < i
        expected[
            i, url and url.replace("\r", "%0D").replace("\n", "%0A"), "revisit" if repeat else "response",
            first[html] if repeat else None, hashlib.sha256(body).hexdigest(), len(body), None if repeat else body,
        ] += 1
    assert Counter(tuple(bytes(x) if isinstance(x, bytearray) else x for x in r) for r in found) == expected
    some = read_records(index.where("page_id in (3, 91)")).collect()
    assert sorted(r["page_id"] for r in some) == [3, 91]
    assert read_records(write_archives(pages.where("false"), f"file://{tmp_path}/none")).count() == 0


def test_archives_are_plain_warc_files(spark, tmp_path):
    pages = [(1, "https://x/1", "<p>long</p>" * 500_000), (2, "https://x/1", "<p>long</p>" * 500_000), (3, "file:/x", "bare")]
    index = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"file://{tmp_path}/archives")
    (name,) = {r["file"] for r in index.collect()}
    with gzip.open(name.removeprefix("file://")) as archive:
        for _, url, html in pages:
            assert archive.readline() == b"WARC/1.1\r\n"
            fields = dict(line.decode().strip().split(": ", 1) for line in iter(archive.readline, b"\r\n"))
            block = archive.read(int(fields["Content-Length"]))
            assert archive.read(4) == b"\r\n\r\n" and fields["WARC-Target-URI"] == url
            if url.startswith("https"):
                assert fields["Content-Type"] == "application/http; msgtype=response"
                response = http.client.HTTPResponse(Socket(block))
                response.begin()
                assert response.status == 200 and response.length == len(html)
                block = response.fp.read()
            assert block.decode() == ("" if fields["WARC-Type"] == "revisit" else html)
        assert archive.read() == b""
    assert sorted(r["payload_bytes"] for r in read_records(index).collect()) == [4, 5_500_000, 5_500_000]


class Socket(io.BytesIO):
    """Bytes that an HTTP parser reads as if they came over a connection."""

    def makefile(self, mode: str) -> io.BytesIO:
        return self


def vectors(spark, n: int = 700, width: int = 16):
    """Vectors with one value in a third of the rows, and odd ones after them."""
    rng = np.random.default_rng(4)
    common = rng.normal(size=width).tolist()
    rows = [(i, common if i % 3 == 0 else rng.normal(size=width).tolist()) for i in range(n)]
    odd = [(5000, None), (5050, [1.0, None]), (5100, [math.nan] * width), (5150, [math.inf] * width), (5200, [0.0] * width), (None, common), rows[0], (5250, common[:5])]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows + odd], "vec_id long, embedding array<double>, id int, score string")
    return rows + odd[4:5] + odd[7:], table


def nearest(rows: list[tuple], every: int, k: int, change) -> dict[tuple[int, int], tuple[int, float]]:
    width = max(len(v) for _, v in rows)
    ids = np.array([i for i, _ in rows])
    matrix = change(np.array([v + [0.0] * (width - len(v)) for _, v in rows]))
    out = {}
    for own, query in zip(ids, matrix):
        if own % every == 0:
            scores = (matrix * query).sum(axis=1)
            best = [(i, s) for s, i in sorted((-s, i) for s, i in zip(scores, ids) if i != own)[:k]]
            out |= {(own, r): (i, -s) for r, (i, s) in enumerate(best, 1)}
    return out


def test_exact_top_k(spark):
    rows, table = vectors(spark)
    found = exact_top_k(table, F.col("id") % 50 == 0, k=5).collect()
    expected = nearest(rows, 50, 5, lambda m: np.floor(256 * m).astype(int))
    assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found} == expected and len(found) == len(expected)
    few = exact_top_k(table.where("vec_id < 3"), F.col("id") % 50 == 0, k=5).collect()
    assert [(r["query_id"], r["rank"]) for r in sorted(few)] == [(0, 1), (0, 2)]
    assert exact_top_k(table.where("false"), F.col("id") % 50 == 0).count() == 0


def test_postings_pick_rows_only_where_few_have_a_weight():
    matrix = np.ones((100, 3), np.int32)
    matrix[:2, 0], matrix[10:, 1], matrix[:, 2] = 0, 0, 0
    (most, weights), (few, ones), (none, _) = postings(matrix)
    assert most == slice(None) and weights.tolist() == [0, 0] + [1] * 98
    assert few.tolist() == list(range(10)) and ones.tolist() == [1] * 10 and len(none) == 0


def test_exact_scores_beyond_32_bits(spark):
    assert sum_type(np.array([[2.0**15]]), np.array([[-(2.0**15)]])) is np.int32
    assert sum_type(np.array([[2.0**15]]), np.array([[-(2.0**15), 0.0]])) is np.int64
    rows = [(0, [1e5, 0.0, -3e4]), (1, [-1e5, 2.0, 0.0]), (2, [1e5, 0.0, 0.5]), (3, [7e4, 1.0]), (50, [0.0, 0.0, 0.0]), (51, [])]
    found = exact_top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") % 50 == 0, k=5).collect()
    rows = [(i, v + [0.0] * (3 - len(v))) for i, v in rows]
    expected = nearest(rows, 50, 5, lambda m: np.floor(256 * m).astype(int))
    assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found} == expected and len(found) == len(expected)


def test_near_vectors_recall(spark):
    rows, table = vectors(spark, 3000, 32)
    rows = [r for r in rows if any(r[1])]
    found = near_vectors(table, F.col("id") % 20 == 0, k=20).collect()
    expected = nearest(rows, 20, 20, lambda m: m)
    # scores tell hits apart from misses where many vectors are equal
    least = defaultdict(lambda: math.inf)
    for (q, _), (_, s) in expected.items():
        least[q] = min(least[q], s)
    hits = sum(r["score"] >= least[r["query_id"]] - 1e-9 for r in found)
    assert len(found) == len(expected) and hits >= 0.9 * len(expected)
    assert {r["rank"] for r in found} == set(range(1, 21)) and all(r["query_id"] != r["vec_id"] for r in found)
    assert near_vectors(table.where("false"), F.col("id") % 20 == 0).count() == 0


def test_near_vectors_where_one_vector_fills_a_third_of_the_rows(spark):
    rows, table = vectors(spark, 5000, 32)
    rows = [r for r in rows if any(r[1])]
    found = {(r["query_id"], r["rank"]): r["vec_id"] for r in near_vectors(table, F.col("id") % 20 == 0, k=20).collect()}
    expected, hits = nearest(rows, 20, 20, lambda m: m), Counter()
    for (q, rank), (i, _) in expected.items():
        hits[q] += i in {found[q, r] for r in range(1, 21)}
    copies = [q for q in hits if q < 5000 and q % 3 == 0]
    assert all(found[q, r] == expected[q, r][0] for q in copies for r in range(1, 21))
    assert sum(hits.values()) >= 0.9 * len(expected)


@pytest.mark.parametrize("spread", [0.0, 0.5])
@pytest.mark.parametrize("width", [64, 256, 768])
def test_near_vectors_without_structure(spark, monkeypatch, width, spread):
    """Random directions, of equal and of varying length, in several blocks."""
    monkeypatch.setattr("barwise.llm.vector_blocks.CANDIDATE_ROWS", 1000)
    rng = np.random.default_rng(width)
    matrix = rng.normal(size=(3000, width))
    matrix *= (np.exp(spread * rng.normal(size=3000)) / np.linalg.norm(matrix, axis=1))[:, None]
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(3000), "embedding": list(matrix)}))
    found = {(r["query_id"], r["vec_id"]) for r in near_vectors(table, F.col("id") % 20 == 0, k=20).collect()}
    hits = 0
    for q in range(0, 3000, 20):
        scores = matrix @ matrix[q]
        scores[q] = -np.inf
        hits += sum((q, int(i)) in found for i in np.argsort(-scores)[:20])
    assert len(found) == 3000 and hits >= 0.9 * 3000


def test_shards_keep_equal_texts_together(spark):
    rows = odd_documents() + [(1000 + i, f"text {i} " * (i % 40), "a") for i in range(3000)]
    found = assign_shards(documents(spark, rows), 8).collect()
    assert Counter(r["doc_id"] for r in found) == Counter(r[0] for r in rows)
    text = dict(r[:2] for r in rows)
    shards, slots, total = defaultdict(set), defaultdict(list), Counter()
    for r in found:
        if r["doc_id"] is not None:
            assert r["size"] == len((text[r["doc_id"]] or "").encode()) + 1
            shards[text[r["doc_id"]]].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
        total[r["shard"]] += r["size"]
    assert all(len(s) == 1 for s in shards.values()) and set(total) == set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    rest = sorted(total.values())[:-1]  # one text is larger than an even share
    assert max(rest) <= 1.02 * min(rest)
    assert assign_shards(documents(spark, rows).where("false")).count() == 0


def test_best_fit_takes_the_tightest_bin():
    assert best_fit_decreasing([6, 5, 4, 3, 2], 10) == [0, 1, 0, 1, 1]


def test_targets_are_capped_and_reshared():
    assert capped_targets([10, 100, 100], [3, 1, 2], 210) == pytest.approx([30, 60, 120])
    assert capped_targets([0, 5], [1, 1], 5) == pytest.approx([0, 5])


def test_flow_meets_quotas_at_least_cost():
    rng = random.Random(8)
    for _ in range(60):
        members = [rng.sample(range(2), rng.randint(1, 2)) for _ in range(3)]
        supply = [rng.randint(0, 3) for _ in range(3)]
        quotas = [rng.randint(0, 6) for _ in range(2)]
        used = cheapest_flow(supply, members, list(quotas))
        cost = lambda amounts: sum(max(0, a - s) + max(0, a - 2 * s) for a, s in zip(amounts, supply))
        best = (0, 0)
        for amounts in product(*(range(3 * s + 1) for s in supply)):
            # most words the amounts can bring to the two quotas
            alone = [sum(a for a, m in zip(amounts, members) if m == [q]) for q in range(2)]
            both = sum(a for a, m in zip(amounts, members) if len(m) == 2)
            if all(a <= q for a, q in zip(alone, quotas)) and sum(alone) + both <= sum(quotas):
                best = min(best, (-sum(amounts), cost(amounts)))
        assert (-sum(used), cost(used)) == best


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(9)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "b", "b", "b", "é", None, "B"])) for i in range(4000)]
    docs = documents(spark, rows)
    found = mix_sources(docs, F.array("source")).collect()
    taken, target, size = Counter(), {}, Counter()
    for r in found:
        source = r["sources"][0]
        taken[source] += r["size"] * r["copies"]
        size[source] += r["size"]
        target[source] = r["targets"][0]
        assert 0 <= r["copies"] <= 3
    order = ["B", "a", "b", "é", None]
    assert [target[s] for s in order] == pytest.approx(capped_targets([size[s] for s in order], [1, 2, 3, 1, 2], sum(size.values())))
    assert all(abs(taken[s] - target[s]) <= 0.002 * target[s] for s in order)
    again = mix_sources(docs.repartition(3), F.array("source")).collect()
    assert Counter(map(str, found)) == Counter(map(str, again))


def test_draw_meets_every_goal_that_documents_can_fill():
    rng = np.random.default_rng(5)
    for seed in range(200):
        sizes = np.append(rng.integers(20, 60, 500), rng.integers(1, 18_000, 2))
        goal, spare = int(rng.integers(0, sizes.sum())), int(rng.integers(0, 100))
        taken, left = draw(sizes, goal, spare, seed)
        assert left == goal - sizes[taken].sum() and -1 <= left <= spare + 1


def test_mix_with_a_very_long_document_comes_near_its_targets(spark):
    rng = random.Random(10)
    rows = [(i, "w " * rng.randint(20, 60), rng.choice("abc")) for i in range(6000)]
    # three tenths of each source are in one document
    docs = documents(spark, rows + [(6000 + i, "w " * 34_000, s) for i, s in enumerate("abc")])
    for seed in range(3):
        taken, target = Counter(), {}
        for r in mix_sources(docs, F.array("source"), seed=seed).collect():
            taken[r["sources"][0]] += r["size"] * r["copies"]
            target[r["sources"][0]] = r["targets"][0]
        assert all(abs(taken[s] - target[s]) <= 0.001 * target[s] for s in "abc")


def test_mix_of_overlapping_sources_and_odd_rows(spark):
    rows = odd_documents()
    docs = documents(spark, rows)
    both = F.when(F.col("doc_id") % 2 == 0, F.array(F.lit("even"), F.lit("all"))).otherwise(F.array(F.lit("all")))
    found = mix_sources(docs, both).collect()
    assert len(found) == len(rows) and {tuple(r["sources"]) for r in found} == {("all", "even"), ("all",)}
    mixed = Counter(r["doc_id"] for r in mixed_documents(docs, both).collect())
    copies = Counter()
    for r in found:
        copies[r["doc_id"]] += r["copies"]
    assert mixed == +copies
    assert mix_sources(docs.where("false"), both).count() == 0
    assert mixed_documents(docs.where("false"), both).count() == 0


def test_packing_places_every_token_once(spark):
    rng = random.Random(6)
    sizes = {i: rng.choice([rng.randint(1, 300), rng.randint(1, 6000), 512, 0]) for i in range(3000)} | {5000: 100_000, 5001: None}
    docs = spark.createDataFrame([(i, n, "x") for i, n in sizes.items()], "doc_id long, n long, length string")
    bins = packed_sequences(docs, F.col("n")).collect()
    pieces = defaultdict(list)
    for b in bins:
        assert b["used"] == sum(p["length"] for p in b["pieces"]) <= b["capacity"]
        assert b["capacity"] == min(c for c in CAPACITIES if c >= b["used"])
        for p in b["pieces"]:
            pieces[p["doc_id"]].append((p["start"], p["length"]))
    for i, n in sizes.items():
        at = 0
        for start, length in sorted(pieces[i]):
            assert start == at
            at += length
        assert at == (n or 0)
    assert sum(b["used"] for b in bins) >= 0.97 * sum(b["capacity"] for b in bins)
    assert len({b["bin_id"] for b in bins}) == len(bins)
    assert packed_sequences(docs.where("false"), F.col("n")).count() == 0


def test_sequences_give_back_every_text(spark, vocabulary):
    """Decoded pieces, joined by their start, are the texts; odd rows and a very long word included."""
    from barwise.llm.token_counts import piece_ranks

    pieces_of = {rank: piece for piece, rank in piece_ranks(vocabulary).items()}
    end = max(pieces_of) + 1
    rows = [*odd_documents(), (90, "theabc" * 50_000, "a"), (91, " " * 50_000, "a")]
    found = defaultdict(list)
    for b in token_sequences(documents(spark, rows), vocabulary).collect():
        assert b["used"] == len(b["tokens"]) == sum(p["length"] for p in b["pieces"]) <= b["capacity"]
        assert b["capacity"] == min(c for c in CAPACITIES if c >= b["used"])
        at = 0
        for p in b["pieces"]:
            found[p["doc_id"]].append((p["start"], b["tokens"][at : at + p["length"]]))
            at += p["length"]
    texts = defaultdict(list)
    for doc_id, text, _ in rows:
        if text:
            texts[doc_id].append(text.encode())
    assert found.keys() == texts.keys()
    for doc_id, expected in texts.items():
        # a repeated row comes as two equal pieces at each start
        tokens = [t for _, part in sorted(found[doc_id])[:: len(expected)] for t in part]
        assert tokens.pop() == end and b"".join(pieces_of[t] for t in tokens) == expected[0]
        assert len(found[doc_id]) % len(expected) == 0
    assert token_sequences(documents(spark, rows).where("false"), vocabulary).count() == 0


def test_mix_of_very_many_sources(spark):
    rng = random.Random(11)
    rows = [(i, "w " * rng.randint(1, 9), f"s{i % 12_000:05}") for i in range(36_000)]
    taken, target, longest = Counter(), {}, defaultdict(int)
    for r in mix_sources(documents(spark, rows), F.array("source")).select("size", "copies", "sources", "targets").collect():
        taken[r["sources"][0]] += r["size"] * r["copies"]
        target[r["sources"][0]] = r["targets"][0]
        longest[r["sources"][0]] = max(longest[r["sources"][0]], r["size"])
    # a source of three documents can't always meet its target exactly
    assert len(target) == 12_000 and all(abs(taken[s] - target[s]) <= longest[s] for s in target)
