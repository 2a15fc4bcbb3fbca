"""The table-level jobs and the corpus pipeline on small stored tables, column by column, against plain Python."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tests.llm.rows import documents, odd_documents, words

import corpus_pipeline
from barwise.llm import queries as Q

SPACE = " \t\n\x0b\x0c\r"
ROWS = [r for r in dict.fromkeys(odd_documents()) if r[0] is not None]
TEXTS = {i: text or "" for i, text, _ in ROWS}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Documents, labels, pages and vectors; a few made-up insults mark the toxic texts."""
    root = str(tmp_path_factory.mktemp("tables"))
    documents(spark, ROWS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in TEXTS], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    pages = [(i, f"http://x/{i}", text if i != 70 else None) for i, text, _ in ROWS]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    rng = np.random.default_rng(1)
    vectors = [(i, rng.normal(size=8).tolist()) for i in range(200)] + [(300, None), (400, [math.nan] * 8)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<double>").write.parquet(f"{root}/embeddings.parquet")
    return root


def test_toxicity_scores(spark, tables):
    found = Q.toxicity_scores(spark, tables)
    assert found.columns[:4] == ["doc_id", "held_out", "score", "predicted"]
    rows = found.collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(TEXTS)
    for r in rows:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7)


def test_archived_pages(spark, tables):
    first = {}
    for i in sorted(TEXTS):
        first.setdefault(TEXTS[i], i)
    expected = set()
    for i, text in TEXTS.items():
        repeat = len(text.encode()) >= 100 and first[text] < i
        expected.add((i, len(text.encode()), sha(text), "revisit" if repeat else "response", first[text] if repeat else None))
    rows = Q.archived_pages(spark, tables).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert set(map(tuple, rows)) == expected and len(rows) == len(expected)


@pytest.mark.parametrize("job, every, k", [(Q.exact_neighbours, 50, 5), (Q.near_neighbours, 20, 20)])
def test_neighbours(spark, tables, job, every, k):
    stored = {r[0]: np.array(r[1]) for r in spark.read.parquet(f"{tables}/embeddings.parquet").where("vec_id < 300").collect()}
    if job is Q.exact_neighbours:
        stored = {i: np.floor(256 * v) for i, v in stored.items()}
    expected = {}
    for q in (i for i in stored if i % every == 0):
        best = sorted((-math.fsum(stored[q] * v), i) for i, v in stored.items() if i != q)[:k]
        expected |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(best, 1)}
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in job(spark, tables).collect()}
    assert found.keys() == expected.keys()
    if job is Q.exact_neighbours:
        assert found == expected
    pairs = {(q, i): s for (q, _), (i, s) in found.items()}
    assert all(s == pytest.approx(float(stored[q] @ stored[i])) for (q, i), s in pairs.items())
    assert len(pairs.keys() & {(q, i) for (q, _), (i, _) in expected.items()}) >= 0.9 * len(expected)


def test_shared_lines(spark, tables):
    key = lambda line: re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(SPACE))
    holders = defaultdict(set)
    for i, text in TEXTS.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    gone = lambda i, line: len(k := key(line)) >= 20 and len(holders[k]) >= 3 and i != max(holders[k])
    expected = set()
    for i, text in TEXTS.items():
        lines = text.split("\n")
        kept = [line for line in lines if not gone(i, line)]
        expected.add((i, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    assert any(r[2] for r in expected)
    rows = Q.shared_lines(spark, tables).select("doc_id", "n_lines", "n_dropped", "kept_sha256").collect()
    assert set(map(tuple, rows)) == expected and len(rows) == len(expected)


def test_document_shards(spark, tables):
    rows = Q.document_shards(spark, tables).collect()
    assert {(r["doc_id"], r["size"], r["text_crc32"]) for r in rows} == {
        (i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in TEXTS.items()
    }
    assert {(r["law"], r["grown_shard"]) for r in rows} == {("bytes", None)} and {r["shard"] for r in rows} <= set(range(8))
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_near_copies(spark, tables):
    prints = {}
    for i, text in TEXTS.items():
        found = split(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        shingles = [" ".join(found[at : at + 4]) for at in range(max(1, len(found) - 3))] if found else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[i] = sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))
    group = {i: i for i in prints}
    for _ in prints:
        step = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
        if step == group:
            break
        group = step
    rows = Q.near_copies(spark, tables).select("doc_id", "fingerprint", "component_id").collect()
    assert sorted(map(tuple, rows)) == sorted((i, f"{prints[i]:016x}", group[i]) for i in prints)


def test_weighted_mix(spark, tables):
    sizes, sources = {i: len(split(t)) for i, t in TEXTS.items()}, {i: s for i, _, s in ROWS}
    totals = Counter()
    for i, n in sizes.items():
        totals[sources[i]] += n
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    weights = {s: n % 3 + 1 for n, s in enumerate(names)}
    targets, open_ = {}, set(names)
    while open_:
        rest, share = sum(totals.values()) - sum(targets.values()), sum(weights[s] for s in open_)
        over = {s for s in open_ if rest * weights[s] / share > 3 * totals[s]}
        targets |= {s: 3 * totals[s] if over else rest * weights[s] / share for s in over or open_}
        open_ -= over or set(open_)
    rows = Q.weighted_mix(spark, tables).collect()
    taken = Counter()
    for r in rows:
        source = sources[r["doc_id"]]
        assert (r["size"], r["source_size"]) == (sizes[r["doc_id"]], totals[source])
        assert r["target"] == pytest.approx(targets[source]) and 0 <= r["taken"] <= 3 * r["size"]
        taken[source] += r["taken"]
    assert len(rows) == len(sizes)
    longest = {s: max(sizes[i] for i in sizes if sources[i] == s) for s in names}
    assert all(abs(taken[s] - targets[s]) <= longest[s] / 2 for s in names)


def test_tokens_and_sequences(spark, tables):
    counted = Q.document_token_counts(spark, tables).collect()
    assert sorted(r["doc_id"] for r in counted) == sorted(TEXTS)
    packed = Q.training_sequences(spark, tables).collect()
    assert all(r["used"] == len(r["tokens"]) <= r["capacity"] for r in packed)


def test_pipeline_stages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).cache()
        assert docs.columns == columns, name
        kept[name] = Counter(r["doc_id"] for r in docs.select("doc_id").collect())
    assert kept["line dedup"] == kept["toxicity"]
    assert not kept["near copies"] - kept["line dedup"] and len(kept["near copies"]) < len(kept["line dedup"])
    assert kept["source mix"].keys() <= kept["near copies"].keys() and max(kept["source mix"].values()) <= 3
    assert corpus_pipeline.STAGES[-1][1](spark, docs, tables).count() > 0


def test_pipeline_of_an_empty_table(spark, tables, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tables}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
