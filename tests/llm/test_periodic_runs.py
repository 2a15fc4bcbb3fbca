"""Runs of repeated words against a search over every period."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from tests.llm.rows import documents, odd_documents

from barwise.llm.periodic_runs import periodic_runs


def runs_by_period(words: list[str], min_length: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs with three periods or more, by trying every period."""
    found, n = [], len(words)
    for period in range(1, n // 3 + 1):
        at = 0
        while at < n - period:
            end = at
            while end < n - period and words[end] == words[end + period]:
                end += 1
            stretch = words[at : end + period]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if len(stretch) >= max(min_length, 3 * period) and not smaller:
                found.append((at, len(stretch), period))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def expected_row(doc_id, text: str | None, min_length: int) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = runs_by_period(words, min_length)
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return doc_id, len(words), tuple(runs), " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("min_length", [24, 5])
def test_runs_equal_those_of_every_period(spark, min_length):
    rng = random.Random(min_length)
    rows = [r for r in odd_documents() if r[0] != 75]
    for i in range(300):
        text = []
        while rng.random() < 0.8:
            unit = [str(rng.randint(0, rng.choice([1, 2, 5]))) for _ in range(rng.randint(1, 12))]
            text += (unit * rng.randint(1, 9))[: rng.randint(1, 60)]
        rows.append((1000 + i, rng.choice([" ", "\n", " \t "]).join(text), "a"))
    found = periodic_runs(documents(spark, rows), min_length=min_length).collect()
    assert Counter((r["doc_id"], r["n_words"], tuple(map(tuple, r["runs"])), r["text"]) for r in found) == Counter(
        expected_row(doc_id, text, min_length) for doc_id, text, _ in rows
    )


def test_long_texts(spark):
    rows = [(1, "a " * 300_000, "x"), (2, " ".join(str(i % 70_000) for i in range(300_000)), "x"), (3, " ".join(map(str, range(300_000))), "x")]
    found = {r["doc_id"]: ([tuple(x) for x in r["runs"]], len(r["text"].split())) for r in periodic_runs(documents(spark, rows)).collect()}
    assert found == {1: ([(0, 300_000, 1)], 1), 2: ([(0, 300_000, 70_000)], 70_000), 3: ([], 300_000)}


def test_empty_table_and_too_few_repetitions(spark):
    docs = documents(spark, odd_documents())
    assert periodic_runs(docs.where("false")).count() == 0
    with pytest.raises(ValueError):
        periodic_runs(docs, min_repeats=2)
