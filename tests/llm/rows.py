"""Small tables of invented rows, odd ones included, that the operators are tried on."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: Columns that clash with names the operators use inside.
EXTRA = {"size": 1, "id": "x", "fp": 2, "version": "v", "_doc": 3, "_done": True, "gone_id": 4, "Copies": 5}
SCHEMA = "doc_id long, text string, source string, size int, id string, fp int, version string, _doc int, _done boolean, gone_id int, Copies int"


def words(rng: random.Random, n: int) -> str:
    """Text of ``n`` invented words, some with capitals or letters beyond ASCII."""
    letters = "abcdeéñßABC"
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(n))


def odd_documents(seed: int = 1) -> list[tuple[int | None, str | None, str | None]]:
    """(doc_id, text, source) with null, empty, blank, equal, nearly equal, repeated and one very long text."""
    rng = random.Random(seed)
    shared = [words(rng, 6) for _ in range(5)]
    rows: list[tuple[int | None, str | None, str | None]] = []
    for i in range(60):
        lines = [words(rng, rng.randint(0, 12)) for _ in range(rng.randint(1, 6))]
        lines += [f" {x}\t".upper() if rng.random() < 0.3 else x for x in rng.sample(shared, rng.randint(0, 3))]
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines), rng.choice(["a", "b", "B", "é", None])))
    long = words(rng, 400).split(" ")
    for i in range(60, 70):
        near = list(long)
        near[i] = "changed"
        rows.append((i, " ".join(near), "a"))
    rows += [(70, None, "a"), (71, "", "b"), (72, " \t\n\x0b\x0c\r", None), (73, "one two", "a"), (74, "ONE\ttwo", "a")]
    rows += [(75, words(rng, 30_000), "b"), (76, rows[3][1], "a"), (77, rows[3][1], "b"), rows[5], rows[5]]
    rows += [(None, "no id but " + rows[0][1], "a"), (None, None, None)]
    return rows


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """The rows as a table with further columns of clashing names."""
    return spark.createDataFrame([(*r, *EXTRA.values()) for r in rows], SCHEMA).repartition(5)
