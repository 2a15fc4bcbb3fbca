"""Finds stretches of words that repeat with a fixed period, and removes the repetitions.

Factors of 1, 2, 4, 8 and so on words get numbers, each from the numbers of its
two halves.  Where the next occurrence of a factor starts within twice its
length, it proposes that distance as a period; positions in a row with the same
distance make one progression.  Progressions long enough are extended as far as
words that far apart are equal, and each run found that way counts once.  Factors
that occur once in their text can't be part of a longer repeated one, so the
dictionary shrinks quickly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text whose words are numbered together; one text may have more.
TOGETHER = 1 << 23
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, one after another, and where each text's begin, with the end last."""
    lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    words = lists.flatten()
    full = pc.greater(pc.binary_length(words), 0)
    before = np.append(0, np.cumsum(full.to_numpy(zero_copy_only=False)))
    return words.filter(full), before[np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))]


def extended(words: np.ndarray, edges: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> None:
    """Moves starts and ends outwards while the words a period apart are equal within one text."""
    text = np.searchsorted(edges, start, "right")
    first, last = edges[text - 1], edges[text]
    at = np.arange(len(start))
    while len(at := at[start[at] > first[at]]) and len(at := at[words[start[at] - 1] == words[start[at] - 1 + period[at]]]):
        start[at] -= 1
    at = np.arange(len(start))
    while len(at := at[end[at] < last[at]]) and len(at := at[words[end[at]] == words[end[at] - period[at]]]):
        end[at] += 1


def find_runs(words: np.ndarray, edges: np.ndarray, min_length: int, min_repeats: int) -> np.ndarray:
    """Rows (start, end, period) of all runs in texts of numbered words, by start and period.

    Text i has the words from ``edges[i]`` to ``edges[i + 1]``.
    """
    at = np.arange(len(words))
    # factors are numbered text by text, so that none reaches into the next one and recurs there
    number = np.repeat(np.arange(len(edges) - 1), np.diff(edges)) * (int(words.max(initial=0)) + 1) + words
    size, found = 1, [np.zeros((0, 3), np.int64)]
    while len(at):
        order = np.argsort(number, kind="stable")
        new = np.diff(number[order], prepend=-1) != 0
        number[order] = np.cumsum(new)
        here, after = order[:-1][~new[1:]], order[1:][~new[1:]]
        ahead = np.zeros(len(at), np.int64)  # distance to the next occurrence
        ahead[here] = at[after] - at[here]
        ahead[ahead > 2 * size] = 0
        cuts = np.flatnonzero((np.diff(at, prepend=-1) != 1) | (np.diff(ahead, prepend=-1) != 0))
        lasts = np.append(cuts[1:], len(at)) - 1
        period = ahead[cuts]
        start, end = at[cuts], at[lasts] + size + period
        good = (period > 0) & (end - start >= np.maximum(min_length, min_repeats * period))
        start, end, period = start[good], end[good], period[good]
        extended(words, edges, start, end, period)
        found.append(np.stack([start, end, period], axis=1))

        again = np.zeros(len(at), bool)
        again[here] = again[after] = True
        at, number = at[again], number[again]
        half = np.searchsorted(at, at + size)
        both = at[np.minimum(half, len(at) - 1)] == at + size if len(at) else np.zeros(0, bool)
        number = number[both] * (len(again) + 1) + number[half[both]]
        at, size = at[both], 2 * size
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(
    docs: DataFrame, min_length: int = 24, min_repeats: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, n_words, runs, text) for every row: repeated stretches of its whole text, and the text without repetitions.

    Words are what ASCII white space separates.  A run is a longest stretch
    whose words equal those one period further on, with at least
    ``min_length`` words and ``min_repeats`` (3 or more) periods.  ``runs``
    lists (start, length, period), in words from 0, by start and period.
    ``text`` keeps the words that are in no run or in the first period of all
    their runs, joined by single spaces.

    Null and empty texts have no words and an empty ``text``.  Rows without an id
    and repeated rows stay as they are; other columns are ignored.
    """
    if min_repeats < 3:
        raise ValueError("fewer than three repetitions aren't always found")

    def solve(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        words, edges = words_of(texts)
        numbers = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
        start, end, period = find_runs(numbers, edges, min_length, min_repeats).T
        dropped = np.zeros(len(words) + 1, np.int64)
        np.add.at(dropped, start + period, 1)
        np.add.at(dropped, end, -1)
        kept = np.cumsum(dropped[:-1]) == 0
        text_of = np.searchsorted(edges, start, "right") - 1
        runs = pa.StructArray.from_arrays([pa.array(start - edges[text_of]), pa.array(end - start), pa.array(period)], fields=list(RUNS.value_type))
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, edges), pa.int32()), runs)
        left = pa.LargeListArray.from_arrays(pa.array(np.append(0, np.cumsum(kept))[edges]), words.filter(pa.array(kept)))
        joined = pc.binary_join(left, pa.scalar(" ", pa.large_string())).cast(pa.string())
        return pa.RecordBatch.from_arrays([ids, pa.array(np.diff(edges)), lists, joined], ["doc_id", "n_words", "runs", "text"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(size // TOGETHER, prepend=0)).tolist()
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                if a < b:
                    yield solve(batch.column(0)[a:b], batch.column(1)[a:b])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")
