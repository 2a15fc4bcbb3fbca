"""Encodes texts with a byte-pair model file of sentence pieces, and decodes them.

Words are merged together, in rounds over flat symbol arrays.  Each round finds
the best-ranked pair of every word, merges all its leftmost occurrences at once,
and drops words that have no pair left.  A task merges each word once and
remembers its ids, from which texts are then put together.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from barwise.llm.common import small_batches

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
NO_RANK = np.iinfo(np.int64).max
#: A task forgets its known words when they are this many.
KNOWN_WORDS = 1 << 17
#: Characters that are cut into words, and ids that are decoded, at a time.
PART = 1 << 18
#: Texts that are put together from their ids at a time.
DECODED_ROWS = 512
#: One more than the largest code point.
CODE_POINTS = 0x110000


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the spans, one span after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class PieceModel:
    """The pieces of a model file as arrays.

    A symbol is the id of a piece, or the vocabulary size plus the code point of
    a character that is no piece.
    """

    def __init__(self, path: str) -> None:
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        norm, kind = model.normalizer_spec, model.trainer_spec
        plain = norm.add_dummy_prefix and norm.escape_whitespaces and not norm.remove_extra_whitespaces
        if kind.model_type != kind.BPE or norm.precompiled_charsmap or not plain or not kind.byte_fallback:
            raise ValueError("only byte-pair models that leave texts as they are and write unknown characters as bytes")
        if {p.type for p in model.pieces} - {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("the model has user-defined or unused pieces")
        self.size = len(model.pieces)
        score = {p.piece: p.score for p in model.pieces if p.type == NORMAL}
        number = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        rank = {s: i for i, s in enumerate(sorted(set(score.values()), reverse=True))}
        self.reach = 2 * max(map(len, score), default=1)
        self.bytes = np.zeros(256, np.int32)
        texts = []
        for i, p in enumerate(model.pieces):
            if p.type == BYTE:
                value = int(p.piece[1:-1], 16)
                self.bytes[value] = i
                texts.append(bytes([value]))
            else:
                texts.append(p.piece.replace(SPACE, " ").encode() if p.type == NORMAL else b"")
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.text_length = np.array([len(t) for t in texts], np.int64)
        self.text_start = np.cumsum(self.text_length) - self.text_length

        self.char = self.size + np.arange(CODE_POINTS, dtype=np.int64)
        for piece, i in number.items():
            if len(piece) == 1:
                self.char[ord(piece)] = i
        self.char[ord(" ")] = self.char[ord(SPACE)]
        symbol = lambda text: number[text] if text in number else int(self.char[ord(text)]) if len(text) == 1 else None
        pairs, beside, upset = {}, set(), set()
        for piece, i in number.items():
            beside.update(zip(self.char[[*map(ord, piece[:-1])]].tolist(), self.char[[*map(ord, piece[1:])]].tolist()))
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    pairs[self.key(left, right)] = (i, rank[score[piece]])
                upset.update(part for part in (piece[:cut], piece[cut:]) if part in score and score[part] <= score[piece])
        self.keys = np.array(sorted(pairs) or [-1], np.int64)
        self.merged, self.rank = np.array([pairs.get(k, (0, NO_RANK)) for k in self.keys.tolist()], np.int64).T
        self.beside = np.array(sorted(self.key(a, b) for a, b in beside) or [-1], np.int64)
        #: Pieces inside a longer piece of the same or a better rank.
        self.upsets = np.zeros(self.size, bool)
        self.upsets[[number[p] for p in upset]] = True
        self.words = re.compile(self.word_pattern(max((len(p) for p in score if not p.strip(SPACE)), default=1)))
        self.known: dict[str, int] = {}

    def key(self, left, right):
        return left * (self.size + CODE_POINTS) + right

    def word_pattern(self, run: int) -> str:
        """Words with the spaces before them; full groups of ``run`` spaces stand alone if merging makes such groups."""
        groups = lambda n: self.merge([" " * n])[1].tolist()
        full = groups(run)
        if all(groups(n) == full * (n // run) + (groups(n % run) if n % run else []) for n in range(run, 4 * run)):
            return f" {{{run}}}(?= )| *[^ ]+| +"
        return " *[^ ]+| +"

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merged symbol and rank of each pair; NO_RANK if the two don't merge."""
        keys = self.key(left, right)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.merged[at], np.where(self.keys[at] == keys, self.rank[at], NO_RANK)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each word, and the ids of all words, one after another."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        symbols = self.char[codes]
        done = np.full(len(symbols), -1, np.int64)
        # characters that no piece has side by side never merge, so a new word starts there
        first = np.ones(len(symbols), bool)
        keys = self.key(symbols[:-1], symbols[1:])
        at = np.minimum(np.searchsorted(self.beside, keys), len(self.beside) - 1)
        first[1:] = (word[1:] != word[:-1]) | (self.beside[at] != keys)
        place, ends = np.arange(len(symbols)), np.append(first[1:], True)
        merged, rank = self.pairs(symbols, np.append(symbols[1:], 0))
        rank[ends] = NO_RANK
        while len(symbols):
            starts = np.flatnonzero(first)
            least = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(symbols))))
            going = least < NO_RANK
            if not going.all():
                done[place[~going]] = symbols[~going]
                symbols, place, first, merged, rank, least = (
                    x[going] for x in (symbols, place, first, merged, rank, least)
                )
                if not len(symbols):
                    break
            hit = self.leftmost(symbols, place, first, merged, rank, np.flatnonzero(rank == least))
            symbols[hit] = merged[hit]
            kept = np.ones(len(symbols), bool)
            kept[hit + 1] = False
            symbols, place, first, merged, rank = (x[kept] for x in (symbols, place, first, merged, rank))
            hit -= np.arange(len(hit))
            changed = np.concatenate([hit, hit[~first[hit]] - 1])
            after = np.minimum(changed + 1, len(symbols) - 1)
            merged[changed], new = self.pairs(symbols[changed], symbols[after])
            rank[changed] = np.where((after == changed) | first[after], NO_RANK, new)
        kept = done >= 0
        return self.with_bytes(done[kept], word[kept], len(words))

    def leftmost(self, symbols, place, first, merged, rank, hit) -> np.ndarray:
        """Those of the pairs at ``hit`` that can merge at once with the result of merging them one by one."""
        number = np.arange(len(hit))
        overlap = np.diff(hit, prepend=-2) == 1
        hit = hit[(number - np.maximum.accumulate(np.where(overlap, 0, number))) % 2 == 0]
        made = merged[hit]
        risky = np.flatnonzero(self.upsets[made])
        if not len(risky):
            return hit
        # a merge whose result next makes a pair of the same or a better rank comes before all merges right of it
        at, piece = hit[risky], made[risky]
        left = np.where((risky > 0) & (hit[risky - 1] == at - 2), made[risky - 1], symbols[at - 1])
        right = np.minimum(at + 2, len(symbols) - 1)
        before, after = self.pairs(left, piece)[1], self.pairs(piece, symbols[right])[1]
        before[first[at]] = NO_RANK
        after[(at + 2 > right) | first[right]] = NO_RANK
        upset = np.zeros(len(hit), bool)
        upset[risky] = np.minimum(before, after) <= rank[at]
        if not upset.any():
            return hit
        # pieces are short, so merges far from each other don't meet
        word = np.cumsum(first)[hit]
        apart = (np.diff(place[hit], prepend=-self.reach) >= self.reach) | (np.diff(word, prepend=-1) != 0)
        earlier = np.cumsum(upset) - upset
        return hit[earlier == np.maximum.accumulate(np.where(apart, earlier, 0))]

    def with_bytes(self, symbols: np.ndarray, word: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids for symbols, unknown characters as their bytes; the number of ids of each of ``n`` words comes first."""
        lengths = np.ones(len(symbols), np.int64)
        unknown = np.flatnonzero(symbols >= self.size)
        codes, which = np.unique(symbols[unknown] - self.size, return_inverse=True)
        coded = [self.bytes[[*chr(c).encode("utf-8", "surrogatepass")]] for c in codes.tolist()]
        lengths[unknown] = np.array([len(c) for c in coded], np.int64)[which]
        ids = np.repeat(symbols, lengths).astype(np.int32)
        starts = np.cumsum(lengths) - lengths
        for c, value in enumerate(coded):
            ids[spans(starts[unknown[which == c]], np.full(np.count_nonzero(which == c), len(value)))] = np.tile(
                value, np.count_nonzero(which == c)
            )
        return np.bincount(word, lengths, n).astype(np.int64), ids

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text, and the ids of all texts, one after another."""
        counts, found = np.zeros(len(texts), np.int64), [np.zeros(0, np.int32)]
        words: list[str] = []
        owners: list[tuple[int, int]] = []

        def flush() -> None:
            lengths, ids = self.ids_of(words)
            counts_of = np.add.reduceat(lengths, np.cumsum([0] + [n for _, n in owners[:-1]]))
            np.add.at(counts, [o for o, _ in owners], counts_of)
            found.append(ids)
            words.clear()
            owners.clear()

        size = 0
        for n, text in enumerate(texts):
            for part in parts(text):
                own = self.words.findall(part)
                words += own
                owners.append((n, len(own)))
                size += len(part)
                if size >= PART:
                    flush()
                    size = 0
        if words:
            flush()
        return counts, np.concatenate(found)

    def ids_of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each word, and the ids of all words; only new words are merged."""
        if len(self.known) > KNOWN_WORDS or not self.known:
            self.known = {}
            self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32)
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if new:
            lengths, ids = self.merge(new)
            self.known.update(zip(new, range(len(self.lengths), len(self.lengths) + len(new))))
            self.lengths, self.ids = np.concatenate([self.lengths, lengths]), np.concatenate([self.ids, ids])
            self.starts = np.cumsum(self.lengths) - self.lengths
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        return self.lengths[at], self.ids[spans(self.starts[at], self.lengths[at])]

    def decode(self, counts: np.ndarray, ids: np.ndarray) -> list[str]:
        """Texts for ids that lie one text after another."""
        some = (ids[at : at + PART] for at in range(0, len(ids), PART))
        data = b"".join(self.text[spans(self.text_start[part], self.text_length[part])].tobytes() for part in some)
        ends = np.append(0, np.cumsum(self.text_length[ids]))[np.append(0, np.cumsum(counts))].tolist()
        texts = (data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:]))
        # encoding puts one space before the text
        return [t[1:] if t.startswith(" ") else t for t in texts]


def parts(text: str | None) -> Iterator[str]:
    """The text as it is encoded, with a space before it, in parts that end with a word; none for an empty text."""
    rest = " " + text.replace(SPACE, " ") if text else ""
    while len(rest) > PART:
        cut = re.compile("(?<=[^ ])(?= )").search(rest, PART)
        if not cut:
            break
        yield rest[: cut.start()]
        rest = rest[cut.start() :]
    if rest:
        yield rest


def model_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded(
    docs: DataFrame, model: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, ids) for every row: the piece ids of its whole text, without begin and end marks.

    ``model`` is the path of a byte-pair model that leaves texts as they are; by
    default ``piece_bpe_32k.model`` in the folder that the environment variable
    TOKENIZER_DIR names.  It is read once, where the job is built.

    Null and empty texts have no ids.  Rows without an id and repeated rows stay
    as they are; other columns are ignored.
    """
    pieces = PieceModel(model_path(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            counts, ids = pieces.encode(batch.column(1).to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>")


def decoded(rows: DataFrame, model: str | None = None, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``rows`` with the text of their ids as ``text_col``, which replaces a column of that name.

    Ids and ``model`` are as in :func:`encoded`.  Null and empty lists, and lists
    of begin and end marks only, give an empty text; bytes that aren't UTF-8 give
    replacement characters.
    """
    pieces = PieceModel(model_path(model))

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        found = [pa.array([], pa.string())]
        for start in range(0, len(lists), DECODED_ROWS):
            some = lists.slice(start, DECODED_ROWS)
            counts = np.array(some.value_lengths().fill_null(0), np.int64)
            found.append(pa.array(pieces.decode(counts, some.flatten().to_numpy(zero_copy_only=False)), pa.string()))
        return pa.concat_arrays(found)

    return rows.withColumn(text_col, texts(F.col(ids_col)))
