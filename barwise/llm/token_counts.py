"""Token counts of documents under a unigram model over a public vocabulary.

A text is cut into pre-tokens, and each distinct pre-token goes into a trie
whose nodes hold the best unigram score of the prefix they spell and the number
of pieces in it.  Pre-tokens that share a prefix share its scores; the count at
a pre-token's last node is kept for all its later occurrences.
"""

from __future__ import annotations

import base64
import math
import os
from collections import Counter, deque
from collections.abc import Iterator
from operator import methodcaller

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.common import small_batches

#: The split pattern that belongs to the vocabulary files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A task starts a new trie when the current one has this many nodes.
TRIE_NODES = 1_000_000
#: Longest part of a pre-token that is kept for later ones.
SHARED_BYTES = 256


def piece_ranks(vocabulary: str) -> dict[bytes, int]:
    """Pieces of a rank file, which lists a base64 piece and its rank a line."""
    with open(vocabulary, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def piece_scores(vocabulary: str) -> dict[bytes, float]:
    """Log-probabilities of the pieces of a rank file.

    The file has ranks only, so probabilities follow Zipf's law: proportional
    to 1 / (rank + 1).
    """
    ranks = piece_ranks(vocabulary)
    total = math.log(sum(1 / (r + 1) for r in ranks.values()))
    return {piece: -math.log(rank + 1) - total for piece, rank in ranks.items()}


class PieceCounts(dict):
    """Number of pieces of each pre-token in its best segmentation; missing ones are worked out.

    Of equally good segmentations, the one with the longest last piece counts.
    Only the first ``SHARED_BYTES`` of a pre-token go into the trie.  Beyond them
    just the scores within the longest piece's reach are kept, so a run of letters
    of any length takes no more memory than its own bytes.
    """

    def __init__(self, scores: dict[bytes, float]) -> None:
        # the ends of pieces too, without a score, to tell when no longer piece can match
        self.scores = dict.fromkeys((p[i:] for p in scores for i in range(1, len(p))), -math.inf) | scores
        self.reach = max(map(len, scores), default=1)
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.children: dict[int, int] = {}  # by node and byte
        self.ends = [(0.0, 0)]  # best score and number of pieces, by node

    def best_end(self, word: bytes, end: int, path: deque[tuple[float, int]]) -> tuple[float, int]:
        """Score and pieces of ``word[:end]``, from those of the shorter prefixes in ``path``."""
        scores, top, count = self.scores, -math.inf, 0
        start = end
        for before, pieces in reversed(path):
            start -= 1
            score = scores.get(word[start:end])
            if score is None:
                break
            score += before
            if score >= top:
                top, count = score, pieces + 1
        return top, count

    def __missing__(self, token: str) -> int:
        if len(self.ends) > TRIE_NODES:
            self.reset()
        children, ends = self.children, self.ends
        word, node, path = token.encode("utf-8", "surrogatepass"), 0, deque(self.ends[:1], self.reach)
        for end, byte in enumerate(word[:SHARED_BYTES], 1):
            edge = node << 8 | byte
            node = children.get(edge)
            if node is None:
                node = children[edge] = len(ends)
                ends.append(self.best_end(word, end, path))
            path.append(ends[node])
        for end in range(SHARED_BYTES + 1, len(word) + 1):
            path.append(self.best_end(word, end, path))
        if len(word) <= SHARED_BYTES:
            self[token] = path[-1][1]
        return path[-1][1]


def token_counts(
    docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, n_tokens, n_pre_tokens) for every row, over its whole text.

    ``vocabulary`` is the path of a rank file with all 256 single bytes, so any
    text can be segmented; by default ``byte_bpe_50k.tiktoken`` in the folder
    that the environment variable TOKENIZER_DIR names.  It is read once, where
    the job is built.  Null and empty texts have no tokens; null ids and
    repeated rows stay as they are; other columns are ignored.
    """
    scores = piece_scores(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, split, found_text = PieceCounts(scores), regex.compile(PATTERN).finditer, methodcaller("group")
        for batch in small_batches(batches):
            tokens, parts = [], []
            for text in batch.column(1).to_pylist():
                found = Counter(map(found_text, split(text or "")))
                tokens.append(sum(counts[part] * n for part, n in found.items()))
                parts.append(found.total())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(tokens, pa.int64()), pa.array(parts, pa.int64())],
                ["doc_id", "n_tokens", "n_pre_tokens"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long, n_pre_tokens long")
