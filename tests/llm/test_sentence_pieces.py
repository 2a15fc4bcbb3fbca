"""Piece ids against the library that defines them; odd texts included."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tests.llm.rows import documents, odd_documents

from barwise.llm.queries import encoded_documents
from barwise.llm.sentence_pieces import PieceModel, decoded, encoded, model_path

ODD = [
    None, "", " ", "   ", " a", "a  b ", "▁a▁", "\n\na\r\n\tb", "\x00a", "a　b", "𝄞 é 名前 😀", "<s> </s> <unk> <0x0A>",
    "name" * 500, "banana" * 300, "x" * 5000, " " * 3000, " " * 37 + "中", " " * 48 + "a", " " * 49 + "a", "=" * 999,
]


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_path(None))


def random_texts(n: int) -> list[str]:
    rng = random.Random(5)
    alphabets = ["abcdeéñßABC ", "nameinthoure ", "▁ \n\tab", "aA0 9中名ひらがの😀e", "ехотиан ", "=-_*#/. "]
    return ["".join(rng.choices(rng.choice(alphabets), k=rng.randint(0, 300))) for _ in range(n)]


def test_ids_and_texts_equal_the_library(spark, library):
    rows = odd_documents() + [(1000 + i, t, "x") for i, t in enumerate(ODD + random_texts(2000))]
    found = Counter((r["doc_id"], tuple(r["ids"]), r["text"]) for r in decoded(encoded(documents(spark, rows))).collect())
    expected = Counter()
    for doc_id, text, _ in rows:
        ids = library.encode(text or "")
        expected[doc_id, tuple(ids), library.decode(ids)] += 1
    assert found == expected


def test_known_words_are_forgotten_without_a_trace(library, monkeypatch):
    monkeypatch.setattr("barwise.llm.sentence_pieces.KNOWN_WORDS", 50)
    monkeypatch.setattr("barwise.llm.sentence_pieces.PART", 200)
    model, texts = PieceModel(model_path(None)), random_texts(200)
    for _ in range(2):
        counts, ids = model.encode(texts)
        assert ids.tolist() == [i for t in texts for i in library.encode(t)]
        assert counts.tolist() == [len(library.encode(t)) for t in texts]


def test_other_kinds_of_models_are_refused(tmp_path):
    model = sentencepiece_model_pb2.ModelProto()
    with open(model_path(None), "rb") as file:
        model.ParseFromString(file.read())
    model.normalizer_spec.remove_extra_whitespaces = True
    path = tmp_path / "model"
    path.write_bytes(model.SerializeToString())
    with pytest.raises(ValueError):
        PieceModel(str(path))


def test_digests_of_stored_documents(spark, library, tmp_path):
    rows = odd_documents()
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = Counter()
    for doc_id, text, _ in rows:
        ids = library.encode(text or "")
        expected[doc_id, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids))] += 1
    found = encoded_documents(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert Counter(map(tuple, found.collect())) == expected
    assert encoded(documents(spark, rows).where("false")).count() == 0


def test_decoding_many_ids_needs_little_memory():
    pieces = PieceModel(model_path(None))
    ids = np.resize(np.flatnonzero(pieces.text_length > 3).astype(np.int32), 1_000_000)
    tracemalloc.start()
    [text] = pieces.decode(np.array([len(ids)]), ids)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12 * len(text)
