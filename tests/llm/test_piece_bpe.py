"""Piece coding gives the ids and texts of the library that made the model."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece

from quotelab.llm.piece_bpe import PieceBpe, Pieces, encode_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def coder():
    return PieceBpe(Pieces(MODEL))


def assert_same(coder, library, texts):
    for text, ids in zip(texts, coder.encode(texts)):
        expected = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(ids, "<u4").tolist() == expected, text[:80]
        assert coder.decode(ids) == library.decode(expected), text[:80]


def test_odd_texts(coder, library):
    texts = ["", " ", "  ", "\n", "▁", "▁▁x", "\x00a\x00", "\r\n\t x", "梦想 中国 😀😀 é é", "<s>hi</s> <0x0A> <unk>"]
    texts += [" " * n + end for n in range(1, 50) for end in ("", "the", "\n", "梦")]
    texts += ["ab" * 50_000, "e" * 100_001, "indivisible" * 5_000, "word " * 50_000, " " * 100_000]
    assert_same(coder, library, texts)


def test_random_texts(coder, library):
    """Made-up texts of characters and of pieces that compete for their neighbours."""
    chance = random.Random(5)
    letters = "aaabbtheinorste    ▁\n\té梦0123.,-_<>😀\x00\x1f"
    pieces = [p for p in coder.surface if p]
    texts = ["".join(chance.choices(letters, k=chance.randrange(60))) for _ in range(5_000)]
    texts += [b"".join(chance.choices(pieces, k=chance.randrange(12))).decode(errors="ignore") for _ in range(5_000)]
    texts += ["".join(chance.choices("abtheinorsd", k=chance.randrange(1, 7))) * chance.randrange(40) for _ in range(5_000)]
    assert_same(coder, library, texts)


def test_bytes_that_are_no_text(coder):
    ids = np.array([coder.byte_ids[0xC3], coder.byte_ids[0x41], 0], "<u4").tobytes()
    assert coder.decode(ids) == "�A ⁇ "


def test_documents(spark, library):
    """A null text, a repeated row and a column named like a result."""
    rows = [(1, "a b", 0), (1, "a b", 0), (2, None, 0), (3, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, token_ids int")
    found = sorted((r.doc_id, bytes(r.token_ids), r.decoded) for r in encode_pieces(docs, MODEL).collect())
    ids = np.array(library.encode("a b", add_bos=True, add_eos=True), "<u4").tobytes()
    empty = np.array([1, 2], "<u4").tobytes()
    assert found == [(1, ids, "a b")] * 2 + [(2, empty, ""), (3, empty, "")]
    assert encode_pieces(docs.limit(0), MODEL).collect() == []
