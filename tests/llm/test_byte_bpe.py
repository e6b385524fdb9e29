"""Encoding equals the tokenizer library on whole texts, and decoding gives the bytes back."""

from __future__ import annotations

import random

import numpy as np

from dimflow.llm import byte_bpe as B


def invented_text(rng, length):
    """Made-up text of letters, digits, signs and odd white space."""
    parts = ["the", " word", "  ", "\n", "\n\n ", "it's", "'ll", " 123", "é漢字", "!?", " ###", "\t", "　", "👍🏽", "á", "\x1c", "<|endoftext|>"]
    return "".join(rng.choice(parts) for _ in range(length))


def test_stitched_pieces_encode_like_the_whole():
    encoding, rng = B._encoding(B.read_ranks()), random.Random(1)
    for _ in range(300):
        text = invented_text(rng, rng.randrange(200))
        pieces = list(B.stitched_pieces(text, 40, 20))
        assert "".join(pieces) == text
        assert [i for p in pieces for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text)
    assert len(pieces) > 2 or len(text) < 200
    assert len(list(B.stitched_pieces("x" * 500, 40, 20))) == 1


def test_frame_round_trip(spark):
    rng, encoding = random.Random(2), B._encoding(B.read_ranks())
    texts = [None, "", "same", "same", invented_text(rng, 60_000), "y" * 3_000, " " * 2_000]
    docs = spark.createDataFrame([(t, i, None) for i, t in enumerate(texts)], "text string, doc_id long, lang string")
    out = B.decode_ids(B.encode_texts(docs, B.read_ranks()), B.read_ranks()).orderBy("doc_id").collect()
    for text, row in zip(texts, out):
        assert np.frombuffer(row.token_ids, "<u4").tolist() == encoding.encode_ordinary(text or "")
        assert bytes(row.decoded) == (text or "").encode()
    assert B.encode_texts(docs.limit(0), B.read_ranks()).columns == ["doc_id", "lang", "token_ids"]


def test_very_long_runs_of_white_space_and_letters():
    encoding = B._encoding(B.read_ranks())
    for text in ("a" + " " * 5_000 + "b", "\n" * 5_000 + "x", " \n" * 3_000 + " word", " " * 9_000 + "\n", "a" + "\t" * 4_100 + "\x1c" * 5_000 + "b", " " * 4_096):
        assert B.encode(encoding, text).tolist() == encoding.encode_ordinary(text)  # short enough for the library
    for sign in " \na":
        text = "x." + sign * 2_000_000 + ".x"
        ids = B.encode(encoding, text).tolist()
        assert encoding.decode_bytes(ids) == text.encode()
        assert ids[:2] == encoding.encode_ordinary("x.")[:2]
