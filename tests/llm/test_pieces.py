"""Merged pieces against the sentencepiece library, on made-up texts."""

import os
import random

import numpy as np
import sentencepiece

from cartolog.llm.pieces import SHORT, MergedPieces, encode_pieces

PARTS = [" ", "  ", "▁", "\n", "\t", "\x00", "a", "b", "th", "e", "ing", "é", "é", "漢", "字", "🎉", "<s>", "</s>", "<0x0A>", "<unk>", "1", "23", " ", "﻿", "\U0010ffff", "ß", "Hello", "World", "."]


def _model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_merges_equal_the_library():
    library = sentencepiece.SentencePieceProcessor(model_file=_model())
    merged, draw = MergedPieces(library), random.Random(5)
    texts = ["".join(draw.choices(PARTS, k=draw.randrange(40))) for _ in range(3000)] + ["a" * 5000, "the" * 900, " " * 700, "漢" * 300]
    found = merged.encode([library.normalize(t) for t in texts])
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == library.encode(texts)


def test_both_agendas_merge_alike():
    merged = MergedPieces(sentencepiece.SentencePieceProcessor(model_file=_model()))
    draw = random.Random(6)
    texts = ["".join(draw.choices("etaoinshr", k=SHORT)) for _ in range(200)]
    assert merged.merge_equally_long(texts) == [np.array([merged.ids[p] for p in merged.merge(t)], "<u4").tobytes() for t in texts]


def test_documents_round_trip(spark):
    texts = [None, "", " ", "two  words\n", "<s> [INST] é🎉", "long text " * 30_000, "same", "same"]
    docs = spark.createDataFrame([(i % 7, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int, decoded string")
    rows = encode_pieces(docs, _model()).collect()
    assert rows[0].__fields__ == ["doc_id", "n_tokens", "ids", "decoded", "corrected"]
    assert sorted((r.doc_id, r.decoded) for r in rows) == sorted((i % 7, t or "") for i, t in enumerate(texts))
    assert all(len(r.ids) == 4 * r.n_tokens and not r.corrected for r in rows)
    assert {r.n_tokens for r in rows if not r.decoded} == {2}
    assert encode_pieces(docs.limit(0), _model()).count() == 0
