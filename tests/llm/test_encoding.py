"""The memory of pieces, which may forget but never gives other ids."""

from __future__ import annotations

import os
import random

import pyarrow as pa

from wattline.llm import encoding


def test_pieces_that_come_up_often_are_kept_when_others_are_forgotten(monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_PIECES", 50)
    asked: list[str] = []

    def encode(pieces: list[str]) -> list[list[int]]:
        asked.extend(pieces)
        return [[ord(c) for c in piece] for piece in pieces]

    encoder, pick = encoding.PieceEncoder(encode), random.Random(3)
    for turn in range(200):
        texts = ["the cat sat", None, "", " ".join(f"w{pick.randrange(10**9)}" for _ in range(7)), "the end"]
        ids, counts = encoder(pa.array(texts))
        assert "".join(map(chr, ids)) == "".join(t or "" for t in texts)
        assert counts.tolist() == [len(t or "") for t in texts]
    assert asked.count("the") == asked.count(" sat") == 1 and len(asked) > 1400
    assert len(encoder._known) <= 50 + 12


def test_pieces_start_after_letters_and_words_of_any_script():
    texts = ["né. Да, 中文! x", None, "", "1. 𝒜. 😀 y　 z", "a  b\n\nc"]
    pieces, firsts = encoding._split(pa.array([texts[0], *texts])[1:])
    found = [pieces[a:b].to_pylist() for a, b in zip(firsts, firsts[1:])]
    assert found == [["né", ".", " Да", ",", " 中文", "!", " x"], [], [], ["1.", " 𝒜.", " 😀", " y　 z"], ["a", "  b", "\n\nc"]]


def test_a_worker_encodes_on_its_own_core(monkeypatch):
    monkeypatch.setenv("TOKENIZERS_PARALLELISM", "true")
    monkeypatch.delenv("TOKENIZERS_PARALLELISM")
    monkeypatch.setattr(encoding, "_held", {})
    ids, counts = encoding.library_encoder(encoding.tokenizer_file("byte_bpe_50k.json"))(pa.array(["a cat, a cat", None]))
    assert counts.tolist() == [len(ids), 0] and os.environ["TOKENIZERS_PARALLELISM"] == "false"
