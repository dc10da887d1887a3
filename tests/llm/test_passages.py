"""Repeated passages against comparing every run of 35 words."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from wattline.llm import passages
from wattline.llm.passages import WINDOW, factors, without_repeated_passages

WORDS = [f"w{i}" for i in range(400)] + ["naïve", "東京", "a\x1cb"]


def _words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return [pick.choice(WORDS) for _ in range(n)]


def _rows() -> list[tuple]:
    """Texts made up for the test: quotes of all lengths around a window, copies, stutter, nulls and repeated rows."""
    shared = _words(99, 120)
    texts = [" ".join(_words(i, 30 * i)) for i in range(8)]
    for i, (a, b) in enumerate([(0, 120), (5, 100), (60, 95), (60, 94), (20, 54), (0, 35), (85, 120), (40, 77), (41, 76)]):
        texts.append("\n ".join([*_words(200 + i, 40), *shared[a:b], *_words(300 + i, i)]))
    texts += [texts[5], "ha " * 100, "ha " * 36, "ho " * 35, "ab cd " * 40, " ".join(shared[:34]), "", None, " \t", " ".join(_words(7, 9000))]
    texts.append(" ".join(_words(7, 9000)[1000:5000]))
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    return [*rows, rows[4], (None, texts[6], 1), (None, "other " + texts[3], 1), (3, "new text under a used id", 1)]


def _plainly(rows) -> list[tuple]:
    texts = [(r[1] or "").encode().split() for r in rows]
    count = Counter(tuple(t[i:i + WINDOW]) for t in texts for i in range(len(t) - WINDOW + 1))
    found = []
    for row, words in zip(rows, texts):
        gone = {i + j for i in range(len(words) - WINDOW + 1) if count[tuple(words[i:i + WINDOW])] > 1 for j in range(WINDOW)}
        found.append((str(row[0]), len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(found)


@pytest.mark.parametrize("most", [10_000, 2])
def test_what_is_left_has_no_repeated_window(spark, monkeypatch, most):
    monkeypatch.setattr(passages, "BLOCK_WORDS", 300)
    rows = _rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int").repartition(3)
    found = without_repeated_passages(docs, most).select("row.doc_id", "n_words", "n_removed", "kept").collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in found) == _plainly(rows)


def test_factors_are_found_across_their_edges():
    word = np.random.default_rng(1).integers(0, 1 << 60, 200).astype(np.uint64)
    # The first stretch holds the ends of the other two, which overlap by less than a window.
    which, start, end = factors([word[10:72], np.append(word[5:50], word[150:160]), np.append(word[160:170], word[30:75])])
    spans = {(int(w), int(a), int(b)) for w, a, b in zip(which, start, end)}
    assert {(0, 0, 40), (0, 20, 62), (1, 5, 45), (2, 10, 52)} <= spans


def test_an_empty_table_stays_empty(spark):
    assert without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
