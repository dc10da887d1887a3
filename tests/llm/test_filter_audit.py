"""The filter audit against running every order of the filters document by document."""

from __future__ import annotations

from itertools import permutations

import numpy as np

from wattline.llm import filter_audit
from wattline.llm.filter_audit import COUNTS, audit_filters, positional_popcount

PROSE = " ".join(f"word{i}" for i in range(220))

# Made up for the test: (doc_id, text, lang, quality, toxic); labels are None where a document has none.
ROWS = [
    (1, PROSE, "en", 1, 0), (2, PROSE, "en", 1, 1), (3, PROSE, "de", 0, 1), (4, PROSE + " #", "en", None, None),
    (5, "SHOUT " * 250, "en", 0, 1), (6, "short", "en", 1, 0), (7, "short", None, 0, 0), (8, None, "de", None, None),
    (9, "", "de", 1, 1), (10, "A$ " * 10, "", 1, 0), (11, "x " * 100 + PROSE, "en", 1, 0), (12, "ÄÖÜ " * 70, "de", 0, 0),
    (None, PROSE, "en", None, None), (None, "alone " + PROSE, "en", None, None), (13, PROSE.replace(" ", " "), "fr", 1, 0),
    (14, "one\ttwo\x0bthree\nfour " * 60, "fr", 0, 0), (14, "one\ttwo\x0bthree\nfour " * 60, "fr", 0, 0),
]


def _fails(text: str, doc_id: int | None, ids: list[int | None]) -> str:
    words = text.encode().split()
    smaller = any(i is not None and (doc_id is None or i < doc_id) for i in ids)
    checks = {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in "#$%&*|" for c in text), "E": smaller}
    return "".join(k for k, failed in checks.items() if failed)


def _plainly(rows) -> dict[tuple, dict]:
    """Every count by applying each order of the filters to each document."""
    same: dict[str, list] = {}
    for r in rows:
        same.setdefault(r[1] or "", []).append(r[0])
    docs = [(r[2] or "", _fails(r[1] or "", r[0], same[r[1] or ""]), r[3] == 1, r[4] == 1) for r in rows]
    found, shapley = {}, {}
    for order in map("".join, permutations("ABCDE")):
        for part in {d[0] for d in docs}:
            left = [d for d in docs if d[0] == part]
            gone = []
            for step, f in enumerate(order, 1):
                out = [d for d in left if f in d[1]]
                redundant = sum(f in d[1] for d in gone)
                left, gone = [d for d in left if f not in d[1]], gone + out
                only = sum(d[1] == f for d in docs if d[0] == part)
                found[part, order, step] = {"kept": len(left), "removed": len(out), "redundant": redundant, "unique_fails": only,
                                            "good_lost": sum(d[2] for d in out), "toxic_lost": sum(d[3] for d in out)}
                shapley[part, f] = shapley.get((part, f), 0) + len(out)
    return {k: v | {"shapley": shapley[k[0], k[1][k[2] - 1]]} for k, v in found.items()}


def test_every_order_is_counted_as_if_it_ran(spark):
    docs = spark.createDataFrame([(r[0], r[1], r[2], "x") for r in ROWS], "doc_id long, text string, lang string, part string").repartition(3)
    labels = spark.createDataFrame([(r[0], r[3], r[4], "x") for r in ROWS if r[3] is not None], "doc_id long, quality int, toxic int, text string")
    rows = audit_filters(docs, labels).collect()
    found = {(r.part, r.filter_order, r.step): {c: r[c] for c in COUNTS} for r in rows}
    assert len(rows) == len(found) == 4 * 600
    assert found == _plainly(ROWS)


def test_positional_counts_of_many_words():
    words = np.random.default_rng(3).integers(0, 1 << 32, 10_007, np.uint64).astype(np.uint32)
    assert positional_popcount(words).tolist() == [int(((words >> np.uint32(b)) & 1).sum()) for b in range(32)]
    assert not positional_popcount(words[:0]).any()


def test_an_empty_table_has_no_parts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
    assert filter_audit.SURVIVAL[0] == 2**32 - 1
