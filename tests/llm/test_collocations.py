"""Collocations against counting every phrase in a dictionary."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from wattline.llm.collocations import collocations
from wattline.llm.sieve import by_block, frequent, passes

WORDS = "the of meter reads power Every hour while voltage naïve 東京 a\x1cb x\x0by".split(" ")


def _texts() -> list[tuple]:
    """Made up for the test: random prose with set phrases, odd spacing, nulls and repeated rows."""
    pick = random.Random(5)
    rows = []
    for i in range(150):
        words = [pick.choice(WORDS) + pick.choice(["", "", "", ",", ".\n", "\t"]) for _ in range(60)]
        words[10:10] = ["New", "York", "city"] if i % 3 else ["new", "york"]
        rows.append((i, " ".join(words), pick.choice(["en", "de", None, "und"]), 1))
    rows += [(200, None, "en", 1), (201, "", "fr", 1), (202, " .;\n", "fr", 1), (203, "solo " * 40, "es", 1), rows[0], rows[0]]
    return rows


def _plainly(rows, least: int, most: int) -> list[tuple]:
    counts, sizes = Counter(), Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    candidates = {k: a for k, a in counts.items() if len(k) > 2 and a >= least}
    found: dict[str, list] = {}
    for (lang, *words), a in candidates.items():
        around = [v for (other, *longer), v in candidates.items() if other == lang and len(longer) > len(words)
                  and any(longer[i:i + len(words)] == words for i in range(len(longer)))]
        if any(100 * v >= 50 * a for v in around):
            continue
        cuts = []
        for k in range(1, len(words)):
            l, r = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
            cuts.append((1_000_000 * a * a // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for lang, rows in found.items()
            for i, (s, a, p, l, r) in enumerate(sorted(rows)[:most], 1)]


def test_phrases_equal_those_of_plain_counts(spark):
    rows = _texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n int").repartition(4)
    for least, most in ((10, 2000), (3, 15)):
        found = [tuple(r) for r in collocations(docs, least=least, most=most).collect()]
        want = _plainly(rows, least, most)
        assert len(want) > 10
        assert sorted(found) == sorted(want)


def test_no_texts_have_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_frequent_bits_are_found_from_two_bytes_each(spark):
    # Bits made up for the test: each i comes up i times, over several blocks and parts.
    bits = np.repeat(np.arange(1, 30) * 4_000_037, np.arange(1, 30))
    np.random.default_rng(1).shuffle(bits)
    parts = [by_block(part, 10) for part in np.array_split(bits, 3)]
    assert sum(len(p) for batch in parts for p in batch["places"].to_pylist()) <= 2 * len(bits)
    rows = spark.createDataFrame([r for batch in parts for r in zip(*(c.to_pylist() for c in batch.columns))], "block int, places binary")
    assert passes(frequent(rows, 10).value, np.arange(1, 30) * 4_000_037).tolist() == [i >= 10 for i in range(1, 30)]
    assert by_block(bits[:0], 10).num_rows == 0 and len(by_block(np.zeros(1000, np.int64), 10)["places"][0].as_py()) == 20
