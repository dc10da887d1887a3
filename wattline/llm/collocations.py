"""Phrases whose words belong together, from a weighted de Bruijn graph of the corpus.

Texts are cut into pieces at punctuation and line breaks. The nodes of the graph
are pairs of neighbouring words, and an edge is a run of three words: it joins
the two pairs that overlap in it and weighs as often as the run occurs. Only
edges are counted in the corpus. Each word starts one edge, cut short where its
piece ends, so how often a pair or a word occurs is what flows out of it, these
short edges included.

A pair whose flow all runs through one edge lies on an unbranched path and is
merged with that edge, which is as far as paths are compacted: no phrase is
longer than an edge. The same rule drops a pair that mostly runs through one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.encoding import text_slices
from wattline.llm.files import stored
from wattline.llm.sieve import bits_of, by_block, frequent, passes
from wattline.llm.words import Words, mixed, split_words
from wattline.session import run_folder

#: Bytes that end a piece, and those that part its words.
BREAKS, SPACES = b".,;:!?\n\x0b\x0c\r", b" \t"

#: Texts without a language count as this one.
NO_LANGUAGE = "und"

#: Text handled at once, in bytes.
SLICE_BYTES = 4 << 20


def _follows(words: Words) -> np.ndarray:
    """Whether each word is followed by another one of its piece."""
    breaks = np.zeros(256, bool)
    breaks[list(BREAKS)] = True
    before = np.cumsum(breaks[words.data], dtype=np.int32)
    found = np.zeros(len(words.start), bool)
    found[:-1] = (words.text[1:] == words.text[:-1]) & (before[words.start[1:]] == before[words.end[:-1] - 1])
    return found


def _runs(words: Words, marks: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The runs of two words, then of three, that start at each word: their bits, and whether ``marks`` let them pass.

    Without marks for a length, every such run passes that holds no shorter one that doesn't, and no longer ones are made.
    """
    found, hashes, whole = [], words.hash, _follows(words)
    for more in range(1, min(len(marks), 1) + 2):
        hashes = mixed(hashes, np.roll(words.hash, -more))
        bits = bits_of(hashes)
        if len(marks) >= more:
            whole = whole & passes(marks[more - 1], bits)
        found.append((bits, whole))
        whole = whole & np.roll(whole, -1)
    return found


def _frequent_runs(texts: DataFrame, least: int, shorter: list[Broadcast]) -> Broadcast:
    """A bitmap of all runs, one word longer than those in ``shorter``, that occur ``least`` times, and of some others."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch["text"], SLICE_BYTES):
                words = split_words(batch["text"][start:end], BREAKS + SPACES, lower=True)
                bits, there = _runs(words, [m.value for m in shorter])[-1]
                yield by_block(bits[there], least)

    return frequent(texts.mapInArrow(read, "block int, places binary"), least)


def _edges(texts: pa.Array, langs: pa.Array, marks: list[np.ndarray]) -> pa.RecordBatch:
    """The different edges of some texts with their weights; a rare run ends an edge as a piece does."""
    words = split_words(texts, BREAKS + SPACES, lower=True)
    _, first, name = np.unique(words.hash, return_index=True, return_inverse=True)
    second, third = (np.where(there, np.roll(name, -more), -1) for more, (_, there) in enumerate(_runs(words, marks), 1))
    lang = langs.dictionary_encode()
    key = lang.indices.to_numpy().astype(np.int64)[words.text]
    for more in (name, second, third):
        _, place, key, counts = np.unique(key * (len(first) + 1) + more + 1, return_index=True, return_inverse=True, return_counts=True)
    known = words.strings(first)
    columns = [known.take(pa.array(w[place], mask=w[place] < 0)) for w in (name, second, third)]
    return pa.RecordBatch.from_arrays([langs.take(pa.array(words.text[place])), *columns, pa.array(counts, pa.int64())], ["lang", "a", "b", "c", "n"])


def phrase_graph(texts: DataFrame, least: int, folder: str) -> DataFrame:
    """The edges (lang, words a, b and c, weight n) of ``texts`` (text, lang).

    c is null where a piece ends after b, or where this run occurs fewer than
    ``least`` times; b likewise. No flow is lost.
    """
    marks = [_frequent_runs(texts, least, [])]
    marks.append(_frequent_runs(texts, least, marks[:1]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch["text"], SLICE_BYTES):
                if pc.any(pc.greater(pc.binary_length(batch["text"][start:end]), 0)).as_py():
                    yield _edges(batch["text"][start:end], batch["lang"][start:end], [m.value for m in marks])

    found = texts.mapInArrow(read, "lang string, a string, b string, c string, n long")
    edges = stored(found.groupBy("lang", "a", "b", "c").agg(F.sum("n").alias("n")), folder)
    for m in marks:
        m.destroy()
    return edges


def _score(a: Column, l: Column, r: Column) -> Column:
    """floor(1000000 * a * a / (l * r)), exact: counts below 10^15 fit the 38 digits."""
    exact = lambda c: c.cast("decimal(15,0)")
    scaled = exact(a) * exact(a) * F.lit(1_000_000).cast("decimal(7,0)")
    return F.call_function("div", scaled, exact(l) * exact(r))


def collocations(docs: DataFrame, least: int = 10, contained: int = 50, most: int = 2000) -> DataFrame:
    """Each language's ``most`` best phrases of two or three words in ``docs`` (text, lang).

    Words are in lower case (A-Z only). A phrase that occurs ``a`` >= ``least``
    times is cut after its first or second word into parts that occur ``l`` and
    ``r`` times; its score is a million times a * a / (l * r), rounded down, at
    the cut where that is least. A pair goes if ``contained`` percent of it or
    more lie in one longer phrase. Returns lang, rank, phrase, a, l, r, n (all
    words of the language) and score; ties go by a, then by the phrase's bytes.

    Null texts have no words, texts without a language are a language of their
    own (``und``), and repeated rows count each time.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    edges = phrase_graph(texts, least, f"{run_folder(docs.sparkSession, 'collocations')}/edges")
    flow = lambda rows, *words: rows.groupBy("lang", *words).agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    phrase = lambda *words: F.concat_ws(" ", *words).alias("phrase")
    single = flow(edges, "a").select("lang", phrase("a"), "n")
    pairs, triples = flow(edges.filter("b is not null"), "a", "b"), edges.filter("c is not null").filter(F.col("n") >= least)

    inner = triples.select("lang", F.explode(F.array(phrase("a", "b"), phrase("b", "c"))).alias("phrase"), "n")
    heaviest = inner.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    branching = pairs.select("lang", phrase("a", "b"), "n", "a", "b").join(heaviest, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < contained * F.col("n")))

    cut = lambda k, left, right: F.struct(F.lit(k).alias("k"), left.alias("left"), right.alias("right"))
    cuts = branching.select("lang", "phrase", F.col("n").alias("a"), F.array(cut(1, F.col("a"), F.col("b"))).alias("cuts")).union(
        triples.select("lang", phrase("a", "b", "c"), F.col("n").alias("a"),
                       F.array(cut(1, F.col("a"), phrase("b", "c")), cut(2, phrase("a", "b"), F.col("c"))).alias("cuts")))
    counts = single.union(pairs.select("lang", phrase("a", "b"), "n"))
    part = lambda side, count: counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count))
    weighed = cuts.select("lang", "phrase", "a", F.explode("cuts").alias("cut")).select("lang", "phrase", "a", "cut.*").join(
        part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    weakest = weighed.groupBy("lang", "phrase", "a").agg(F.min(F.struct(_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r")).alias("cut"))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)
    sizes = edges.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
