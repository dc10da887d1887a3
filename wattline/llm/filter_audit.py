"""How filters on documents interact: what each order of filters would keep and lose.

Each document becomes a 32-bit word: bit ``s`` is set if the document survives
the subset ``s`` of the five filters. Adding the words up bit by bit, with
carry-save adders over whole arrays, gives the survivors of every subset in one
pass; all orders of the filters follow from those 32 numbers for each part of
the corpus, so no order is ever run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.encoding import text_slices
from wattline.llm.files import stored
from wattline.session import run_folder

#: The filters: too few words, too few different words (%), too many capitals (%), symbols, and a copy of another text.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DIFFERENT, MOST_CAPITALS, SYMBOLS = 200, 50, 3, b"#$%&*|"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Documents counted besides all of them: those labelled good, and those labelled toxic.
TALLIES = ("all", "good", "toxic")

ALL = (1 << len(FILTERS)) - 1

#: The survival word of a document, by the filters that it fails (bit 0 for the first).
SURVIVAL = np.array([sum(1 << s for s in range(ALL + 1) if not s & failed) for failed in range(ALL + 1)], np.uint32)

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failed_filters(text: bytes, characters: int) -> int:
    """Which of the first four filters a UTF-8 text fails, as bits."""
    words = text.split()
    return ((len(words) < LEAST_WORDS) | (100 * len(set(words)) < LEAST_DIFFERENT * len(words)) << 1
            | (100 * (len(text) - len(text.translate(None, CAPITALS))) > MOST_CAPITALS * characters) << 2
            | (len(text.translate(None, SYMBOLS)) < len(text)) << 3)


def _checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in text_slices(batch["text"]):
            part = batch.slice(start, end - start)
            texts = [t.as_py() for t in pc.fill_null(part["text"], "").cast(pa.binary())]
            sizes = pc.utf8_length(pc.fill_null(part["text"], "")).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["part"], pa.array(map(failed_filters, texts, sizes), pa.int32()),
                 pa.array([xxhash.xxh3_128_digest(t) for t in texts], pa.binary())], ["doc_id", "part", "failed", "digest"])


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set.

    Three words of one weight add up to a sum of that weight and a carry of
    twice it, bit by bit, until at most two words of each weight are left.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = []
        while (third := len(words) // 3):
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            carries.append((a & b) | ((a ^ b) & c))
            words = np.concatenate([a ^ b ^ c, words[3 * third:]])
        for word in words:
            counts += weight * ((word >> np.arange(32, dtype=np.uint32)) & 1).astype(np.int64)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return counts


def _tallied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        parts = batch["part"].dictionary_encode()
        owner, words = parts.indices.to_numpy(), SURVIVAL[batch["failed"].to_numpy()]
        order = np.argsort(owner, kind="stable")
        edges = np.searchsorted(owner[order], np.arange(len(parts.dictionary) + 1))
        labelled = [np.ones(len(batch), bool), *(batch[t].to_numpy(zero_copy_only=False) for t in TALLIES[1:])]
        found = [np.concatenate([positional_popcount(words[own[kind[own]]]) for kind in labelled])
                 for own in (order[a:b] for a, b in zip(edges, edges[1:]))]
        yield pa.RecordBatch.from_arrays([parts.dictionary, pa.array([f.tolist() for f in found], pa.list_(pa.int64()))], ["part", "counts"])


def _orders() -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Each step of each order: the order's name, its filter, and the filters applied before and with it."""
    rows = [("".join(FILTERS[f] for f in order), order[i], sum(1 << f for f in order[:i]), sum(1 << f for f in order[:i + 1]))
            for order in permutations(range(len(FILTERS))) for i in range(len(FILTERS))]
    names, *numbers = zip(*rows)
    return list(names), *map(np.array, numbers)


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, own, before, after = _orders()
    steps, flags = np.tile(np.arange(1, len(FILTERS) + 1), len(names) // len(FILTERS)), 1 << np.arange(len(FILTERS))
    for batch in batches:
        for part, counts in zip(batch["part"], batch["counts"]):
            everything, good, toxic = counts.values.to_numpy().reshape(len(TALLIES), -1)
            removed = everything[before] - everything[after]
            shapley = np.array([sum(factorial(s.bit_count()) * factorial(len(FILTERS) - 1 - s.bit_count()) * int(everything[s] - everything[s | f])
                                    for s in range(ALL + 1) if not s & f) for f in flags.tolist()])
            columns = [everything[after], removed, everything[0] - everything[flags[own]] - removed,
                       everything[ALL ^ flags[own]] - everything[ALL], good[before] - good[after], toxic[before] - toxic[after], shapley[own]]
            yield pa.RecordBatch.from_arrays([pa.array([part.as_py()] * len(names)), pa.array(names), pa.array(steps, pa.int32()), *map(pa.array, columns)],
                                             ["part", "filter_order", "step", *COUNTS])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every order of the filters does to ``docs`` (doc_id, text, lang), by lang.

    ``labels`` (doc_id, quality, toxic) says which documents are good or toxic;
    it needn't cover all, and of several labels for one id the highest counts.
    Returns part, filter_order, step and, for this step's filter: kept (left
    after it), removed (by it, here), redundant (would fail it, but went
    before), unique_fails (fail no other), good_lost and toxic_lost (of those
    removed here) and shapley (removed by it, summed over all orders).

    Null texts are empty and a null lang is the part ''. A text is a copy if a
    row with a smaller doc_id has the same; a null id is larger than any other,
    and rows that share the smallest id are no copies of each other. An empty
    table has no parts.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"), "text")
    rows = stored(texts.mapInArrow(_checked, "doc_id long, part string, failed int, digest binary"), f"{run_folder(docs.sparkSession, 'filter-audit')}/checked")
    # Joined by text and id together: the rows of a text with many copies don't meet in one task.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).alias("f")
    same = (F.col("r.digest") == F.col("f.digest")) & F.col("r.doc_id").eqNullSafe(F.col("f.doc_id"))
    judged = rows.alias("r").join(first, same, "left").select(
        "r.doc_id", "part", (F.col("failed") + F.when(F.col("f.digest").isNull(), 1 << 4).otherwise(0)).alias("failed"))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    labelled = judged.join(known, "doc_id", "left").select("part", "failed", *(F.coalesce(t, F.lit(False)).alias(t) for t in TALLIES[1:]))
    partial = labelled.mapInArrow(_tallied, "part string, counts array<long>")
    sums = partial.groupBy("part").agg(F.array(*[F.sum(F.col("counts")[i]) for i in range(len(TALLIES) * (ALL + 1))]).alias("counts"))
    return sums.mapInArrow(_steps, f"part string, filter_order string, step int, {', '.join(f'{c} long' for c in COUNTS)}")
