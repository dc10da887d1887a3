"""Removing passages that the corpus holds more than once, by relative Lempel-Ziv parsing.

A window is a run of ``WINDOW`` words of one text. Each window is named by the
least hash of the short runs in it, so equal windows have equal names wherever
they stand, and neighbouring windows with one name form a stretch of a text.

1. Stretches whose name occurs once hold no repeated window and go. Equal
   stretches are repeated as a whole.
2. The others are the edges of passages. One copy of each is dealt by name into
   reference blocks, so that a stretch meets every block that can hold one of
   its windows. A block is indexed by sorting what follows each of its words.
   Each stretch is parsed greedily into the longest factors found elsewhere in
   the block. A factor of a window or more is a repeated span; the parse goes on
   with the first window that crosses the factor's end, so that none is missed.
3. Names with very many different stretches, such as the edges of a passage that
   a large part of the corpus quotes, are cut into single windows, which are
   compared as wholes like the stretches in the first step.

Memory is bounded by the size of a block and by the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wattline.llm.encoding import take_runs, text_slices
from wattline.llm.files import stored
from wattline.llm.sieve import bit_of, bitmap, bits_of, passes
from wattline.llm.words import mixed, split_words
from wattline.session import run_folder

WINDOW, GRAM = 35, 6

#: The most stretches of one name that a reference block takes.
NAME_STRETCHES = 10_000

#: Words after which a reference block ends, at the next name.
BLOCK_WORDS = 500_000

PIECE = "name long, whole long, doc long, hash long, start long, count long"


def _stretches(words: np.ndarray, text: np.ndarray) -> dict[str, np.ndarray]:
    """The stretches of texts given as word hashes: the place of their first word, windows, name, and a hash of all their words."""
    if len(words) < WINDOW:
        return {k: np.empty(0, np.int64) for k in ("at", "count", "name", "whole")}
    runs = {1: words}
    for size in (1, 2, 4, 8, 16):
        runs[2 * size] = mixed(runs[size][:-size], runs[size][size:])
    grams = mixed(runs[4][:len(words) - GRAM + 1], runs[4][GRAM - 4:])
    least, wide, inner = grams, 1, WINDOW - GRAM + 1
    while 2 * wide <= inner:
        least, wide = np.minimum(least[:-wide], least[wide:]), 2 * wide
    least = np.minimum(least[:len(words) - WINDOW + 1], least[inner - wide:])
    inside = np.flatnonzero(text[:len(least)] == text[WINDOW - 1:])
    windows = mixed(runs[32][inside], runs[32][inside + WINDOW - 32])
    fresh = np.ones(len(inside), bool)
    # Where the least run comes again, as in stuttering text, another stretch starts: none has over WINDOW - GRAM + 1 windows.
    fresh[1:] = (least[inside][1:] != least[inside][:-1]) | (np.diff(inside) > 1) | (grams[inside + inner - 1] == least[inside])[1:]
    first = np.flatnonzero(fresh)
    count = np.diff(np.append(first, len(inside)))
    # The first and the last window cover all words of a stretch.
    return {"at": inside[first], "count": count, "name": least[inside[first]],
            "whole": mixed(mixed(windows[first], windows[first + count - 1]), count.astype(np.uint64))}


def _read(texts: DataFrame, schema: str, shared: Broadcast | None = None, pick=None) -> DataFrame:
    """The stretches of ``texts`` (doc, hash, text) whose name is ``shared``, with the columns of ``schema``.

    ``pick`` makes rows of a batch's stretches and the hashes of its words.
    """
    wanted = [column.split()[0] for column in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch["text"], 4 << 20):
                words = split_words(batch["text"][start:end])
                found = _stretches(words.hash, words.text)
                if shared:
                    known = passes(shared.value, bits_of(found["name"].astype(np.uint64)))
                    found = {k: v[known] for k, v in found.items()}
                owner = words.text[found["at"]]
                found |= {c: batch[c].to_numpy()[start:end][owner] for c in ("doc", "hash")}
                found["start"] = found["at"] - np.searchsorted(words.text, owner)
                found = pick(found, words.hash) if pick else found
                yield pa.RecordBatch.from_arrays([pa.array(v.view(np.int64)) if isinstance(v := found[c], np.ndarray) else v for c in wanted], wanted)

    return texts.mapInArrow(read, schema)


def _place(found: dict[str, np.ndarray]) -> np.ndarray:
    """A hash of a stretch's place in the corpus."""
    at = mixed(found["doc"].view(np.uint64), found["hash"].view(np.uint64))
    return mixed(at, found["start"].astype(np.uint64))


def _equal(pieces: DataFrame, groups: DataFrame) -> DataFrame:
    """The spans (doc, hash, start, end, in words) of ``pieces`` that occur more than once as a whole."""
    again = groups.filter("n > 1").select("name", "whole")
    return pieces.join(again, ["name", "whole"]).select("doc", "hash", "start", (F.col("start") + F.col("count") + WINDOW - 1).alias("end"))


def _ranks(words: np.ndarray) -> np.ndarray:
    """The order of all places by the words from there on; ranks of longer and longer runs double their length."""
    rank, size = words, 1
    while size < 2 * WINDOW:
        after = np.concatenate([rank[size:], np.zeros(size, rank.dtype)])
        _, rank = np.unique(rank * (int(rank.max()) + 1) + after, return_inverse=True)
        size *= 2
    return rank


def factors(stretches: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parses each stretch (an array of word hashes) against all of them: the spans of long factors.

    Returns which stretch each span is of, where it starts, and where it ends.
    """
    length = np.fromiter(map(len, stretches), np.int64, len(stretches))
    start = np.cumsum(length + 1) - length - 1
    end = start + length
    _, names = np.unique(np.concatenate(stretches), return_inverse=True)
    # Each stretch ends with a number of its own, so that no factor runs into the next one.
    words = np.insert(names + len(stretches), np.cumsum(length), np.arange(len(stretches)))
    order = np.argsort(_ranks(words), kind="stable")
    slot = np.empty(len(order), np.int64)
    slot[order] = np.arange(len(order))
    words = np.append(words, -1)

    def longest(at: np.ndarray) -> np.ndarray:
        """The length of the longest factor from each place: it shares most with a neighbour in the index."""
        most = np.zeros(len(at), np.int64)
        for side in (-1, 1):
            other = slot[at] + side
            shared, going = np.zeros(len(at), np.int64), np.flatnonzero((other >= 0) & (other < len(order)))
            source = order[np.clip(other, 0, len(order) - 1)]
            while len(going):
                going = going[words[at[going] + shared[going]] == words[np.minimum(source[going] + shared[going], len(words) - 1)]]
                shared[going] += 1
            most = np.maximum(most, shared)
        return most

    found, which, at = [], np.arange(len(stretches)), start
    while True:
        fits = at + WINDOW <= end[which]
        which, at = which[fits], at[fits]
        if not len(at):
            break
        size = longest(at)
        long = size >= WINDOW
        found.append((which[long], (at - start[which])[long], (at + size - start[which])[long]))
        at = np.where(long, at + size - WINDOW + 1, at + 1)
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.empty(0, np.int64),) * 3


def _parsed(block: pa.Table) -> pa.RecordBatch:
    which, start, end = factors([np.frombuffer(w, np.uint64) for w in block["words"].to_pylist()])
    owner = block.select(["doc", "hash", "start"]).take(pa.array(which)).combine_chunks()
    first = owner["start"].to_numpy()
    return pa.RecordBatch.from_arrays([*(owner[c].combine_chunks() for c in ("doc", "hash")), pa.array(first + start), pa.array(first + end)],
                                      ["doc", "hash", "start", "end"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes stretches sorted by name, and parses a block whenever it is large enough and a name ends."""
    held, size = [], 0
    for batch in batches:
        names, sizes = batch["name"].to_numpy(), batch["count"].to_numpy() + WINDOW - 1
        begin = 0
        for edge in [0, *(np.flatnonzero(np.diff(names)) + 1).tolist()]:
            same = not edge and held and held[-1]["name"][-1].as_py() == names[0]
            if not same and size + sizes[begin:edge].sum() >= BLOCK_WORDS:
                yield _parsed(pa.Table.from_batches([*held, batch.slice(begin, edge - begin)]))
                held, size, begin = [], 0, edge
        held.append(batch.slice(begin))
        size += int(sizes[begin:].sum())
    if size:
        yield _parsed(pa.Table.from_batches(held))


def _opened(found: dict, words: np.ndarray, wanted: np.ndarray, crowded: np.ndarray) -> dict:
    """The ``wanted`` stretches with their words; those of ``crowded`` names as single windows, without."""
    keep = passes(wanted, bits_of(_place(found)))
    found = {k: v[keep] for k, v in found.items()}
    many = passes(crowded, bits_of(found["name"].astype(np.uint64)))
    few, cut = ({k: v[m] for k, v in found.items()} for m in (~many, many))
    ends = np.cumsum(few["count"] + WINDOW - 1)
    data = take_runs(words, few["at"], few["count"] + WINDOW - 1)
    content = [data[a:b].tobytes() for a, b in zip(np.concatenate([[0], ends[:-1]]).astype(int), ends)]
    owner = np.repeat(np.arange(len(cut["at"])), cut["count"])
    step = np.arange(len(owner)) - np.repeat(np.cumsum(cut["count"]) - cut["count"], cut["count"])
    windows = words[(cut["at"][owner] + step)[:, None] + np.arange(WINDOW)] if len(owner) else np.empty((0, WINDOW), np.uint64)
    names = [np.full(len(owner), seed, np.uint64) for seed in (1, 2)]
    for column in windows.T:
        names = [mixed(n, column) for n in names]
    single = {"name": names[0], "whole": names[1], "start": cut["start"][owner] + step, "count": np.ones(len(owner), np.int64)}
    single |= {c: cut[c][owner] for c in ("doc", "hash")}
    rows = {k: np.concatenate([few[k], single[k].astype(few[k].dtype)]) for k in ("name", "whole", "doc", "hash", "start", "count")}
    return rows | {"words": pa.array([*content, *[None] * len(owner)], pa.binary())}


def repeated_spans(docs: DataFrame, name_stretches: int = NAME_STRETCHES) -> DataFrame:
    """Spans of ``docs`` (doc_id, text) made of repeated windows: doc, hash, start and end, in words.

    ``doc`` is the id (the least long for null) and ``hash`` the XXH64 of the text. Spans may overlap.
    """
    folder = run_folder(docs.sparkSession, "passages")
    texts = _keyed(docs)
    names = _read(texts, "name long")
    shared = bitmap(names.groupBy("name").count().filter("count > 1"), bit_of(F.col("name")))
    pieces = stored(_read(texts, PIECE, shared), f"{folder}/stretches")
    group = lambda rows: rows.groupBy("name", "whole").agg(F.count("*").alias("n"), F.min(F.struct("doc", "hash", "start")).alias("first"))
    groups = stored(group(pieces), f"{folder}/different")

    several = groups.groupBy("name").agg(F.count("*").alias("different")).filter("different > 1")
    crowded = bitmap(several.filter(F.col("different") > name_stretches), bit_of(F.col("name")))
    firsts = groups.join(several, "name").select("first.*")

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = _place({c: batch[c].to_numpy() for c in ("doc", "hash", "start")})
            yield pa.RecordBatch.from_arrays([pa.array(bits_of(place), pa.int32())], ["bit"])

    wanted = bitmap(firsts.mapInArrow(placed, "bit int"))
    edges = stored(_read(texts, f"{PIECE}, words binary", shared, lambda found, words: _opened(found, words, wanted.value, crowded.value)), f"{folder}/edges")
    for marks in (shared, crowded, wanted):
        marks.destroy()

    blocks = edges.filter("words is not null").repartition("name").sortWithinPartitions("name")
    parsed = blocks.mapInArrow(_blocks, "doc long, hash long, start long, end long")
    windows = edges.filter("words is null").drop("words")
    return _equal(pieces, groups).union(parsed).union(_equal(windows, group(windows)))


def _keyed(docs: DataFrame, *columns) -> DataFrame:
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"), F.xxhash64("text").alias("hash"), "text", *columns)


def without_repeated_passages(docs: DataFrame, name_stretches: int = NAME_STRETCHES) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, any others) without the words of its repeated windows.

    All occurrences go, the first included. Returns ``row``, the input row as a
    struct, ``kept`` (the words left, joined by spaces), n_words and n_removed.
    A null text has no words, texts shorter than a window keep theirs, and a
    repeated row is an occurrence like any other. Ids may be null or repeat.
    """
    spans = repeated_spans(docs, name_stretches).groupBy("doc", "hash").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    spans = stored(spans, f"{run_folder(docs.sparkSession, 'passage-spans')}/spans")
    rows = _keyed(docs, F.struct("*").alias("row")).join(spans, ["doc", "hash"], "left").select("row", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch["text"]):
                part, out = batch.slice(start, end - start), []
                for text, spans in zip(part["text"], part["spans"]):
                    words = (text.as_py() or "").encode().split()
                    left = words
                    if spans.is_valid:
                        depth = np.zeros(len(words) + 1, np.int64)
                        np.add.at(depth, spans.values.field("start").to_numpy(), 1)
                        np.add.at(depth, spans.values.field("end").to_numpy(), -1)
                        left = [words[i] for i in np.flatnonzero(np.cumsum(depth)[:-1] == 0)]
                    out.append((b" ".join(left).decode(), len(words), len(words) - len(left)))
                kept, *numbers = zip(*out)
                yield pa.RecordBatch.from_arrays([part["row"], pa.array(kept, pa.string()), *(pa.array(n, pa.int64()) for n in numbers)],
                                                 ["row", "kept", "n_words", "n_removed"])

    schema = StructType([rows.schema["row"], StructField("kept", StringType()), *(StructField(n, LongType()) for n in ("n_words", "n_removed"))])
    return rows.mapInArrow(cut, schema)
