"""Removing every byte that lies in a 100-byte string seen earlier in the corpus.

Texts count as UTF-8 bytes and come in order of doc_id, then of a hash of the
text. A window is a 100-byte string. Windows are compared in four steps:

1. Each window is named by the least hash of the 32-byte strings in it, so equal
   windows have equal names wherever they stand. Neighbouring windows that
   take their name from the same place form a piece. Names that occur once can't repeat and go.
2. Of equal pieces all but the first are repeats as a whole.
3. What is left are different pieces with one name, such as the edges of a
   passage that many texts quote. They are dealt into shards by name, a name
   with many pieces into several. Each shard has a suffix array, made by
   Larsson-Sadakane refinement, and Kasai's common prefixes; a run with common
   prefixes of 100 bytes is one repeated window.
4. For names that lie in several shards, the shards' first windows are merged by
   binary search in their sorted union.

Memory is bounded by a shard's size and the longest text. No step gathers the
texts that share a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from wattline.llm.encoding import text_slices
from wattline.session import run_folder

WINDOW, GRAM = 100, 32

#: The most pieces of one name in a shard.
NAME_PIECES = 20_000

#: Text for which one suffix array is made; a name's pieces in a shard stay together.
SHARD_BYTES = 2 << 20

#: Bits of the bitmaps that sift rows before a shuffle: 16 MB.
MARKS = 1 << 27

#: Windows that one merge task sorts.
MERGED_WINDOWS = 500_000


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    h = (a * np.uint64(0x9E3779B97F4A7C15)) ^ (b * np.uint64(0xC2B2AE3D27D4EB4F))
    return h ^ (h >> np.uint64(29))


def _pieces(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """The pieces of texts that lie end to end in ``data``: text, start in it, windows, name and a hash of the whole."""
    none = {k: np.empty(0, np.int64) for k in ("text", "start", "count", "name", "whole")}
    if len(data) < WINDOW:
        return none
    levels, size = {1: data.astype(np.uint64) + np.uint64(1)}, 1
    while 2 * size <= min(len(data), 128):
        levels[2 * size] = _mixed(levels[size][:-size], levels[size][size:])
        if size < GRAM:
            del levels[size]
        size *= 2
    strings = least = levels[GRAM] * np.uint64(0xFF51AFD7ED558CCD)
    wide = 1
    grams = WINDOW - GRAM + 1
    while 2 * wide <= grams:
        least = np.minimum(least[:-wide], least[wide:])
        wide *= 2
    least = np.minimum(least[:len(least) - (grams - wide)], least[grams - wide:])
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(least)]
    inside = np.flatnonzero(np.arange(len(least)) + WINDOW <= bounds[text + 1])
    if not len(inside):
        return none
    fresh = np.ones(len(inside), bool)
    fresh[1:] = (least[inside][1:] != least[inside][:-1]) | (np.diff(inside) > 1) | (text[inside][1:] != text[inside][:-1])
    # Where the least string comes again, as in stuttering text, another piece starts: no piece holds equal windows.
    fresh |= strings[inside + grams - 1] == least[inside]
    first = np.flatnonzero(fresh)
    at, count = inside[first], np.diff(np.append(first, len(inside)))
    length, whole = count + WINDOW - 1, np.zeros(len(at), np.uint64)
    for size in (64, 128):
        fits = np.flatnonzero((length >= size) & (length < 2 * size))
        if len(fits):
            whole[fits] = _mixed(levels[size][at[fits]], levels[size][at[fits] + length[fits] - size]) + length[fits].astype(np.uint64)
    return {"text": text[at], "start": at - bounds[text[at]], "count": count,
            "name": least[at].view(np.int64), "whole": whole.view(np.int64)}


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end, and the bounds between them."""
    texts = pc.fill_null(texts, "").cast(pa.binary())
    return np.frombuffer(b"".join(texts.to_pylist()), np.uint8), np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))])


def _named(texts: DataFrame, wanted: Broadcast | None = None) -> DataFrame:
    """The pieces of all ``texts``, or those whose name may be ``wanted``."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch["text"], 1 << 20):
                found = _pieces(*_bytes(batch["text"][start:end]))
                if wanted:
                    known = _marked(wanted.value, found["name"])
                    found = {k: v[known] for k, v in found.items()}
                owner = pa.array(found.pop("text"))
                yield pa.RecordBatch.from_pydict(
                    {"doc": batch["doc"][start:end].take(owner), "hash": batch["hash"][start:end].take(owner)} | found)

    return texts.mapInArrow(name, "doc long, hash long, start long, count long, name long, whole long")


def _marks(hashes: DataFrame) -> Broadcast:
    """A bitmap of ``MARKS`` bits, one set for each of the hashes (one column).

    Rows without a mark needn't be shuffled to find that nothing matches them.
    Its size is fixed: beyond as many hashes it lets most rows pass, and the
    join that follows sorts them out.
    """
    bit = F.col(f"`{hashes.columns[0]}`").bitwiseAND(F.lit(MARKS - 1))
    place = F.shiftright(bit, 6).cast("int")
    words = hashes.groupBy(place.alias("place")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(`{hashes.columns[0]}` & 63 as int))")).alias("bits"))
    marks = np.zeros(MARKS // 64, np.int64)
    found = words.toArrow()
    marks[found["place"].to_numpy()] = found["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(marks)


def _marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (marks[(hashes & (MARKS - 1)) >> 6] >> (hashes & 63)) & 1 == 1


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``data`` ordered by the ``depth`` bytes from there, or more.

    Groups of equal prefixes are refined by the ranks of what follows, which
    doubles the sorted length each time; sorted positions rest.
    """
    size = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    first = np.zeros(size, np.uint64)
    for i in range(8):
        first = (first << np.uint64(8)) | padded[i:i + size]
    order = np.argsort(first, kind="stable")
    slots, keys, rank, length = np.arange(size), first[order], np.full(2 * size + 2 * depth, -1, np.int64), 8
    while True:
        fresh = np.ones(len(slots), bool)
        fresh[1:] = keys[1:] != keys[:-1]
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(fresh, np.arange(len(slots)), 0))]
        alone = fresh & np.append(fresh[1:], True)
        slots = slots[~alone]
        if length >= depth or not len(slots):
            return order
        open_ = order[slots]
        keys = rank[open_] * (size + 1) + rank[open_ + length] + 1
        by = np.argsort(keys, kind="stable")
        order[slots], keys, length = open_[by], keys[by], 2 * length


def common_prefixes(data: np.ndarray, order: np.ndarray, starts: np.ndarray, counts: np.ndarray, most: int) -> np.ndarray:
    """For each position in ``order``, the bytes it shares with the one before, up to ``most``.

    ``order`` has the positions of stretches (starts, counts). Kasai's step
    (the next position shares at most one byte less) runs along all stretches
    at once.
    """
    before = np.full(len(data) + 1, -1, np.int64)
    before[order[1:]] = order[:-1]
    slot = np.full(len(data) + 1, len(order))
    slot[order] = np.arange(len(order))
    data = np.concatenate([data, np.zeros(most + 1, np.uint8)])
    shared, length, last = np.zeros(len(data), np.int64), np.zeros(len(starts), np.int64), np.full(len(starts), -2, np.int64)
    for step in range(int(counts.max(initial=0))):
        own = np.flatnonzero(counts > step)
        at = starts[own] + step
        other = before[at]
        # Equal prefixes may lie in any order, so the step holds only if the old neighbour's successor comes before.
        known = np.where((last[own] >= 0) & (slot[last[own] + 1] < slot[at]), np.maximum(length[own] - 1, 0), 0)
        going = np.flatnonzero(other >= 0)
        known[other < 0] = 0
        while len(going):
            going = going[(known[going] < most) & (data[at[going] + known[going]] == data[other[going] + known[going]])]
            known[going] += 1
        shared[at], length[own], last[own] = known, known, other
    return shared[order]


def _shard_repeats(shard: pa.Table) -> Iterator[pa.RecordBatch]:
    """Repeated stretches of a shard's pieces, and the first windows of names that lie in several shards."""
    shard = shard.sort_by([("doc", "ascending"), ("hash", "ascending"), ("start", "ascending")]).combine_chunks()
    counts = shard["count"].to_numpy()
    data = np.frombuffer(b"".join(shard["bytes"].to_pylist()), np.uint8)
    starts = np.concatenate([[0], np.cumsum(counts + WINDOW - 1)])[:-1]
    piece = np.repeat(np.arange(len(starts)), counts + WINDOW - 1)
    order = suffix_order(data, WINDOW)
    order = order[order - starts[piece[order]] < counts[piece[order]]]
    runs = np.flatnonzero(common_prefixes(data, order, starts, counts, WINDOW) < WINDOW)
    # Pieces are in corpus order, so the least position of a run is its first occurrence.
    first = np.minimum.reduceat(order, runs)
    repeated = np.zeros(len(data) + 1, bool)
    repeated[order] = True
    repeated[first] = False
    yield _stretches(shard, piece, starts, repeated)
    split = np.sort(first[shard["shards"].to_numpy()[piece[first]] > 1])
    for a in range(0, len(split), 50_000):
        at = split[a:a + 50_000]
        windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[at]
        yield _rows(shard, piece[at], at - starts[piece[at]], None, pa.array([w.tobytes() for w in windows], pa.binary()))


def _rows(table: pa.Table, piece: np.ndarray, offset: np.ndarray, size: np.ndarray | None, windows: pa.Array | None) -> pa.RecordBatch:
    owner = table.select(["doc", "hash", "start"]).take(pa.array(piece))
    start = owner["start"].to_numpy() + offset
    return pa.RecordBatch.from_arrays(
        [owner["doc"].combine_chunks(), owner["hash"].combine_chunks(), pa.array(start), pa.array(start + (WINDOW if size is None else size)),
         pa.nulls(len(piece), pa.binary()) if windows is None else windows], ["doc", "hash", "start", "end", "window"])


def _stretches(shard: pa.Table, piece: np.ndarray, starts: np.ndarray, repeated: np.ndarray) -> pa.RecordBatch:
    edge = np.flatnonzero(np.diff(np.concatenate([[False], repeated]).astype(np.int8)))
    begin, end = edge[::2], edge[1::2]
    return _rows(shard, piece[begin], begin - starts[piece[begin]], end - begin + WINDOW - 1, None)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes pieces sorted by name and shard, and ends a suffix array between names."""
    held, size = [], 0
    for batch in batches:
        table = pa.Table.from_batches([batch])
        names, parts = table["name"].to_numpy(), table["shard"].to_numpy()
        edges = [0, *(np.flatnonzero((np.diff(names) != 0) | (np.diff(parts) != 0)) + 1).tolist(), len(table)]
        sizes = np.concatenate([[0], np.cumsum(table["count"].to_numpy() + WINDOW - 1)])
        begin = 0
        for a, b in zip(edges, edges[1:]):
            new = not a and held and (held[-1]["name"][-1].as_py(), held[-1]["shard"][-1].as_py()) == (names[0], parts[0])
            if not new and size + sizes[a] - sizes[begin] >= SHARD_BYTES:
                yield from _shard_repeats(pa.concat_tables([*held, table.slice(begin, a - begin)]))
                held, size, begin = [], 0, a
        held.append(table.slice(begin))
        size += int(sizes[-1] - sizes[begin])
    if size:
        yield from _shard_repeats(pa.concat_tables(held))


def _merged(windows: pa.Table) -> pa.Table:
    """The windows that equal an earlier one: each is looked up in the sorted union."""
    windows = windows.sort_by([("doc", "ascending"), ("hash", "ascending"), ("start", "ascending")]).combine_chunks()
    values = np.array(windows["window"].to_pylist(), f"S{WINDOW}")
    union = np.unique(values)
    place = np.searchsorted(union, values)
    first = np.full(len(union), len(values))
    np.minimum.at(first, place, np.arange(len(values)))
    return windows.select(["doc", "hash", "start", "end"]).filter(pa.array(first[place] != np.arange(len(values))))


def _keyed(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of ``docs`` after those that order and name texts; null ids come first."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"), F.xxhash64("text").alias("hash"), *columns)


def _sifted(rows: DataFrame, marks: Broadcast, marked: bool = True) -> DataFrame:
    """The ``rows`` whose hash is marked, or the others."""

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_marked(marks.value, batch["hash"].to_numpy()) == marked))

    return rows.mapInArrow(sift, rows.schema)


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def repeated_stretches(docs: DataFrame, name_pieces: int = NAME_PIECES) -> DataFrame:
    """The stretches of ``docs`` (doc_id, text) made of repeated windows: doc, hash, start and end, in bytes.

    ``doc`` is the id (the least long for null) and ``hash`` the XXH64 of the
    text. Stretches of one text may overlap. Rows that repeat both id and text
    count once here.
    """
    folder = run_folder(docs.sparkSession, "repeated-passages")
    texts = _keyed(docs, "text")
    often = _named(texts).groupBy("name").count().filter("count > 1").select("name")
    often = _stored(often, f"{folder}/names")
    names = _marks(often)
    shared = _stored(_named(texts, names).join(often, "name", "left_semi"), f"{folder}/pieces")
    names.destroy()
    place = F.struct("doc", "hash", "start")
    firsts = shared.groupBy("name", "whole").agg(F.min(place).alias("first"), F.min("count").alias("count"))
    firsts = _stored(firsts, f"{folder}/firsts")
    copies = shared.join(firsts.select("name", "whole", "first"), ["name", "whole"]).filter(place != F.col("first"))
    copies = copies.select("doc", "hash", "start", (F.col("start") + F.col("count") + WINDOW - 1).alias("end"))

    several = firsts.groupBy("name").agg(F.count("*").alias("n")).filter("n > 1")
    several = several.select("name", F.ceil(F.col("n") / name_pieces).alias("shards"))
    open_ = firsts.join(several, "name").select("name", "shards", "first.*", "count")
    open_ = open_.withColumn("shard", F.pmod(F.xxhash64("doc", "hash", "start"), F.col("shards")))
    wanted = open_.groupBy("doc", "hash").agg(F.collect_list(F.struct("name", "shards", "shard", "start", "count")).alias("pieces"))
    encoded = F.encode("text", "utf-8")
    holders = _marks(open_.select("hash"))
    cut = _sifted(texts, holders).join(wanted, ["doc", "hash"]).select("doc", "hash", encoded.alias("data"), F.explode("pieces").alias("p")).select(
        "doc", "hash", "p.*", F.substring("data", F.col("p.start").cast("int") + 1, F.col("p.count").cast("int") + WINDOW - 1).alias("bytes"))
    ready = cut.repartition("name", "shard").sortWithinPartitions("name", "shard")
    found = ready.mapInArrow(_shards, "doc long, hash long, start long, end long, window binary")
    found = _stored(found, f"{folder}/repeats")
    holders.destroy()

    windows = found.filter("window is not null")
    groups = -(-windows.count() // MERGED_WINDOWS) or 1
    merged = windows.groupBy(F.pmod(F.xxhash64("window"), F.lit(groups))).applyInArrow(_merged, "doc long, hash long, start long, end long")
    return copies.union(found.filter("window is null").drop("window")).union(merged)


def without_repeats(docs: DataFrame, name_pieces: int = NAME_PIECES, as_text: bool = False) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, any others) without its repeated bytes.

    Returns ``row``, the input row as a struct, ``kept`` (the bytes left, end
    to end; with ``as_text`` a string, without characters that a cut splits), n_bytes, n_removed and n_spans, the number of removed runs. A null
    text has no bytes. Of rows that repeat both id and text one counts as the
    first, and texts of under 100 bytes are never repeats.
    """
    keyed = _keyed(docs, F.struct("*").alias("row"))
    again = _keyed(docs).groupBy("doc", "hash").count().filter("count > 1")
    spans = repeated_stretches(docs, name_pieces).groupBy("doc", "hash").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    spans = _stored(spans, run_folder(docs.sparkSession, "repeated-spans"))
    # Texts without a repeat stay where they are; the rest meet their stretches.
    marks = _marks(spans.select("hash").union(again.select("hash")))
    met = _sifted(keyed, marks).join(spans, ["doc", "hash"], "left")
    met = met.withColumn("copy", F.row_number().over(Window.partitionBy("doc", "hash").orderBy("hash")))
    alone = _sifted(keyed, marks, marked=False).withColumns({"spans": F.lit(None).cast(spans.schema["spans"].dataType), "copy": F.lit(1)})
    rows = met.unionByName(alone).withColumn("text", F.col("row.text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch["text"]):
                part, out = batch.slice(start, end - start), []
                for text, spans, copy in zip(part["text"], part["spans"], part["copy"].to_pylist()):
                    data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                    if copy > 1 and len(data) >= WINDOW:
                        out.append((b"", len(data), len(data), 1))
                        continue
                    depth = np.zeros(len(data) + 1, np.int64)
                    if spans.is_valid:
                        np.add.at(depth, spans.values.field("start").to_numpy(), 1)
                        np.add.at(depth, spans.values.field("end").to_numpy(), -1)
                    gone = np.cumsum(depth)[:-1] > 0
                    runs = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
                    out.append((data[~gone].tobytes(), len(data), int(gone.sum()), runs))
                kept, *numbers = zip(*out)
                kept = pa.array([k.decode(errors="ignore") for k in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
                yield pa.RecordBatch.from_arrays([part["row"], kept, *(pa.array(n, pa.int64()) for n in numbers)],
                                                 ["row", "kept", "n_bytes", "n_removed", "n_spans"])

    schema = StructType([keyed.schema["row"], StructField("kept", StringType() if as_text else BinaryType()), *(StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans"))])
    return rows.select("row", "text", "spans", "copy").mapInArrow(cut, schema)


def keep_first_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated bytes cut out of ``text``; characters that a cut splits go too, and ``n_chars`` follows.

    Rows stay, even if nothing of their text does.
    """
    rows = without_repeats(docs, as_text=True)
    values = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return rows.select(*[values[c].alias(c) if c in values else F.col("row")[c].alias(c) for c in docs.columns])
