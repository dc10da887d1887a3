"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is set if it is set in over half of the hashes
of the text's word shingles. Two fingerprints link when at most ``distance``
bits differ. To find links, the fingerprint is embedded as the number of set
bits in each of its two-bit segments: the Manhattan distance of two such
vectors never exceeds the number of differing bits. The grid lays the segments
out in blocks. A link changes at most ``distance`` blocks, so both ends agree in
all the others and share a cell named for those; within a cell the Manhattan
bound sifts pairs before the exact comparison.

Equal fingerprints are one point. A cell with more points than ``CELL_POINTS``
is not paired up. Its points are instead listed under every fingerprint that
differs from them in up to half the distance: points that share such a midpoint
are linked as they stand, and all links share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wattline.llm.components import connected_components
from wattline.llm.encoding import text_slices
from wattline.session import work_root

SEED = 42

#: The most points of a cell that are compared with each other.
CELL_POINTS = 64


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The fingerprint of a UTF-8 text, as a signed integer; 0 without words."""
    words = text.lower().split()  # on bytes: A-Z, and the six ASCII white-space characters
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    spans = zip(starts[:max(1, len(words) - shingle_words + 1)].tolist(), (ends[min(shingle_words, len(words)) - 1:] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[start:start + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``row``, each row of ``docs`` (text, any others) as a struct, and its ``fingerprint`` (long)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch["text"]):
                texts = pc.fill_null(batch["text"][start:end], "").cast(pa.binary())
                found = [fingerprint(t.as_py(), shingle_words) for t in texts]
                yield pa.RecordBatch.from_arrays([batch["row"][start:end], pa.array(found, pa.int64())], ["row", "fingerprint"])

    rows = docs.select(F.struct("*").alias("row"), "text")
    return rows.mapInArrow(read, StructType([rows.schema["row"], StructField("fingerprint", LongType())]))


def _embedding(point: Column) -> Column:
    """The numbers of set bits in the 32 two-bit segments, as two-bit fields of a long."""
    low, next_bit = F.lit(0x5555555555555555), F.shiftrightunsigned(point, 1)
    return point.bitwiseXOR(next_bit).bitwiseAND(low).bitwiseOR(F.shiftleft(point.bitwiseAND(next_bit).bitwiseAND(low), 1))


def _manhattan(a: Column, b: Column) -> Column:
    """The sum of differences of two embeddings' fields (each 0, 1 or 2)."""
    # A field's difference is 2 when one end has 2 and the other 0, else the parity of its low bits.
    low = F.lit(0x5555555555555555)
    odd = a.bitwiseXOR(b).bitwiseAND(low)
    far = F.shiftrightunsigned(a.bitwiseXOR(b), 1).bitwiseAND(low).bitwiseAND(F.bitwise_not(odd))
    return F.bit_count(odd) + 2 * F.bit_count(far)


def _cells(points: DataFrame, distance: int, blocks: int) -> DataFrame:
    """Each point's cells: one for every choice of blocks that a link may leave unchanged."""
    edges = [round(i * 32 / blocks) * 2 for i in range(blocks + 1)]
    masks = [sum(((1 << edges[b + 1]) - (1 << edges[b])) for b in kept) for kept in combinations(range(blocks), blocks - distance)]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    keys = F.array(*[F.struct(F.lit(i).alias("grid"), F.col("e").bitwiseAND(F.lit(signed(m))).alias("cell")) for i, m in enumerate(masks)])
    return points.withColumn("e", _embedding(F.col("point"))).select("point", "e", F.explode(keys).alias("k")).select("point", "e", "k.grid", "k.cell")


def _midpoint_links(points: DataFrame, distance: int) -> DataFrame:
    """Links each point to the least one with which it shares a midpoint."""
    reach = distance // 2
    flips = [0, *(sum(1 << b for b in bits) for n in range(1, reach + 1) for bits in combinations(range(64), n))]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    near = points.select("point", F.explode(F.array(*[F.col("point").bitwiseXOR(F.lit(signed(f))) for f in flips])).alias("middle"))
    least = near.groupBy("middle").agg(F.min("point").alias("a"), F.max("point").alias("z")).filter("a < z").select("middle", "a")
    return near.join(least, "middle").filter("point > a").select("a", F.col("point").alias("b")).distinct()


def fingerprint_links(points: DataFrame, distance: int, blocks: int = 5) -> DataFrame:
    """Links (a, b) that connect just the distinct ``point`` values at most ``distance`` bits apart.

    ``distance`` must be even, for midpoints; the links join the same
    components as all pairs would.
    """
    if distance % 2 or blocks <= distance:
        raise ValueError("distance must be even and smaller than blocks")
    cells = _cells(points, distance, blocks)
    sizes = cells.groupBy("grid", "cell").count().filter("count > 1")
    shared = cells.join(sizes, ["grid", "cell"])
    crowded = shared.filter(F.col("count") > CELL_POINTS).select("point").distinct()
    few = shared.filter(F.col("count") <= CELL_POINTS)
    a, b = few.alias("a"), few.alias("b")
    pairs = a.join(b, (F.col("a.grid") == F.col("b.grid")) & (F.col("a.cell") == F.col("b.cell")) & (F.col("a.point") < F.col("b.point")))
    pairs = pairs.filter(_manhattan(F.col("a.e"), F.col("b.e")) <= distance).filter(
        F.bit_count(F.col("a.point").bitwiseXOR(F.col("b.point"))) <= distance)
    return pairs.select(F.col("a.point").alias("a"), F.col("b.point").alias("b")).union(_midpoint_links(crowded, distance)).distinct()


def _firsts(found: DataFrame, first: Column, distance: int) -> DataFrame:
    """``point``, each distinct fingerprint of ``found``, with its ``component`` and the least ``first`` of its rows."""
    points = found.groupBy(F.col("fingerprint").alias("point")).agg(F.min(first).alias("first")).checkpoint()
    groups = connected_components(fingerprint_links(points.select("point"), distance))
    return points.join(groups, points["point"] == groups["node"], "left").select("point", "first", F.coalesce("component", "point").alias("component"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """Groups ``docs`` (doc_id, text) by near-equal texts.

    Returns doc_id, fingerprint (hex) and component_id, the smallest doc_id
    that links lead to; one row per input row. Null and empty texts have
    fingerprint zero and link like any other. Null ids never name a component
    unless it has no other.
    """
    work_root(docs.sparkSession)
    found = with_fingerprints(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), shingle_words)
    found = found.select("row.doc_id", "fingerprint").checkpoint()
    placed = _firsts(found, F.col("doc_id"), distance)
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    names = placed.join(least, "component").select(F.col("point").alias("fingerprint"), "component_id")
    return found.join(names, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """One row of ``docs`` per group of near duplicates, unchanged: that with the smallest doc_id.

    Null ids come last. Of a group's rows that share this id, the one whose
    text hashes lowest stays. Ids need not be unique: different texts under
    one id, or without any, are different documents.
    """
    work_root(docs.sparkSession)
    doc_id = F.col("doc_id").cast("long")
    # The hash covers the id, so that a null id and the number that stands for it stay apart.
    key = F.struct(doc_id.isNull().alias("none"), F.coalesce(doc_id, F.lit(0)).alias("id"), F.xxhash64(doc_id, "text").alias("hash"))
    found = with_fingerprints(docs.select(key.alias("key"), "text"), shingle_words).select("row.key", "fingerprint")
    placed = _firsts(found, F.col("key"), distance)
    kept = placed.groupBy("component").agg(F.min("first").alias("first")).select("first.id", "first.hash")
    # Rows that agree in id and text are folded where they are read, so many copies don't meet in one task.
    rows = docs.select(key.alias("_key"), F.struct("*").alias("_row")).groupBy(F.col("_key.id").alias("id"), F.col("_key.hash").alias("hash"))
    return rows.agg(F.first("_row").alias("_row")).join(kept, ["id", "hash"], "left_semi").select("_row.*")
