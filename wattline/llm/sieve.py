"""Bitmaps that sift rows before a shuffle.

A bitmap has a fixed size, so every task can hold it. Hashes that share a bit
pass together: more rows pass than are wanted, never fewer, and what follows
sorts them out. The more hashes there are, the less is sifted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The number of bits, as a power of two: 16 MB.
SIZE = 27

#: The number of bits in a block, as a power of two: a place in one takes two bytes.
BLOCK = 16


def bits_of(hashes: np.ndarray) -> np.ndarray:
    """The bit of each unsigned 64-bit hash: its first digits."""
    return (hashes >> np.uint64(64 - SIZE)).astype(np.int64)


def bit_of(hash: Column) -> Column:
    """The same for a column of hashes, as signed longs."""
    return F.shiftrightunsigned(hash, 64 - SIZE).cast("int")


def bitmap(rows: DataFrame, bit: str | Column = "bit") -> Broadcast:
    """A bitmap with the ``bit`` of each row set."""
    rows = rows.select((F.col(bit) if isinstance(bit, str) else bit).alias("bit"))
    words = rows.groupBy(F.shiftright("bit", 6).alias("place")).agg(F.bit_or(F.expr("shiftleft(1L, bit & 63)")).alias("bits")).toArrow()
    marks = np.zeros(1 << (SIZE - 6), np.int64)
    marks[words["place"].to_numpy()] = words["bits"].to_numpy()
    return rows.sparkSession.sparkContext.broadcast(marks)


def by_block(bits: np.ndarray, least: int) -> pa.RecordBatch:
    """Rows for ``frequent``: the places of ``bits`` in each block, repeats included up to ``least``, the most that matters."""
    bits = np.sort(bits)
    bits = np.concatenate([bits[:least], bits[least:][bits[least:] != bits[:-least]]])
    blocks, first = np.unique(bits >> BLOCK, return_index=True)
    ends = np.append(first, len(bits)).astype(np.int32) * 2
    places = pa.Array.from_buffers(pa.binary(), len(blocks), [None, pa.py_buffer(ends), pa.py_buffer(bits.astype("<u2"))])
    return pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), places], ["block", "places"])


def frequent(rows: DataFrame, least: int) -> Broadcast:
    """A bitmap of the bits that come up ``least`` times in ``rows`` (block, places)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BLOCK, np.int64)
        for batch in batches:
            counts += np.bincount(np.frombuffer(b"".join(batch["places"].to_pylist()), "<u2"), minlength=1 << BLOCK)
            block = batch["block"][:1]
        yield pa.RecordBatch.from_arrays([block, pa.array([np.packbits(counts >= least, bitorder="little").tobytes()])], ["block", "marks"])

    found = rows.groupBy("block").applyInArrow(count, "block int, marks binary").toArrow()
    marks = np.zeros((1 << (SIZE - BLOCK), 1 << (BLOCK - 6)), np.int64)
    for block, there in zip(found["block"].to_pylist(), found["marks"].to_pylist()):
        marks[block] = np.frombuffer(there, "<i8")
    return rows.sparkSession.sparkContext.broadcast(marks.ravel())


def passes(marks: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether each bit is set."""
    return (marks[bits >> 6] >> (bits & 63)) & 1 == 1
