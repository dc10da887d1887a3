"""Token ids as bit-packed binary files.

Ids take the fewest bits that hold the vocabulary (16 for 49,408 ids). A file
holds the ids of many documents end to end in blocks of a fixed number of
ids, then an index: where each block starts, where each document starts, and
the document ids. A reader finds a document's blocks from the index and
unpacks just those, with numpy.

Layout, all numbers little-endian: magic ``TOKBITS1``; blocks of big-endian
bit fields; ``n_blocks + 1`` block offsets (u64); ``n_docs + 1`` first-id
positions (u64); ``n_docs`` document ids (i64) and null marks (u8); a footer of
n_blocks, n_docs (u64), bits and ids per block (u32).

Documents are ordered by id, null ids first, rows with equal ids by a hash of
their text; repeated rows are all kept. A null text is written as an empty one.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm import files
from wattline.llm.encoding import library_encoder, text_slices, with_end_token

MAGIC = b"TOKBITS1"
_FOOTER = struct.Struct("<QQII")

#: Ids per block: 8 KB at 16 bits.
BLOCK_IDS = 4096

#: A task starts another file beyond so many ids.
FILE_IDS = 32 << 20


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as bit fields of ``bits`` bits, the last byte filled with zeros."""
    whole = ids.astype(">u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return whole[:, 4 - bits // 8:].tobytes()
    planes = np.unpackbits(whole, axis=1)
    return np.packbits(planes[:, 32 - bits:]).tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed ``data``."""
    if bits % 8 == 0:
        whole = np.zeros((count, 4), np.uint8)
        whole[:, 4 - bits // 8:] = np.frombuffer(data, np.uint8, count * bits // 8).reshape(count, -1)
        return whole.view(">u4").ravel().astype(np.uint32)
    planes = np.zeros((count, 32), np.uint8)
    planes[:, 32 - bits:] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits).reshape(count, bits)
    return np.packbits(planes, axis=1).view(">u4").ravel().astype(np.uint32)


class TokenFileWriter:
    """Writes one file; ``add`` documents, then ``close``."""

    def __init__(self, folder: str, vocabulary_size: int):
        self.bits = max(1, (vocabulary_size - 1).bit_length())
        self.path, self._out = files.create(folder, ".tok")
        self._out.write(MAGIC)
        self._offsets, self._rest = [len(MAGIC)], np.empty(0, np.uint32)
        self._ids, self._counts, self.n_ids = [], [np.zeros(1, np.uint64)], 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        self._ids.append(doc_ids)
        self._counts.append(counts.astype(np.uint64))
        self.n_ids += len(ids)
        rest = np.concatenate([self._rest, ids])
        whole = len(rest) - len(rest) % BLOCK_IDS
        for start in range(0, whole, BLOCK_IDS):
            self._block(rest[start:start + BLOCK_IDS])
        self._rest = rest[whole:]

    def _block(self, ids: np.ndarray) -> None:
        self._offsets.append(self._offsets[-1] + self._out.write(pack(ids, self.bits)))

    def close(self) -> int:
        """Ends the file; the number of its documents."""
        if len(self._rest):
            self._block(self._rest)
        ids = pa.chunked_array(self._ids, pa.int64())
        self._out.write(np.array(self._offsets, "<u8").tobytes())
        self._out.write(np.cumsum(np.concatenate(self._counts)).astype("<u8").tobytes())
        self._out.write(ids.fill_null(0).to_numpy().astype("<i8").tobytes())
        self._out.write(ids.is_null().to_numpy().astype(np.uint8).tobytes())
        self._out.write(_FOOTER.pack(len(self._offsets) - 1, len(ids), self.bits, BLOCK_IDS))
        self._out.close()
        return len(ids)


class TokenFile:
    """Reads one file by document position."""

    def __init__(self, path: str):
        self._file = files.read(path)
        size = self._file.size()
        blocks, docs, self.bits, self.block_ids = _FOOTER.unpack(self._file.read_at(_FOOTER.size, size - _FOOTER.size))
        index = self._file.read_at(8 * (blocks + 2 + 2 * docs) + docs, size - _FOOTER.size - 8 * (blocks + 2 + 2 * docs) - docs)
        if self._file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError(f"{path} is not a token file")
        numbers = np.frombuffer(index, "<u8", blocks + 2 + 2 * docs).astype(np.int64)
        self._offsets, self.starts = numbers[:blocks + 1], numbers[blocks + 1:blocks + 2 + docs]
        nulls = np.frombuffer(index, np.uint8, docs, 8 * len(numbers)).astype(bool)
        self.doc_ids = pa.array(numbers[blocks + 2 + docs:], pa.int64(), mask=nulls)

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids of documents ``first`` up to, not including, ``last``, end to end."""
        start, end = int(self.starts[first]), int(self.starts[last])
        if start == end:
            return np.empty(0, np.uint32)
        a, b = start // self.block_ids, (end - 1) // self.block_ids + 1
        data = self._file.read_at(int(self._offsets[b] - self._offsets[a]), int(self._offsets[a]))
        known = min(int(self.starts[-1]), b * self.block_ids) - a * self.block_ids
        # Blocks end on whole bytes: only a file's last one holds fewer ids than the rest.
        return unpack(data, self.bits, known)[start - a * self.block_ids:end - a * self.block_ids]

    def close(self) -> None:
        self._file.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, vocabulary_size: int, end_id: int) -> DataFrame:
    """Tokenises ``docs`` (doc_id, text) into files under ``folder``, in document order.

    Returns the written files: path, n_docs, n_ids and start, the number of
    ids in the files before. The list is stored under ``folder`` as well.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, partition, rows, writer = library_encoder(tokenizer.value), TaskContext.get().partitionId(), [], None
        for batch in batches:
            for start, end in text_slices(batch["text"]):
                writer = writer or TokenFileWriter(folder, vocabulary_size)
                writer.add(batch["doc_id"][start:end], *with_end_token(*encode(batch["text"][start:end]), end_id))
                if writer.n_ids >= FILE_IDS:
                    rows.append((writer.path, writer.close(), writer.n_ids))
                    writer = None
        if writer:
            rows.append((writer.path, writer.close(), writer.n_ids))
        yield pa.RecordBatch.from_pylist(
            [{"partition": partition, "place": i, "path": p, "n_docs": d, "n_ids": n} for i, (p, d, n) in enumerate(rows)],
            pa.schema([("partition", pa.int32()), ("place", pa.int32()), ("path", pa.string()),
                       ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("_h"))
    ordered = ordered.repartitionByRange("doc_id", "_h").sortWithinPartitions("doc_id", "_h").drop("_h")
    written = ordered.mapInArrow(write, "partition int, place int, path string, n_docs long, n_ids long")
    written.write.parquet(f"{folder}/files")
    before = Window.orderBy("partition", "place").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/files").select(
        "path", "n_docs", "n_ids", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))


def read_token_files(written: DataFrame, rows: Callable[[TokenFile, int], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``rows`` of every file (given the file and the ids before it), one task a file."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                token_file = TokenFile(path)
                yield from rows(token_file, start)
                token_file.close()

    return written.select("path", "start").repartition(max(1, written.count())).mapInArrow(read, schema)


DIGESTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def digests(token_file: TokenFile, before: int) -> Iterator[pa.RecordBatch]:
    """Per document: its place among all ids, its length and the CRC-32 of its ids as little-endian u32."""
    starts, first = token_file.starts, 0
    while first < len(starts) - 1:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + (1 << 20), side="right")) - 1)
        ids = memoryview(token_file.ids(first, last).astype("<u4").tobytes())
        ends = ((starts[first:last + 1] - starts[first]) * 4).tolist()
        yield pa.RecordBatch.from_arrays(
            [token_file.doc_ids[first:last], pa.array(starts[first:last] + before), pa.array(np.diff(starts[first:last + 1])),
             pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"])
        first = last
