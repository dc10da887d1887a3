"""Packing tokenised documents into training sequences without reordering them.

Documents follow one another as one stream of tokens, which is cut into
windows of at most ``capacity`` tokens. A window is padded to the capacity
unless its length is a power of two. Dynamic programming over the places where
a cut may fall chooses the cheapest cuts: it weighs padding against cutting
inside a document (after a sentence) and inside a sentence, and each window
has a small cost of its own so that short ones stay rare. For padded windows
the cheapest start within reach comes from a monotone queue, so the work is
linear in the number of places.
"""

from __future__ import annotations

import json
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from wattline.llm.encoding import library_encoder, text_slices, with_end_token

#: Costs in tokens of padding: of any window, of a cut after a sentence, of a cut elsewhere in a document.
WINDOW_COST, SENTENCE_CUT, INNER_CUT = 50, 2, 24

#: Tokens packed at once; the stream is cut between documents beyond so many.
STREAM_TOKENS = 1 << 20

#: A sentence without an end gets places for a cut at this distance, or that of a sequence if it is shorter.
INNER_STEP = 128

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def choose_cuts(places: np.ndarray, costs: np.ndarray, capacity: int) -> np.ndarray:
    """The cheapest cuts of a stream among ``places``.

    ``places`` ascend from 0 to the stream's length, at most ``capacity``
    apart; ``costs`` has what a cut at each costs. Both ends are always cut.
    """
    exact: list[list[int]] = [[] for _ in places]
    for k in range(capacity.bit_length()):
        if 1 << k <= capacity:
            wanted = places - (1 << k)
            found = np.searchsorted(places, wanted)
            for end in np.flatnonzero((wanted >= 0) & (places[found] == wanted)):
                exact[end].append(int(found[end]))
    at, extra = places.tolist(), costs.tolist()
    best, came = [0] * len(at), [0] * len(at)
    queue: deque[int] = deque()  # starts within reach, cheapest first by best + place
    for end in range(1, len(at)):
        place, last = at[end], end - 1
        key = best[last] + at[last]
        while queue and best[queue[-1]] + at[queue[-1]] >= key:
            queue.pop()
        queue.append(last)
        while place - at[queue[0]] > capacity:
            queue.popleft()
        start = queue[0]
        least = best[start] + capacity - (place - at[start])
        for other in exact[end]:
            if best[other] < least:
                least, start = best[other], other
        best[end], came[end] = least + extra[end] + WINDOW_COST, start
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(came[cuts[-1]])
    return places[cuts[::-1]]


def cut_places(counts: np.ndarray, ids: np.ndarray, ends_sentence: np.ndarray, step: int = INNER_STEP) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream of documents may be cut, and what each cut costs."""
    documents = np.concatenate([[0], np.cumsum(counts)])
    places = np.union1d(documents, np.flatnonzero(ends_sentence[ids]) + 1)
    gaps = np.diff(places)
    wide = np.flatnonzero(gaps > step)
    inner = [np.arange(places[i] + step, places[i + 1], step) for i in wide]
    every = np.union1d(places, np.concatenate([*inner, places[:0]]))
    costs = np.full(len(every), INNER_CUT)
    costs[np.searchsorted(every, places)] = SENTENCE_CUT
    costs[np.searchsorted(every, documents)] = 0
    return every, costs


def sentence_ends(tokenizer_json: str) -> np.ndarray:
    """For each id, whether its token ends a sentence or a line."""
    vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
    marks = np.zeros(max(vocabulary.values()) + 2, bool)
    marks[[i for t, i in vocabulary.items() if t.removesuffix("</w>").endswith((".", "!", "?", "Ċ", "。"))]] = True
    return marks


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = 1024, with_ids: bool = False) -> DataFrame:
    """Packs every text of ``docs`` (doc_id, text), each followed by ``end_id``, into sequences.

    Returns a row per piece of a document: where it starts in its document,
    its length and CRC-32, its document's tokens, its sequence and where it
    lies there; with ``with_ids`` its ids as well, as little-endian u32.
    Documents keep the order in which the table is read, within each input
    split. A null text counts as empty and is one end token; null ids and
    repeated rows are packed like any others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pieces(doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, ends: np.ndarray, first: int) -> tuple[pa.RecordBatch, int]:
        cuts = choose_cuts(*cut_places(counts, ids, ends, min(INNER_STEP, capacity)), capacity)
        documents = np.concatenate([[0], np.cumsum(counts)])
        bounds = np.union1d(cuts, documents)
        starts, lengths = bounds[:-1], np.diff(bounds)
        doc = np.searchsorted(documents, starts, side="right") - 1
        sequence = np.searchsorted(cuts, starts, side="right") - 1
        data, at = memoryview(ids.astype("<u4").tobytes()), (4 * bounds).tolist()
        columns = {
            "doc_id": doc_ids.take(pa.array(doc)), "start": starts - documents[doc], "length": lengths,
            "ids_crc32": pa.array([zlib.crc32(data[a:b]) for a, b in zip(at, at[1:])], pa.int64()),
            "doc_tokens": counts[doc], "sequence_id": sequence + first, "offset": starts - cuts[sequence],
        }
        if with_ids:
            columns["ids"] = pa.array([bytes(data[a:b]) for a, b in zip(at, at[1:])], pa.binary())
        return pa.RecordBatch.from_pydict(columns), first + len(cuts) - 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, ends = library_encoder(shared.value), sentence_ends(shared.value)
        sequence, held, size = TaskContext.get().partitionId() << 36, [], 0

        def packed() -> pa.RecordBatch:
            nonlocal sequence
            batch, sequence = pieces(pa.concat_arrays([h[0] for h in held]), np.concatenate([h[1] for h in held]),
                                     np.concatenate([h[2] for h in held]), ends, sequence)
            return batch

        for batch in batches:
            for start, end in text_slices(batch["text"]):
                ids, counts = with_end_token(*encode(batch["text"][start:end]), end_id)
                held.append((batch["doc_id"][start:end], ids, counts))
                size += len(ids)
                if size >= STREAM_TOKENS:
                    yield packed()
                    held, size = [], 0
        if held:
            yield packed()

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(pack, PIECES + ", ids binary" * with_ids)
