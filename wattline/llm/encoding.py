"""Tokenising whole texts by their distinct pieces.

Prose repeats its words, so each task splits texts where no tokenizer rule
looks across (before a space or line break that follows a character other
than white space, and between a letter and a punctuation mark), encodes every
distinct piece once and copies the ids into place with numpy. The ids equal those of encoding each text as a whole, for
tokenizers that part words from white space and punctuation before merging,
as byte-level models and models that drop white space do.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Pieces a worker remembers; beyond them it forgets those that came up least, half of them at least.
REMEMBERED_PIECES = 300_000

#: Pieces given to a tokenizer at once: what it returns takes far more memory than the ids.
ENCODED_PIECES = 4096

#: Text handled at once, in bytes.
SLICE_BYTES = 2 << 20

#: Bytes that may start a piece, by what must come before them: a letter (1), or anything but white space (2).
_STARTS = np.zeros(256, np.uint8)
_STARTS[list(b".,;:!?")], _STARTS[list(b" \n")] = 1, 2


def _before(c: str) -> int:
    """What ``c`` is to a piece that starts after it, as bits of ``_STARTS``.

    Some letters become a letter and a mark when a tokenizer composes text and turns it into lower case.
    The mark would join punctuation after it, so they don't count as letters.
    """
    letter = c.isalpha() and unicodedata.category(unicodedata.normalize("NFC", c).lower()[-1])[0] != "M"
    return letter + 2 * (not c.isspace())


_BEFORE = np.fromiter(map(_before, map(chr, range(1 << 16))), np.uint8, 1 << 16)

#: Stands for characters beyond the first 65,536: neither white space nor taken for a letter.
_OTHER = 0xE000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer's JSON file, from ``folder`` or the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def take_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[s:s + n]`` for each start and length, one after another."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.arange(ends[-1]) - np.repeat(ends - lengths - starts, lengths)]


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``most`` bytes of text each; a longer text stands alone."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + most, side="right")))
        yield start, end
        start = end


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts, one after another, and the place of each text's first piece, with their number at the end."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data, bounds = np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]
    kinds = _STARTS[data]
    at = np.flatnonzero(kinds)
    at = at[at > 0]
    before = data[at - 1].astype(np.int32)
    wide = np.flatnonzero(before >= 0x80)
    last, middle, first = (data[np.maximum(at[wide] - n, 0)].astype(np.int32) for n in (1, 2, 3))
    before[wide] = np.where(middle >= 0xC0, (middle & 0x1F) << 6 | last & 0x3F,
                            np.where(first >= 0xE0, (first & 0x0F) << 12 | (middle & 0x3F) << 6 | last & 0x3F, _OTHER))
    starts = np.zeros(len(data) + 1, bool)
    starts[at[_BEFORE[before] & kinds[at] != 0]] = True
    starts[bounds] = True
    starts = np.flatnonzero(starts)
    pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
    return pieces, np.searchsorted(starts, bounds)


class PieceEncoder:
    """Encodes texts with ``encode``, a function from many pieces to the ids of each."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self._encode = encode
        self._known = pa.array([], pa.large_string())
        self._ids = np.empty(0, np.uint32)
        self._starts = np.zeros(1, np.int64)
        self._uses = np.empty(0, np.int64)

    def _forget(self) -> None:
        """Keeps the pieces that came up most, and only those that came up more than once."""
        least = max(2, int(np.partition(self._uses, -(REMEMBERED_PIECES // 2))[-(REMEMBERED_PIECES // 2)]) + 1)
        kept = self._uses >= least
        lengths = np.diff(self._starts)[kept]
        self._ids = take_runs(self._ids, self._starts[:-1][kept], lengths)
        self._starts = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        self._known = self._known.filter(pa.array(kept))
        self._uses = self._uses[kept] // 2

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """Where the ids of different pieces are; those not remembered are encoded first."""
        if len(self._known) > REMEMBERED_PIECES:
            self._forget()
        places = pc.fill_null(pc.index_in(pieces, value_set=self._known), -1).to_numpy().astype(np.int64)
        unknown = places < 0
        if unknown.any():
            new = pieces.filter(pa.array(unknown))
            found = self._encode(new.to_pylist())
            places[unknown] = len(self._known) + np.arange(len(new))
            self._known = pa.concat_arrays([self._known, new])
            flat = np.fromiter(chain.from_iterable(found), np.uint32)
            ends = self._starts[-1] + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
            self._ids, self._starts = np.concatenate([self._ids, flat]), np.concatenate([self._starts, ends])
            self._uses = np.concatenate([self._uses, np.zeros(len(new), np.int64)])
        self._uses[places] += 1
        return places

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many each text has. A null text has none."""
        pieces, firsts = _split(texts)
        pieces = pieces.dictionary_encode()
        places = self._places(pieces.dictionary)[pieces.indices.to_numpy()]
        starts = self._starts[places]
        lengths = self._starts[places + 1] - starts
        until = np.concatenate([[0], np.cumsum(lengths)])
        return take_runs(self._ids, starts, lengths), np.diff(until[firsts])


_held: dict[str, PieceEncoder] = {}


def held_encoder(key: str, make: Callable[[], PieceEncoder]) -> PieceEncoder:
    """This worker's encoder for ``key``, made when it is first asked for.

    It takes the place of the one before: a worker that goes from one job to
    the next remembers the pieces of one encoder, not of all.
    """
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]


def library_encoder(tokenizer_json: str) -> PieceEncoder:
    """This worker's encoder for a tokenizers file, without special tokens, truncation or padding."""

    def make() -> PieceEncoder:
        # Spark runs a task on every core already; threads of the tokenizer's own would cost more time than they save.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(pieces: list[str]) -> list[list[int]]:
            parts = (pieces[i:i + ENCODED_PIECES] for i in range(0, len(pieces), ENCODED_PIECES))
            return [e.ids for part in parts for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)]

        return PieceEncoder(encode)

    return held_encoder(tokenizer_json, make)


def with_end_token(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same documents, each followed by ``end_id``."""
    return np.insert(ids, np.cumsum(counts), end_id), counts + 1
