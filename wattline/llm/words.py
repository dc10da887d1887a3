"""Words of many texts at once, as 64-bit hashes and places in the UTF-8 bytes.

Words are told apart by single ASCII bytes, which never lie inside another
character, so a batch of texts is one array of bytes and numpy finds, hashes
and compares all its words without taking it apart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattline.llm.encoding import take_runs

#: White space between words: space, tab, line breaks, vertical tab and form feed.
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of each pair of hashes; the order counts."""
    h = (a ^ (a >> np.uint64(31))) * np.uint64(0xFF51AFD7ED558CCD) + b * np.uint64(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> np.uint64(29))


@dataclass
class Words:
    """The words of texts that lie end to end in ``data``, in order: where they start and end, and whose they are."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray

    def strings(self, which: np.ndarray) -> pa.Array:
        """The words at these places."""
        length = (self.end - self.start)[which]
        ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int64)
        found = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(which), [None, pa.py_buffer(ends), pa.py_buffer(take_runs(self.data, self.start[which], length))])
        return found.cast(pa.large_string()).cast(pa.string())


def split_words(texts: pa.Array, gaps: bytes = WHITE_SPACE, lower: bool = False) -> Words:
    """Finds the longest runs of bytes that are not ``gaps``; ``lower`` turns A-Z into a-z first. Null texts are empty."""
    texts = pc.fill_null(texts, "").cast(pa.binary())
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    # A gap after each text keeps its last word apart from the next text; eight more let hashes read beyond the end.
    joined = gaps[:1].join([*texts.to_pylist(), gaps[:1] * 16])
    data = np.frombuffer(joined[:len(joined) // 8 * 8], np.uint8)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    inside = np.ones(256, bool)
    inside[list(gaps)] = False
    edges = np.flatnonzero(np.diff(inside[data], prepend=False))
    start, end = edges[::2], edges[1::2]
    text = np.repeat(np.arange(len(sizes)), np.diff(np.searchsorted(start, np.concatenate([[0], np.cumsum(sizes + 1)]))))
    return Words(data, start, end, text, _hashes(data, start, end - start))


def _hashes(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A hash of each word, eight bytes at a time."""
    blocks = data.view(np.uint64)
    hashes, open_, at = length.astype(np.uint64), np.arange(len(start)), start
    left = length
    while len(open_):
        shift = ((at & 7) * 8).astype(np.uint64)
        eight = (blocks[at >> 3] >> shift) | ((blocks[np.minimum((at >> 3) + 1, len(blocks) - 1)] << np.uint64(1)) << (np.uint64(63) - shift))
        over = (np.maximum(8 - left, 0) * 8).astype(np.uint64)
        hashes[open_] = mixed((eight << over) >> over, hashes[open_])
        more = left > 8
        open_, at, left = open_[more], at[more] + 8, left[more] - 8
    return hashes
