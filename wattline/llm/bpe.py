"""Byte-pair encoding by a tokenization automaton.

The automaton reads tokens: a path spells a text, and the one path that
spells it is the text's encoding. It starts with a single state and an arc
for every base symbol. Each merge ``u v -> uv``, in order of rank, is then
built in by a gadget: wherever an arc ``u`` is followed by an arc ``v``, the
state between them is replaced, for ``u``, by a copy without ``v``, and an arc
``uv`` leads past both.

All arcs with one label lead to one state, and a copy differs from its
original in one arc. So the table stores, per state, just the arcs taken out
and when; a look-up follows the copies back, and its answer is kept.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from wattline.llm.encoding import PieceEncoder, text_slices

#: Answers kept by an automaton before it starts afresh.
REMEMBERED_ARCS = 300_000


class MergeAutomaton:
    """Encodes single words; ``suffix`` marks the symbol that ends a word."""

    def __init__(self, ids: dict[str, int], merges: Iterable[tuple[str, str]], suffix: str = ""):
        self._removed: dict[tuple[str, str], int] = {}
        self._born: dict[str, int] = {}
        self._halves: dict[str, tuple[str, str]] = {}
        merges = list(merges)
        made = {u + v for u, v in merges}
        if len(made) < len(merges):
            raise ValueError("two merges make the same token")
        for step, (u, v) in enumerate(merges):
            if self._leads(u, v):  # else no path has u before v, and nothing is left to merge
                self._removed[u, v] = step
                self._born[u + v], self._halves[u + v] = step, (u, v)
        self._suffix = suffix
        self._arcs = {label: i for label, i in ids.items() if label not in made or label in self._born}
        self._longest = max((len(x.removesuffix(suffix) if suffix else x) for x in self._arcs), default=1)
        self._table: dict[tuple[str, str], bool] = {}

    def _leads(self, after: str, label: str) -> bool:
        """Whether the state that ``after`` leads to has an arc ``label``."""
        state, until = after, len(self._removed) + len(self._halves) + (1 << 40)
        while True:
            arc, later = label, 1 << 50
            while True:
                step = self._removed.get((state, arc))
                if step is not None and step < until and step <= later:
                    return False
                if arc not in self._halves:
                    break
                later, arc = self._born[arc], self._halves[arc][0]
            if state not in self._halves:
                return True
            # What uv leads to is what v led to when uv was made.
            until, state = self._born[state], self._halves[state][1]

    def _step(self, after: str | None, label: str) -> bool:
        if after is None:
            return True
        found = self._table.get((after, label))
        if found is None:
            if len(self._table) > REMEMBERED_ARCS:
                self._table.clear()
            found = self._table[after, label] = self._leads(after, label)
        return found

    def encode(self, word: str) -> list[int]:
        """The word's ids. A symbol outside the vocabulary is left out, as when no unknown token is set."""
        size, arcs = len(word), self._arcs
        came: list[int] = [0] * (size + 1)
        label: list[str | None] = [None] * (size + 1)
        for end in range(1, size + 1):
            tail = self._suffix if end == size else ""
            for start in range(max(0, end - self._longest), end):
                arc = word[start:end] + tail
                if arc in arcs and (start == 0 or label[start] is not None) and self._step(label[start], arc):
                    came[end], label[end] = start, arc
                    break
            else:
                known = [c for i, c in enumerate(word) if (c + self._suffix if i == size - 1 else c) in arcs]
                if len(known) == size:
                    raise ValueError(f"no path spells {word!r}")
                return self.encode("".join(known)) if known else []
        found = []
        while size:
            found.append(arcs[label[size]])
            size = came[size]
        return found[::-1]


class AutomatonTokenizer:
    """A tokenizers file (model BPE) whose words are encoded by the automaton.

    The file's own rules normalise texts and split them into words; special
    tokens written in a text keep their ids.
    """

    def __init__(self, tokenizer_json: str):
        whole, rules = json.loads(tokenizer_json), Tokenizer.from_str(tokenizer_json)
        model = whole["model"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self._automaton = MergeAutomaton(model["vocab"], merges, suffix)
        self._special = {t["content"]: t["id"] for t in whole["added_tokens"]}
        self._parts = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None
        self._normal = rules.normalizer.normalize_str if rules.normalizer else str
        self._words = rules.pre_tokenizer.pre_tokenize_str
        labels = {i: t for t, i in (model["vocab"] | self._special).items()}
        self.labels = pa.array([labels.get(i, "") for i in range(max(labels) + 1)])
        self.encode = PieceEncoder(lambda pieces: [self._piece(p) for p in pieces])
        self.byte_level = (whole["decoder"] or {}).get("type") == "ByteLevel"

    def _piece(self, text: str) -> list[int]:
        ids: list[int] = []
        for part in self._parts.split(text) if self._parts else [text]:
            if part in self._special:
                ids.append(self._special[part])
            elif part:
                for word, _ in self._words(self._normal(part)):
                    ids += self._automaton.encode(word)
        return ids

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The text of each document: its arcs' labels, with spaces between them if the file has no decoder."""
        labels = _join(self.labels.take(pa.array(ids)), counts, "" if self.byte_level else " ")
        if not self.byte_level:
            return labels
        return pa.array([bytes(map(_BYTES.__getitem__, t)).decode("utf-8", "replace") for t in labels.to_pylist()], pa.string())


def _byte_symbols() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, the rest from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


_BYTES = _byte_symbols()


def _join(parts: pa.Array, counts: np.ndarray, between: str) -> pa.Array:
    bounds = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(bounds, parts), between)


_tokenizers: dict[int, AutomatonTokenizer] = {}


def automaton_tokenizer(tokenizer_json: str) -> AutomatonTokenizer:
    """This worker's tokenizer for a file; the automaton is built once per worker."""
    return _tokenizers.get(hash(tokenizer_json)) or _tokenizers.setdefault(hash(tokenizer_json), AutomatonTokenizer(tokenizer_json))


def encode_documents(docs: DataFrame, tokenizer_json: str, digests: bool = False) -> DataFrame:
    """Encodes and decodes every text of ``docs`` (doc_id, text).

    Returns doc_id, n_tokens, ids and decoded; with ``digests``, instead of
    the last two, the SHA-256 of the decimal ids joined by spaces and of the
    decoded text. One row per input row, repeated rows and null ids included;
    a null text counts as empty and has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    sha = lambda texts: pa.array([hashlib.sha256(t.as_buffer()).hexdigest() for t in texts.cast(pa.binary())])
    kinds = "ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string"

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = automaton_tokenizer(shared.value)
        decimals = pa.array(range(len(tokenizer.labels))).cast(pa.string())
        for batch in batches:
            for start, end in text_slices(batch["text"]):
                ids, counts = tokenizer.encode(batch["text"][start:end])
                decoded = tokenizer.decode(ids, counts)
                if digests:
                    more = {"ids_sha256": sha(_join(decimals.take(pa.array(ids)), counts, " ")), "decoded_sha256": sha(decoded)}
                else:
                    bounds = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                    more = {"ids": pa.ListArray.from_arrays(bounds, pa.array(ids.astype(np.int32))), "decoded": decoded}
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"][start:end], "n_tokens": pa.array(counts, pa.int64())} | more)

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(code, f"doc_id long, n_tokens long, {kinds}")
