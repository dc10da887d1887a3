"""Toxicity by a chain of linear classifiers.

The categories have an order. Each has a logistic regression on the words of
the text and on the probabilities of the categories before it. Those
probabilities are made out of fold for training: a row's value comes from a
model that never saw the row, as it will for new texts.

Words are lower-cased runs of letters; each counts with its beginnings too, so
that inflected and compound forms share evidence. They are hashed to a fixed
number of features, present or absent. Learning takes a bounded sample of
labelled texts and runs where it is called; scoring runs in the tasks that
read the texts, and no row moves.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from wattline.llm.encoding import PieceEncoder, held_encoder, text_slices

FEATURES = 1 << 18

#: Lengths of the word beginnings that count as features.
BEGINNINGS = (3, 5)

#: Labelled texts to learn from, at most: those whose ids hash lowest.
TRAINING_ROWS = 6_000

FOLDS = 3

#: The log-odds of every text where no text is labelled: nothing is toxic.
NOTHING_LEARNT = -30.0

#: A text is toxic at this probability of the last category or more.
TOXIC_FROM = 0.35

_WORD = re.compile(r"[^\W\d_]+")


def _hashed(piece: str) -> list[int]:
    words = _WORD.findall(piece.lower())
    terms = words + [w[:n] + "-" for w in words for n in BEGINNINGS if len(w) > n]
    return [zlib.crc32(t.encode()) % FEATURES for t in terms]


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of all texts, one text after another, and how many each has."""
    encoder = held_encoder("word features", lambda: PieceEncoder(lambda pieces: [_hashed(p) for p in pieces]))
    ids, counts = encoder(texts)
    pairs = np.unique(np.repeat(np.arange(len(counts)), counts) * FEATURES + ids)
    return pairs % FEATURES, np.bincount(pairs // FEATURES, minlength=len(counts))


@dataclass
class LinearModel:
    """Logistic regression on present features and a few dense columns."""

    weights: np.ndarray
    dense: np.ndarray
    bias: float

    def probability(self, ids: np.ndarray, counts: np.ndarray, more: np.ndarray) -> np.ndarray:
        rows = np.repeat(np.arange(len(counts)), counts)
        scores = np.bincount(rows, self.weights[ids], len(counts)) + more @ self.dense + self.bias
        return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


def fit_linear(ids: np.ndarray, counts: np.ndarray, more: np.ndarray, labels: np.ndarray,
               steps: int = 240, rate: float = 0.25, penalty: float = 5e-4, least_texts: int = 8) -> LinearModel:
    """Whole-batch gradient steps, scaled per weight by the gradients so far.

    The absolute penalty sets the weights of chance words to zero; features
    found in fewer than ``least_texts`` texts are left out.
    """
    rows = np.repeat(np.arange(len(counts)), counts)
    common = np.bincount(ids, minlength=FEATURES)[ids] >= least_texts
    rows, (used, ids) = rows[common], np.unique(ids[common], return_inverse=True)
    width, total = len(used), max(1, len(labels))
    weights = np.zeros(width + more.shape[1] + 1)
    # From the share of positive texts on, so that a text without known words keeps about this probability.
    share = (labels.sum() + 1) / (len(labels) + 2)
    weights[-1] = np.log(share / (1 - share)) if len(labels) else NOTHING_LEARNT
    seen = np.full(len(weights), 1e-8)
    for _ in range(steps):
        scores = np.bincount(rows, weights[ids], len(counts)) + more @ weights[width:-1] + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(scores, -30, 30))) - labels) / total
        slope = np.concatenate([np.bincount(ids, error[rows], width), error @ more, [error.sum()]])
        seen += slope**2
        step = rate / np.sqrt(seen)
        weights -= step * slope
        weights[:-1] = np.sign(weights[:-1]) * np.maximum(np.abs(weights[:-1]) - step[:-1] * penalty, 0)
    whole = np.zeros(FEATURES)
    whole[used] = weights[:width]
    return LinearModel(whole, weights[width:-1], float(weights[-1]))


@dataclass
class ToxicityChain:
    """One model per category, in the order in which they feed each other."""

    categories: list[str]
    models: list[LinearModel]

    def probabilities(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """A row per text and a column per category."""
        found = np.empty((len(counts), 0))
        for model in self.models:
            found = np.column_stack([found, model.probability(ids, counts, found)])
        return found

    def score(self, docs: DataFrame) -> DataFrame:
        """``row``, each row of ``docs`` (text, any others) as a struct, with a probability ``p_<category>`` each.

        A null text counts as empty and has the probabilities of a text
        without words.
        """
        chain = docs.sparkSession.sparkContext.broadcast(self)
        names = [f"p_{c}" for c in self.categories]

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, end in text_slices(batch["text"]):
                    found = chain.value.probabilities(*features(batch["text"][start:end]))
                    yield pa.RecordBatch.from_arrays([batch["row"][start:end], *map(pa.array, found.T)], ["row", *names])

        rows = docs.select(F.struct("*").alias("row"), "text")
        schema = StructType([rows.schema["row"], *(StructField(n, DoubleType()) for n in names)])
        return rows.mapInArrow(score, schema)


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str]) -> ToxicityChain:
    """Learns the chain from ``docs`` (doc_id, text) and ``labels`` (doc_id and a 0/1 column per category).

    Rows with a null id or label are left out; a repeated id has a category
    if any of its rows does. At most ``TRAINING_ROWS`` ids are used, so their
    labels can be sent to every task and their features to the caller.
    Without labelled texts every probability is about zero.
    """
    known = (
        labels.dropna(subset=["doc_id", *categories]).groupBy("doc_id")
        .agg(*[F.max(c).cast("double").alias(c) for c in categories])
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch["text"]):
                ids, counts = features(batch["text"][start:end])
                bounds = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c][start:end] for c in ("doc_id", *categories)), pa.ListArray.from_arrays(bounds, pa.array(ids, pa.int32()))],
                    ["doc_id", *categories, "ids"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(known), "doc_id")
    schema = "doc_id long, " + "".join(f"`{c}` double, " for c in categories) + "ids array<int>"
    rows = texts.select("doc_id", "text", *categories).mapInArrow(describe, schema).toArrow().combine_chunks().sort_by("doc_id")
    ids = rows["ids"].combine_chunks()
    counts, ids = ids.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64), ids.flatten().to_numpy()
    fold = np.array([zlib.crc32(str(i).encode()) % FOLDS for i in rows["doc_id"].to_pylist()], int)
    owner = np.repeat(np.arange(len(counts)), counts)
    models, earlier = [], np.empty((len(counts), 0))
    for category in categories:
        truth = rows[category].to_numpy()
        models.append(fit_linear(ids, counts, earlier, truth))
        if len(models) < len(categories):
            unseen = np.zeros(len(counts))
            for k in range(FOLDS):
                out = fold == k
                model = fit_linear(ids[~out[owner]], counts[~out], earlier[~out], truth[~out])
                unseen[out] = model.probability(ids[out[owner]], counts[out], earlier[out])
            earlier = np.column_stack([earlier, unseen])
    return ToxicityChain(list(categories), models)


def keep_civil(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """The rows of ``docs`` whose last category is less likely than ``TOXIC_FROM``, unchanged."""
    return chain.score(docs).filter(F.col(f"p_{chain.categories[-1]}") < TOXIC_FROM).select("row.*")
