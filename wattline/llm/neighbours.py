"""Approximate nearest neighbours by a permutation index.

A bounded sample of the vectors serves as pivots. Every vector is described by
its nearest pivots in order, and posted, with its rank for each, in those
pivots' inverted files. A query walks the files of its own nearest pivots; what
two lists of pivots have in common gives their footrule distance, and the
closest rows are ranked anew by the exact inner product.

Equal vectors are one row of the index, which lists their smallest ids: however
many copies a vector has, they take up one pivot and one place of those ranked
anew.

Rows are dealt into blocks of bounded size. Each block has its own inverted
files and meets each block of queries in one task; a query's result is the best
of all blocks. The share of a block that is ranked anew does not depend on how
many blocks there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.session import work_root

#: Pivots, and how many of them describe a vector.
PIVOTS, DESCRIBING = 128, 64

#: Rows of a block, and queries that meet it at once.
BLOCK_ROWS, BLOCK_QUERIES = 8192, 2048

#: Rows ranked by the exact measure: so many of each block, and this share of it besides.
RERANKED, RERANKED_SHARE = 400, 0.12


def _ranks(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each vector's nearest pivots in order; ties go to the earlier pivot."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :DESCRIBING]


class InvertedFiles:
    """A block of distinct vectors, posted under its nearest pivots; vector i has the ids from ``starts[i]`` to ``starts[i + 1]``."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, vectors: np.ndarray, pivots: np.ndarray):
        order = np.argsort(ids[starts[:-1]], kind="stable")
        self.ids, self.vectors = ids, vectors[order]
        self._starts, self._sizes = starts[:-1][order], np.diff(starts)[order]
        near = _ranks(self.vectors, pivots)
        by_pivot = np.argsort(near, axis=None, kind="stable")
        bounds = np.searchsorted(near.ravel()[by_pivot], np.arange(len(pivots) + 1))
        rows, ranks = np.divmod(by_pivot, near.shape[1])
        self._files = [(rows[a:b], ranks[a:b]) for a, b in zip(bounds, bounds[1:])]

    def search(self, query_id: int, query: np.ndarray, near: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and inner products of the ``k`` best rows found, without the query's own."""
        # Footrule distance is a constant less twice this sum over the pivots in both lists.
        common = np.zeros(len(self.vectors), np.int64)
        for rank, pivot in enumerate(near.tolist()):
            rows, ranks = self._files[pivot]
            common[rows] += len(near) - np.maximum(ranks, rank)
        common = -common * len(common) + np.arange(len(common))  # ties go to the smaller id
        # The query's own vector may be among those found, so there is one place more for it.
        size = min(len(common), 1 + RERANKED + int(RERANKED_SHARE * len(common)))
        found = np.sort(np.argpartition(common, size - 1)[:size])
        scores = (self.vectors[found].astype(np.float64) * query.astype(np.float64)).sum(axis=1)
        best = np.argsort(-scores, kind="stable")[:k + 1]
        sizes, starts = self._sizes[found[best]], self._starts[found[best]]
        ids = self.ids[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
        scores = np.repeat(scores[best], sizes)
        order = np.lexsort((ids, -scores))
        order = order[ids[order] != query_id][:k]
        return ids[order], scores[order]


def usable(vectors: DataFrame) -> DataFrame:
    """The rows of (vec_id, embedding) that take part.

    Vectors that are null, empty or zero, or hold null or non-finite
    components, don't. Of rows that repeat an id, the least vector counts.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
        .filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
        .groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )


def distinct_vectors(rows: DataFrame, most: int) -> DataFrame:
    """Each distinct embedding of ``rows`` once: vec_id, its smallest id, and ids, its ``most`` smallest in order."""
    # The hash spares the sort most comparisons of whole vectors.
    same = Window.partitionBy("hash", "embedding").orderBy("vec_id")
    few = rows.withColumn("hash", F.xxhash64("embedding")).withColumn("n", F.row_number().over(same)).filter(F.col("n") <= most)
    ids = F.collect_list("vec_id").over(same.rowsBetween(0, most - 1))
    return few.withColumn("ids", ids).filter("n = 1").select("vec_id", "ids", "embedding")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each row of ``queries``, the ``k`` rows of ``vectors`` with the largest inner products, as found.

    Both have vec_id and embedding, all of one dimension. Returns query_id,
    rank from 1, vec_id and score; equal scores go to the smaller vec_id, and
    a query never finds its own id. Empty tables give no rows.
    """
    work_root(vectors.sparkSession)
    # An id more than asked for, as the query's own may be among them.
    rows, asked = distinct_vectors(usable(vectors), k + 1).checkpoint(), usable(queries)
    pivots = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toArrow()["embedding"].combine_chunks()
    shape = lambda column: column.flatten().to_numpy().reshape(len(column), -1)
    pivots = shape(pivots) if len(pivots) else np.zeros((0, 1))
    blocks, asked_blocks = -(-rows.count() // BLOCK_ROWS) or 1, -(-asked.count() // BLOCK_QUERIES) or 1

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if len(left) and len(right):
            ids = left["ids"].combine_chunks()
            starts = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())])
            files = InvertedFiles(ids.flatten().to_numpy(), starts, shape(left["embedding"].combine_chunks()), pivots)
            sought = shape(right["embedding"].combine_chunks())
            for query_id, query, near in zip(right["vec_id"].to_pylist(), sought, _ranks(sought, pivots)):
                ids, scores = files.search(query_id, query, near, k)
                out.append(pa.table({"query_id": np.full(len(ids), query_id), "vec_id": ids, "score": scores}))
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        return pa.concat_tables([schema.empty_table(), *out])

    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = rows.select("*", dealt(blocks).alias("block"), every(asked_blocks).alias("asked"))
    right = asked.select("*", dealt(asked_blocks).alias("asked"), every(blocks).alias("block"))
    found = left.groupBy("block", "asked").cogroup(right.groupBy("block", "asked")).applyInArrow(
        search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
