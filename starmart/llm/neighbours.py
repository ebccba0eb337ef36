"""Nearest neighbours by a forest of sorted hash strings.

The vectors are dealt over shards.  In each shard every tree sorts the vectors by
a string of 48 hash bits, each the side of a random plane.  A query goes down
each tree to the longest prefix that it shares with a vector, then up all trees
at once, one bit at a time, until their subtrees hold enough candidates, whose
inner products are computed exactly.  Each shard gives its nearest; the nearest
of those are the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.vectors import matrix, usable_vectors

BITS = 48
TREES = 12
# Candidates of all trees together, as a multiple of the shard's vectors.
ENOUGH = 2.0
# Vectors of a shard at most, on average; small tables are dealt over a few shards for more tasks.
SHARD_VECTORS, LEAST_SHARDS = 200_000, 12


class HashForest:
    """Sorted arrays of hash strings over the vectors of one shard.

    Vectors are lengthened by one component to equal norms, so that the largest
    inner product is also the smallest angle.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int = TREES, enough: float = ENOUGH, seed: int = 0) -> None:
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1] + 1, BITS))
        long = np.column_stack([self.vectors, np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))])
        strings = self._strings(long)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.strings = np.take_along_axis(strings, self.order, axis=1)
        self.enough = enough * len(ids)

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        weights = 1 << np.arange(BITS - 1, -1, -1)
        return np.stack([((vectors @ p) > 0) @ weights for p in self.planes])

    def _subtrees(self, strings: np.ndarray, free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per tree and query the run of strings that agree with the query but for its last ``free`` bits."""
        low = strings >> free << free
        high = low + (np.int64(1) << free) - 1
        pairs = [(np.searchsorted(s, a), np.searchsorted(s, b, "right")) for s, a, b in zip(self.strings, low, high, strict=True)]
        return np.stack([p[0] for p in pairs]), np.stack([p[1] for p in pairs])

    def nearest(self, queries: np.ndarray, k: int, own: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per query the ids and scores of the nearest candidates found, ``own`` left out, ties to smaller ids."""
        strings = self._strings(np.column_stack([queries, np.zeros(len(queries))]))
        # The query's own rows are no candidates; one tree alone must hold k others, or all that there are.
        mine = np.searchsorted(self.ids, own, "right") - np.searchsorted(self.ids, own)
        least = np.minimum(k, len(self.ids) - mine)
        # Subtrees only grow on the way up, so halving finds the level where the climb ends.
        low, high = np.zeros(len(queries), np.int64), np.full(len(queries), BITS, np.int64)
        while (low < high).any():
            middle = (low + high) // 2
            first, last = self._subtrees(strings, middle)
            others = last - first - mine
            reached = (others.sum(axis=0) >= self.enough) & (others.max(axis=0) >= least)
            high, low = np.where(reached, middle, high), np.where(reached, low, np.minimum(middle + 1, high))
        first, last = self._subtrees(strings, high)
        for q, (vector, name) in enumerate(zip(queries, own, strict=True)):
            chosen = np.zeros(len(self.ids), bool)
            for order, a, b in zip(self.order, first[:, q], last[:, q], strict=True):
                chosen[order[a:b]] = True
            chosen &= self.ids != name
            place = np.flatnonzero(chosen)
            rough = self.vectors[place] @ vector
            if len(place) > k:
                # Rounding may part equal products; all that could be among the nearest are computed alike below.
                least = np.partition(rough, len(rough) - k)[len(rough) - k]
                place = place[rough >= least - 1e-9 * max(1.0, abs(least))]
            score = (self.vectors[place] * vector).sum(axis=1)
            best = np.lexsort((self.ids[place], -score))[:k]
            yield self.ids[place[best]], score[best]


def nearest_neighbours(table: DataFrame, is_query: str, k: int = 20, trees: int = TREES, enough: float = ENOUGH) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` nearest vectors found for each query.

    ``is_query`` is an SQL condition on vec_id; candidates are all usable vectors
    of the query's length (see ``usable_vectors``) but the query's own.  Nearest is the largest inner
    product in double precision, ties go to the smaller vec_id.  A row that repeats
    a vec_id is one more candidate.  With fewer candidates than ``k`` all are
    returned, with none the query has no row.  Every query visits every shard, in
    streams: a task holds one shard and one batch of queries at a time.
    """
    return reduce(DataFrame.unionByName, (_nearest(vectors, is_query, k, trees, enough) for vectors in usable_vectors(table)))


def _nearest(vectors: DataFrame, is_query: str, k: int, trees: int, enough: float) -> DataFrame:
    shards = max(LEAST_SHARDS, -(-vectors.count() // SHARD_VECTORS))
    stored = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("query"), "vec_id", "embedding")
    asked = vectors.where(is_query).select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("query"), "vec_id", "embedding")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, forest = None, [], None
        for batch in batches:
            where = batch["shard"].to_numpy()
            asks = batch["query"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((where[1:] != where[:-1]) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(where)], strict=True):
                part = batch.slice(a, b - a)
                if where[a] != shard:
                    shard, held, forest = where[a], [], None
                if not asks[a]:
                    held.append(part)
                    continue
                if forest is None and held:
                    stock = pa.Table.from_batches(held)
                    forest, held = HashForest(stock["vec_id"].to_numpy(), matrix(stock["embedding"]), trees, enough), []
                if forest is None:
                    continue
                names = part["vec_id"].to_numpy()
                found = list(forest.nearest(matrix(part["embedding"]), k, names))
                sizes = [len(x) for x, _ in found]
                columns = [np.repeat(names, sizes), np.concatenate([x for x, _ in found]), np.concatenate([s for _, s in found])]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    dealt = stored.unionByName(asked).repartition(shards, "shard").sortWithinPartitions("shard", "query")
    found = dealt.mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")).alias("rank")
    return found.select("query_id", rank, "vec_id", "score").where(F.col("rank") <= k)
