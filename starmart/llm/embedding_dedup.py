"""Near-duplicate embeddings by Euclidean p-stable hashing.

A hash of a vector is the number of the step, of fixed width, that its normalised
form reaches on a random line.  A table joins several hashes to one bucket key.
Vectors that share a bucket in any table are compared by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.buckets import close_pairs, deal_buckets, join_labels, whole_cells
from starmart.llm.components import connected_components
from starmart.llm.staging import stage
from starmart.llm.vectors import matrix, usable_vectors

# With these, vectors of cosine 0.955 meet in at least one table in 99.5 % of cases, of 0.97 in 99.97 %.
TABLES, HASHES, STEP = 40, 12, 1.5
LEAST_COSINE = 0.95
_PAIRS = 40_000


class StableHashes:
    """The bucket keys of normalised vectors in all tables."""

    def __init__(self, length: int, tables: int = TABLES, hashes: int = HASHES, step: float = STEP, seed: int = 0) -> None:
        random = np.random.default_rng(seed)
        self.lines = random.standard_normal((length, tables * hashes)) / step
        self.shifts = random.random(tables * hashes)
        self.mixers = random.integers(0, 1 << 62, hashes) * 2 + 1
        self.tables = tables

    def keys(self, unit: np.ndarray) -> np.ndarray:
        """(vectors, tables) signed 64-bit keys; the last six bits are the number of the table."""
        steps = np.floor(unit @ self.lines + self.shifts).astype(np.int64).reshape(len(unit), self.tables, -1)
        return (steps * self.mixers).sum(axis=2) >> 6 << 6 | np.arange(self.tables)


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    vectors = vectors / np.where(largest, largest, 1)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _bucketed(classes: DataFrame, whole: bool) -> DataFrame:
    kind = classes.schema["embedding"].dataType.simpleString()
    schema = "bucket long" + f", member long, copies long, embedding {kind}" * whole

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 2_000):
                part = batch.slice(a, 2_000)
                unit = _unit(matrix(part["embedding"]))
                keys = StableHashes(unit.shape[1]).keys(unit)
                for key in keys.T:
                    yield pa.RecordBatch.from_arrays([pa.array(key), *(part[c] for c in ("member", "copies", "embedding") if whole)], names=["bucket", "member", "copies", "embedding"][: 1 + 3 * whole])

    return classes.select("member", "copies", "embedding").mapInArrow(spread, schema)


def _linked(cells: DataFrame, least_cosine: float) -> DataFrame:
    """Per cell and vector the copies of others that it links with, counted in the first table where they meet, and a vector of its component."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches, 50_000):
            cell, side, member, copies, number = (table[c].to_numpy() for c in ("cell", "side", "member", "copies", "number"))
            unit = _unit(matrix(table["embedding"]))
            hashes, label, links = StableHashes(unit.shape[1]), np.arange(len(cell)), np.zeros(len(cell), np.int64)

            def near(i: np.ndarray, j: np.ndarray) -> np.ndarray:
                parts = [np.einsum("ij,ij->i", unit[i[a : a + _PAIRS]], unit[j[a : a + _PAIRS]]) for a in range(0, len(i), _PAIRS)]
                return np.concatenate([np.zeros(0), *parts]) >= least_cosine

            for i, j in close_pairs(cell, side, near, lambda a, b: unit[a] @ unit[b].T >= least_cosine):
                join_labels(label, i, j)
                for a in range(0, len(i), _PAIRS):
                    x, y = i[a : a + _PAIRS], j[a : a + _PAIRS]
                    rows, place = np.unique(np.r_[x, y], return_inverse=True)
                    keys = hashes.keys(unit[rows])
                    equal = keys[place[: len(x)]] == keys[place[len(x) :]]
                    first = equal.argmax(axis=1) == number[x]
                    np.add.at(links, x[first], copies[y[first]])
                    np.add.at(links, y[first], copies[x[first]])
            told = np.flatnonzero((links > 0) | (label != np.arange(len(label))))
            yield pa.RecordBatch.from_arrays([pa.array(member[told]), pa.array(member[label[told]]), pa.array(links[told])], names=["a", "b", "links"])

    return cells.select("cell", "side", "number", "member", "copies", "embedding").mapInArrow(compare, "a long, b long, links long")


def near_duplicate_vectors(table: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``table``.

    Vectors link where their cosine in double precision is ``least_cosine`` or
    more; n_links counts the other vectors that are linked directly, component_id
    is the smallest vec_id that links reach, and the vector with that id is kept.
    Vectors of different lengths never link.  Vectors that cannot be compared (see ``usable_vectors``) link with nothing.
    Equal vectors are compared once and counted as often as they occur.  Rows
    without a vec_id are left out; an empty table gives no rows.
    """
    compared = reduce(DataFrame.unionByName, (_compared(usable, least_cosine) for usable in usable_vectors(table)))
    ids = table.select(F.col("vec_id").cast("long").alias("vec_id")).where("vec_id is not null")
    alone = ids.join(compared.select("vec_id"), "vec_id", "left_anti").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return compared.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _compared(usable: DataFrame, least_cosine: float) -> DataFrame:
    """vec_id, n_links and component_id of vectors of one length."""
    classes = stage(usable.groupBy("embedding").agg(F.min("vec_id").alias("member"), F.count("*").alias("copies")), "classes")
    rows = _bucketed(classes, True).withColumn("number", F.col("bucket").bitwiseAND(F.lit(63)).cast("int"))
    found = stage(_linked(deal_buckets(rows, _bucketed(classes, False)), least_cosine), "links")
    reached = connected_components(found)
    linked = found.groupBy("a").agg(F.sum("links").alias("links"))
    told = classes.join(linked, F.col("member") == F.col("a"), "left").join(reached, F.col("member") == F.col("node"), "left")
    told = stage(told.select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "member").alias("component_id")), "labels")
    return usable.join(told, "embedding").select("vec_id", "n_links", "component_id")
