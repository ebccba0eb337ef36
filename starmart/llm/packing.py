"""Packing documents into training sequences of bounded length.

Best-two-fit: a sequence is filled greedily with the largest pieces that fit.
If room is left, its smallest piece is replaced by the two unpacked pieces that
fill the widened gap most tightly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.staging import stage
from starmart.llm.tokens import encoded

SEQUENCE_TOKENS = 1024
# Pieces that one task packs together, on average; each such group may leave one sequence part empty.
GROUP_PIECES = 100_000


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode whole texts, closed by ``end_id``, and cut those longer than ``capacity``.

    A cut document has pieces of ``capacity`` ids, but for the first, which takes
    the remainder.  Returns doc_id, piece, start, length and ids_crc32 (of the ids
    as little-endian unsigned 32-bit integers).  A null text counts as empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, ids in zip(batch["doc_id"].to_pylist(), encoded((x.as_py() for x in batch["text"]), tokenizer, end_id), strict=True):
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                rows += [(name, k, max(0, e - capacity), e - max(0, e - capacity), zlib.crc32(ids[max(0, e - capacity) : e])) for k, e in enumerate(ends)]
            if not rows:
                continue
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (from 0) and the offset in it of each piece.

    Pieces of one length are alike, so the unpacked ones are kept as a count per
    length, with a bit set for each length that is left.
    """
    order = np.argsort(lengths, kind="stable")
    left = np.bincount(lengths, minlength=capacity + 1).tolist()
    first = np.searchsorted(lengths[order], np.arange(capacity + 2)).tolist()
    taken, bits = first[:], sum(1 << n for n in range(1, capacity + 1) if left[n])
    below = [(1 << (n + 1)) - 1 for n in range(capacity + 1)]

    def take(n: int, sign: int = -1) -> None:
        nonlocal bits
        left[n] += sign
        bits = bits | 1 << n if left[n] else bits & ~(1 << n)

    sequence, offset, number = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    while bits:
        chosen, room = [], capacity
        while room and (n := (bits & below[room]).bit_length() - 1) > 0:
            chosen.append(n)
            room -= n
            take(n)
        if room and len(chosen) > 1:
            small = chosen.pop()
            take(small, 1)
            gap, best = room + small, (small, 0)
            a = (bits & below[gap - 1]).bit_length() - 1
            while a > 0 and 2 * a > best[0] + best[1] and sum(best) < gap:
                b = (bits & below[min(a, gap - a)]).bit_length() - 1
                if b == a and left[a] < 2:
                    b = (bits & below[a - 1]).bit_length() - 1
                if b > 0 and a + b > sum(best):
                    best = (a, b)
                a = (bits & below[a - 1]).bit_length() - 1
            for n in best:
                if n:
                    chosen.append(n)
                    take(n)
        at = 0
        for n in chosen:
            place = order[taken[n]]
            taken[n] += 1
            sequence[place], offset[place] = number, at
            at += n
        number += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, which needs doc_id, piece and length (1 to ``capacity``).

    Pieces are dealt at random into groups of bounded size and packed group by
    group.  sequence_id is unique but not gapless; offsets in a sequence are
    gapless from 0.  Repeated rows are packed as often as they occur.
    """
    pieces = stage(pieces, "pieces")
    groups = max(1, -(-pieces.count() // group_pieces))
    full = pieces.where(F.col("length") == capacity)
    rest = pieces.where(F.col("length") < capacity).withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("long"))
    out = "struct<" + ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in pieces.schema) + ",sequence_id:bigint,offset:bigint>"

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_two_fit(rows["length"].to_numpy(np.int64), capacity)
        return rows.assign(sequence_id=-1 - (sequence * groups + rows["_group"].to_numpy()), offset=offset).drop(columns="_group")

    packed = rest.groupBy("_group").applyInPandas(pack, out)
    return packed.unionByName(full.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long")))


def packed_ids(docs: DataFrame, layout: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """One row per sequence of ``layout`` with its ids, for documents with unique doc_ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [x.astype(np.int32) for x in encoded((t.as_py() for t in batch["text"]), tokenizer, end_id)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "all_ids"])

    whole = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, all_ids array<int>")
    parts = layout.join(whole, "doc_id").select("sequence_id", "offset", F.expr("slice(all_ids, int(start) + 1, int(length))").alias("ids"))
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return parts.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda p: p["ids"])).alias("ids"))
