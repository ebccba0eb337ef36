"""Exact duplicate texts by exchanging Golomb-coded fingerprints.

Texts are stored in blocks that stay where they were written.  Every block sends
the sorted fingerprints of its texts to their owners, as Golomb codes of the gaps
between them.  An owner holds one range of fingerprints; it answers each block
with a bitmap of those that other blocks sent too.  Only texts behind a marked
fingerprint are shuffled and compared whole.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.staging import stage
from starmart.operators.lookup import broadcast_if_bounded
from starmart.session import fresh_workspace

# A block has up to 2 ** BLOCK_BITS texts; an owner expects as many fingerprints.
BLOCK_BITS = 20
LEAST_OWNER_BITS = 4
# One in 2 ** SPARE_BITS texts without a copy is suspected by chance.
SPARE_BITS = 8


def golomb_encode(values: np.ndarray, low: int) -> bytes:
    """Codes of ascending whole numbers: of each gap the part above ``low`` bits in unary, then all lower parts."""
    gaps = np.diff(values, prepend=0)
    ends = np.cumsum((gaps >> low) + 1)
    unary = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    unary[ends - 1] = 1
    rest = (gaps[:, None] >> np.arange(low) & 1).astype(np.uint8)
    return np.packbits(np.concatenate([unary, rest.ravel()])).tobytes()


def golomb_decode(codes: bytes, count: int, low: int) -> np.ndarray:
    """The ``count`` numbers that ``golomb_encode`` was given."""
    bits = np.unpackbits(np.frombuffer(codes, np.uint8))
    ends = np.flatnonzero(bits)[:count]
    start = ends[-1] + 1 if count else 0
    rest = bits[start : start + count * low].reshape(count, low) @ (1 << np.arange(low, dtype=np.int64))
    return np.cumsum((np.diff(ends, prepend=-1) - 1 << low) + rest)


class Fingerprints:
    """How hashes of a number of texts are shortened and dealt to owners."""

    def __init__(self, texts: int) -> None:
        size = max(1, math.ceil(math.log2(texts + 1)))
        self.owner_bits = max(LEAST_OWNER_BITS, size - BLOCK_BITS)
        self.value_bits = max(1, size + SPARE_BITS - self.owner_bits)

    def of(self, hashes: pa.ChunkedArray) -> np.ndarray:
        return (hashes.to_numpy().view(np.uint64) >> np.uint64(64 - self.owner_bits - self.value_bits)).astype(np.int64)

    def by_owner(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The owners of ascending fingerprints, and where the part of each starts, with the end."""
        owner = values >> self.value_bits
        start = np.flatnonzero(np.diff(owner, prepend=-1))
        return owner[start], np.r_[start, len(values)]

    def send(self, block: pa.Table) -> pa.Table:
        """One message to each owner of the block's fingerprints."""
        values = np.unique(self.of(block["hash"]))
        owners, start = self.by_owner(values)
        counts = np.diff(start)
        # The best divisor is near the mean gap times the logarithm of 2.
        lows = [max(0, round(math.log2(0.69 * 2**self.value_bits / n))) for n in counts]
        within = values & (1 << self.value_bits) - 1
        codes = [golomb_encode(within[a : a + n], low) for a, n, low in zip(start, counts, lows, strict=False)]
        blocks = np.full(len(owners), block["block"][0].as_py())
        return pa.table({"owner": owners, "block": blocks, "n": counts, "low": pa.array(lows, pa.int64()), "codes": pa.array(codes, pa.binary())})

    @staticmethod
    def answer(messages: pa.Table) -> pa.Table:
        """For each message to one owner, a bitmap of the fingerprints that another message holds too."""
        counts = messages["n"].to_pylist()
        sent = zip(messages["codes"].to_pylist(), counts, messages["low"].to_pylist(), strict=True)
        _, place, times = np.unique(np.concatenate([golomb_decode(*m) for m in sent]), return_inverse=True, return_counts=True)
        parts = np.split(times[place] > 1, np.cumsum(counts)[:-1])
        bitmaps = pa.array([np.packbits(p).tobytes() for p in parts], pa.binary())
        return pa.table({"owner": messages["owner"], "block": messages["block"], "n": messages["n"], "bitmap": bitmaps})

    def mark(self, block: pa.Table, answers: pa.Table) -> pa.Table:
        """The block's rows with a repeated fingerprint, as bits of 64-bit words."""
        _, place, times = np.unique(self.of(block["hash"]), return_inverse=True, return_counts=True)
        told = answers.sort_by("owner")
        bits = [np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(told["bitmap"].to_pylist(), told["n"].to_pylist(), strict=True)]
        repeated = (np.concatenate(bits) > 0) | (times > 1)
        rows = block["row"].to_numpy() & (1 << BLOCK_BITS) - 1
        marks = np.zeros((rows.max() // 64 + 1) * 64, np.uint8)
        marks[rows] = repeated[place]
        words = np.packbits(marks, bitorder="little").view("<i8")
        return pa.table({"block": block["block"][:1], "marks": pa.array([words], pa.list_(pa.int64()))})


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 of every row of ``docs``.

    Rows whose texts are equal byte by byte make a group, null counting as the
    empty text.  The row with the largest doc_id is kept and keep_id is that
    doc_id.  Of rows that repeat a doc_id one is kept; a row without a doc_id is
    kept only where its group has no other, and then keep_id is null.  Other
    columns are not read.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    name = f"texts_{uuid.uuid4().hex}"
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    rows = rows.select("*", F.shiftright("row", BLOCK_BITS).alias("block"), F.xxhash64("text").alias("hash"), F.unhex(F.sha2("text", 256)).alias("digest"))
    # Bucketed by block, so that messages and answers reach a block while its texts stay.
    writer = rows.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block")
    writer.option("path", f"{fresh_workspace(spark, 'texts')}/table").saveAsTable(name)
    try:
        return _grouped(spark.table(name))
    finally:
        spark.sql(f"DROP TABLE {name}")


def _grouped(stored: DataFrame) -> DataFrame:
    prints = Fingerprints(stored.count())
    hashes = stored.select("block", "row", "hash")
    messages = hashes.groupBy("block").applyInArrow(lambda block: prints.send(block), "owner long, block long, n long, low long, codes binary")
    answers = messages.groupBy("owner").applyInArrow(prints.answer, "owner long, block long, n long, bitmap binary")
    marks = hashes.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(lambda block, told: prints.mark(block, told), "block long, marks array<long>")
    place = F.col("row").bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).cast("int")
    suspected = F.getbit(F.get("marks", F.shiftright(place, 6)), place.bitwiseAND(F.lit(63))) == 1
    told = stored.join(stage(marks, "marks").hint("shuffle_hash"), "block").withColumn("suspected", suspected)

    kept_row = F.coalesce(F.max_by("row", "doc_id"), F.max("row")).alias("kept_row")
    groups = told.where("suspected").groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"), kept_row, F.count("*").alias("group_size"))
    groups = stage(groups.where("group_size > 1").drop("text"), "groups")
    alone = [F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")]
    shared = [
        F.when(F.col("kept_row").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("row") == F.col("kept_row"), F.lit(True)).alias("kept"),
    ]
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    unique = told.where("not suspected").select("doc_id", *alone, digest)
    found = told.where("suspected").select("doc_id", "row", "digest").join(broadcast_if_bounded(groups), "digest", "left")
    return stage(unique.unionByName(found.select("doc_id", *shared, digest)), "copies")
