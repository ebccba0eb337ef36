"""Near-duplicate texts by 64-bit similarity fingerprints.

Two fingerprints that differ in at most three bits differ in at most one bit in
one of their halves.  A half is 23 bits, read as a word of the binary Golay code,
and 9 more bits.  The differing bit is either among the 23, then the 9 are equal
and the 23-bit segments have a codeword within distance four in common; or it is
not, then the segments are equal.  These give each fingerprint up to 14 keys;
fingerprints that share a key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.buckets import close_pairs, deal_buckets, join_labels, whole_cells
from starmart.llm.components import connected_components
from starmart.llm.staging import stage

SHINGLE_WORDS, MAX_BITS, SEED = 3, 3, 42
# The generator polynomial of the (23, 12) Golay code.
GOLAY = 0b110001110101
_STEP = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Bit by bit the majority of the XXH64 hashes of a text's word shingles, repeats included.

    A-Z count as a-z; words are parted by ASCII white space.  A text of fewer
    words is one shingle; one without words has fingerprint 0.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    total, ones = max(1, len(parts) - words + 1), np.zeros(64, np.int64)
    hashed = xxhash.xxh64_intdigest
    for a in range(0, total, _STEP):
        some = parts[a : a + _STEP + words - 1]
        shingles = zip(*(some[k:] for k in range(words)), strict=False) if len(parts) >= words else [some]
        h = np.array([hashed(b" ".join(s), SEED) for s in shingles], ">u8")
        ones += np.unpackbits(h.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the fingerprint of its whole text, as a signed 64-bit integer; a column _row (long) is kept."""
    names = [c for c in ("doc_id", "_row") if c in docs.columns]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(x.as_py(), words) for x in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(values.view(np.int64))], names=[*names, "fingerprint"])

    return docs.select(*(F.col(c).cast("long").alias(c) for c in names), "text").mapInArrow(read, ", ".join(f"{c} long" for c in [*names, "fingerprint"]))


def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """The syndrome of each 23-bit word by its upper and lower bits, and per syndrome the error patterns of up to four bits that lead to a codeword (0 alone stands for none)."""

    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GOLAY << (bit - 11)
        return word

    single = [remainder(1 << k) for k in range(23)]
    patterns: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for places in combinations(range(23), weight):
            syndrome = 0
            for k in places:
                syndrome ^= single[k]
            patterns[syndrome].append(sum(1 << k for k in places))
    upper = np.array([remainder(x << 11) for x in range(4096)], np.int64)
    table = np.full((2048, max(map(len, patterns))), -1, np.int64)
    for row, found in zip(table, patterns, strict=True):
        row[: len(found)] = found
    return upper, table


def golay_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place of the fingerprint, key) for every key of the fingerprints."""
    upper, patterns = _golay_tables()
    places, keys = [], []
    for half in range(2):
        part = (values >> np.uint64(32 * half)).astype(np.int64) & 0xFFFFFFFF
        segment, rest = part >> 9, part & 511
        near = patterns[upper[segment >> 11] ^ (segment & 2047)]
        place, column = np.nonzero(near >= 0)
        codeword = (segment[place] ^ near[place, column]) >> 11
        places += [place, np.arange(len(values))]
        keys += [(half << 40) | (rest[place] << 12) | codeword, ((2 + half) << 40) | segment]
    return np.concatenate(places), np.concatenate(keys)


def _keyed(values: DataFrame) -> DataFrame:
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value, member = batch["fingerprint"].to_numpy(), batch["member"].to_numpy()
            place, key = golay_keys(value.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(member[place]), pa.array(value[place])], names=["bucket", "member", "fingerprint"])

    return values.mapInArrow(spread, "bucket long, member long, fingerprint long")


def _linked(cells: DataFrame, max_bits: int) -> DataFrame:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            cell, side, value, member = (table[c].to_numpy() for c in ("cell", "side", "fingerprint", "member"))
            value = value.view(np.uint64)
            label = np.arange(len(cell))
            near = lambda i, j: np.bitwise_count(value[i] ^ value[j]) <= max_bits
            near_block = lambda a, b: np.bitwise_count(value[a, None] ^ value[None, b]) <= max_bits
            for i, j in close_pairs(cell, side, near, near_block):
                join_labels(label, i, j)
            moved = np.flatnonzero(label != np.arange(len(label)))
            yield pa.RecordBatch.from_arrays([pa.array(member[moved]), pa.array(member[label[moved]])], names=["a", "b"])

    return cells.select("cell", "side", "fingerprint", "member").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every row of ``docs``.

    Documents are linked where their fingerprints differ in ``max_bits`` (at most
    3) bits or fewer; component_id is the smallest doc_id that links reach.  All
    texts without words have fingerprint 0 and link like others.  Equal
    fingerprints are compared once, and each bucket returns a tree of links
    instead of all its pairs.  Rows without a doc_id link through their text but
    never name a component; repeated rows stay; an empty table gives no rows.
    """
    if max_bits > 3:
        raise ValueError("keys find fingerprints that differ in at most 3 bits")
    prints = stage(fingerprints(docs.select("doc_id", "text"), words), "fingerprints")
    values = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("member")), "values")
    named = values.where("member is not null")
    links = _linked(deal_buckets(_keyed(named)), max_bits)
    reached = connected_components(links)
    joined = values.join(reached, F.col("member") == F.col("node"), "left")
    labels = stage(joined.select(F.col("fingerprint").alias("value"), F.coalesce("component", "member").alias("component_id")), "labels")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return prints.join(labels, F.col("fingerprint") == F.col("value")).select("doc_id", digits, "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id, then the smallest fingerprint.

    Texts alone make groups: rows that share a doc_id, or have none, are documents
    of their own.  A row without a doc_id stays only where its group has no other.
    """
    if max_bits > 3:
        raise ValueError("keys find fingerprints that differ in at most 3 bits")
    row = F.xxhash64("doc_id", "text").alias("_row")
    # Other names for the columns, which may be called like those added here.
    rows = docs.select(*(F.col(f"`{c}`").alias(f"kept_{c}") for c in docs.columns), row)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "fingerprint", "_row")).alias("first")
    values = stage(fingerprints(docs.select("doc_id", "text", row), words).groupBy("fingerprint").agg(first), "values")
    links = _linked(deal_buckets(_keyed(values.select("fingerprint", F.col("fingerprint").alias("member")))), max_bits)
    joined = values.join(connected_components(links), F.col("fingerprint") == F.col("node"), "left")
    kept = stage(joined.groupBy(F.coalesce("component", "fingerprint")).agg(F.min("first").alias("first")).select("first._row"), "kept")
    chosen = rows.join(kept, "_row", "left_semi")
    return chosen.withColumn("_copy", F.row_number().over(Window.partitionBy("_row").orderBy("_row"))).where("_copy = 1").select(*(F.col(f"`kept_{c}`").alias(c) for c in docs.columns))
