"""Spelling variants: words of a corpus that are one letter apart from more frequent ones.

Each word's possible edits are generated and looked up in broadcast Bloom filters
of the vocabulary, one filter for each length of word, in which a word sets bits
of a single 64-bit block.  Only edits that pass are shuffled, to an exact join with
the vocabulary that removes those that passed by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.staging import stage

# Latin letters; a run of them is a word.
LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LEAST_LENGTH, LEAST_COUNT = 6, 5
# A form is at least this many times as frequent as its variant.
FORM_RATIO = 5
# Words whose filters are broadcast at once, at 4 bytes each.
FILTER_WORDS = 1 << 24
# Words whose edits one task looks up, and edits that are hashed at once.
TASK_WORDS, EDITS = 10_000, 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def document_words(docs: DataFrame) -> DataFrame:
    """doc_id and word for every run of Latin letters in the texts, with A-Z in lower case; null texts have none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    return runs.withColumn("word", F.translate("word", CAPITALS, CAPITALS.lower()))


def vocabulary(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """word and n, its occurrences, of all words that are long and frequent enough."""
    counted = words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= least_count)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Whole numbers spread evenly over 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _letter_values(codes: np.ndarray) -> np.ndarray:
    return _mixed(codes.astype(np.uint64) + np.uint64(1))


def _powers(length: int) -> np.ndarray:
    """A factor for each place; the hash of a word is the sum of its letters' values times these."""
    powers = np.full(length, _BASE, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers)


def _codes(words: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(-1, length)


class Shard(NamedTuple):
    """The filter of the words of one length, or of one part of them by hash."""

    part: int
    parts: int
    start: int
    blocks: int

    def place(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each hash belongs to this part, its block, and its bits there."""
        mixed = _mixed(hashes)
        high, bits = mixed >> np.uint64(32), np.zeros_like(mixed)
        for k in range(0, 30, 6):
            bits |= np.uint64(1) << (mixed >> np.uint64(k) & np.uint64(63))
        block = (high * np.uint64(self.blocks) >> np.uint64(32)).astype(np.int64) + self.start
        return hashes % np.uint64(self.parts) == self.part, block, bits


def filter_rounds(sizes: dict[int, int], most: int = FILTER_WORDS) -> list[dict[int, Shard]]:
    """Shards by length of word, in rounds of at most ``most`` words; a larger length is split over several rounds."""
    rounds, held = [], most
    for length, count in sorted(sizes.items()):
        parts = -(-count // most)
        size = -(-count // parts)
        for part in range(parts):
            if held + size > most:
                rounds.append({})
                held, start = 0, 0
            rounds[-1][length] = Shard(part, parts, start, size // 2 + 1)
            held, start = held + size, start + size // 2 + 1
    return rounds


def _by_length(batch: pa.RecordBatch, shards: dict[int, Shard], shorter: int) -> Iterator[tuple[int, list[str], list[int]]]:
    """The words of each length that has a shard, or is up to ``shorter`` letters longer than one that has, with their counts."""
    found: dict[int, tuple[list[str], list[int]]] = {}
    for word, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist(), strict=True):
        words, counts = found.setdefault(len(word), ([], []))
        words.append(word)
        counts.append(n)
    for length, (words, counts) in found.items():
        if any(length - k in shards for k in range(shorter + 1)):
            yield length, words, counts


def _filters(words: DataFrame, shards: dict[int, Shard]) -> np.ndarray:
    """The blocks of a round's filters; their number is bounded by the round's words."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, some, _ in _by_length(batch, shards, 0):
                inside, block, bits = shards[length].place(_letter_values(_codes(some, length)) @ _powers(length))
                yield pa.RecordBatch.from_arrays([pa.array(block[inside]), pa.array(bits[inside].view(np.int64))], names=["block", "bits"])

    found = words.mapInArrow(blocks, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    last = max(shards.values(), key=lambda s: s.start)
    filters = np.zeros(last.start + last.blocks, np.uint64)
    filters[found["block"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return filters


def _edits(codes: np.ndarray, alphabet: np.ndarray, shards: dict[int, Shard], filters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row, place, letter) of edits that pass the filters: letters replaced by later ones of the alphabet, or left out (0)."""

    def passing(shard: Shard, hashes: np.ndarray) -> np.ndarray:
        inside, block, bits = shard.place(hashes)
        return inside & (filters[block] & bits == bits)

    length, powers = codes.shape[1], _powers(codes.shape[1])
    terms = _letter_values(codes) * powers
    whole = terms.sum(axis=1, dtype=np.uint64)
    if length - 1 in shards:
        before = np.cumsum(terms, axis=1, dtype=np.uint64)
        left_out = before - terms + (whole[:, None] - before) * _INVERSE
        # Leaving out any of several equal letters in a row gives the same word.
        first = np.diff(codes.astype(np.int64), axis=1, prepend=-1) != 0
        row, place = np.nonzero(first & passing(shards[length - 1], left_out))
        yield row, place, np.zeros(len(row), np.uint32)
    if length in shards:
        values = _letter_values(alphabet)
        step = max(1, EDITS // (len(codes) * len(alphabet)))
        for a in range(0, length, step):
            some = slice(a, a + step)
            replaced = (whole[:, None] - terms[:, some])[:, :, None] + powers[some, None] * values
            row, place, letter = np.nonzero((alphabet > codes[:, some, None]) & passing(shards[length], replaced))
            yield row, place + a, alphabet[letter]


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for every two words of ``words`` (word string, n long) that differ in exactly one inserted, deleted or replaced letter."""
    sizes = {r.length: r["count"] for r in words.groupBy(F.char_length("word").alias("length")).count().collect()}
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).distinct().toArrow()["letter"].to_pylist()
    alphabet = np.array(sorted(map(ord, filter(None, letters))), np.uint32)
    spread = words.repartition(sum(sizes.values()) // TASK_WORDS + 1)
    found = None
    for shards in filter_rounds(sizes):
        passed = _passing_edits(spread, shards, alphabet, _filters(words, shards))
        found = passed if found is None else found.unionByName(passed)
    if found is None:
        return words.select("word", F.col("word").alias("near"), F.col("n").alias("near_n"))
    exact = found.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    there = F.struct("word", "near", "near_n")
    back = F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return exact.select(F.inline(F.array(there, back)))


def _passing_edits(words: DataFrame, shards: dict[int, Shard], alphabet: np.ndarray, filters: np.ndarray) -> DataFrame:
    shared = words.sparkSession.sparkContext.broadcast(filters)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, some, counts in _by_length(batch, shards, 1):
                step = max(1, EDITS // (length * len(alphabet)))
                for a in range(0, len(some), step):
                    part = some[a : a + step]
                    for rows, places, letters in _edits(_codes(part, length), alphabet, shards, shared.value):
                        near = [part[r][:p] + (chr(c) if c else "") + part[r][p + 1 :] for r, p, c in zip(rows, places, letters, strict=True)]
                        yield pa.RecordBatch.from_arrays([pa.array([part[r] for r in rows], pa.string()), pa.array([counts[a + r] for r in rows], pa.int64()), pa.array(near, pa.string())], names=["word", "n", "near"])

    return words.select("word", "n").mapInArrow(probe, "word string, n long, near string")


def _roots(forms: DataFrame) -> DataFrame:
    """word and root: where the forms (word, form) lead in the end.

    Each round doubles the steps that a word has gone.  Forms grow more frequent
    with each step, so they never lead back and few rounds suffice.
    """
    roots = stage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stage(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if moved.where("moved").isEmpty():
            return roots
        roots = moved.select("word", "root")


def spelling_variants(words: DataFrame, form_ratio: int = FORM_RATIO) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word of ``words`` (word string, n long).

    n_near counts the words that are one inserted, deleted or replaced letter away.
    The most frequent of them, of equally frequent ones the first in code-point
    order, is the word's form if it is at least ``form_ratio`` (2 or more) times as
    frequent; else form and form_n are null.  root is reached by following forms,
    and is the word itself if it has none.  Null words are left out; of a repeated
    word the counts are added up; an empty table gives no rows.
    """
    words = stage(words.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    told = words.join(near, "word", "left").withColumn("has_form", -F.col("best.less") >= F.col("n") * form_ratio)
    told = stage(told.select("word", F.when(F.col("has_form"), F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("has_form"), -F.col("best.less")).alias("form_n")), "variants")
    found = told.join(_roots(told.where("form is not null")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
