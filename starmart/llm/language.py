"""The language of whole texts, word by word.

A word's letters name its script, and the script leaves the languages that are
written in it.  Each of those gets a score from the word's letter triples.  The
labels of a text's words are the best path through these scores in which each
change of language costs a penalty, so a text in several languages falls into
spans.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Learning reads at most so many whole texts per language.
SAMPLE_TEXTS = 1_000
TRIPLES = 1 << 17
SWITCH_PENALTY = 12.0
# A word's score for a language that is not written in its script.
WRONG_SCRIPT = -30.0
UNDETERMINED = "und"
# First and last code points of common scripts; all other letters count as one more script.
SCRIPTS = {
    "latin": (0x0041, 0x024F),
    "greek": (0x0370, 0x03FF),
    "cyrillic": (0x0400, 0x052F),
    "armenian": (0x0530, 0x058F),
    "hebrew": (0x0590, 0x05FF),
    "arabic": (0x0600, 0x077F),
    "devanagari": (0x0900, 0x097F),
    "bengali": (0x0980, 0x09FF),
    "tamil": (0x0B80, 0x0BFF),
    "thai": (0x0E00, 0x0E7F),
    "georgian": (0x10A0, 0x10FF),
    "kana": (0x3040, 0x30FF),
    "han": (0x3400, 0x9FFF),
    "hangul": (0xAC00, 0xD7AF),
}
# Code points whose words are scored, and labelled, at a time.
_CHUNK, _PATHS = 500_000, 8_000_000


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Per code point: its lower-case letter, 0 if it is no letter; and its script."""
    lower = np.zeros(sys.maxunicode + 1, np.uint32)
    for c in range(sys.maxunicode + 1):
        if chr(c).isalpha():
            small = chr(c).lower()
            lower[c] = ord(small) if len(small) == 1 else c
    script = np.full(sys.maxunicode + 1, len(SCRIPTS), np.uint8)
    for k, (a, b) in enumerate(SCRIPTS.values()):
        script[a : b + 1] = k
    return lower, script


@dataclass
class Words:
    """The words of several texts: first and last place, script, and the letter triples of all letters."""

    start: np.ndarray
    end: np.ndarray
    script: np.ndarray
    triples: np.ndarray
    first_triple: np.ndarray


def find_words(text: str) -> Words:
    lower, script = _letters()
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    c = np.zeros(len(codes) + 2, np.uint32)
    c[1:-1] = lower[codes]
    letter = c > 0
    edge = np.flatnonzero(letter[1:] != letter[:-1])
    at = np.flatnonzero(letter)
    triples = (c[at - 1] * np.uint32(0x9E3779B1) ^ c[at] * np.uint32(0x85EBCA6B) ^ c[at + 1] * np.uint32(0xC2B2AE35)) >> np.uint32(15)
    start, end = edge[::2], edge[1::2]
    return Words(start, end, script[codes[start]], triples.astype(np.int64), np.cumsum(end - start) - (end - start))


@dataclass
class LanguageModel:
    """What was learnt: the languages, each letter triple's score for each, and which is written in which script."""

    languages: list[str]
    scores: np.ndarray
    written: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        if not len(words.start):
            return np.zeros((0, len(self.languages)), np.float32)
        total = np.add.reduceat(self.scores[words.triples], words.first_triple, axis=0)
        fits = self.written[words.script]
        return np.where(fits | ~fits.any(axis=1, keepdims=True), total, np.float32(WRONG_SCRIPT) + total.min(axis=1, keepdims=True))


def best_paths(scores: np.ndarray, counts: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Viterbi labels of the words of many texts at once.

    ``scores`` has a row per word, text after text; ``counts`` the words per text.
    Step by step the n-th words of all texts that have one are taken together.
    """
    order = np.argsort(-counts, kind="stable")
    first, size = (np.cumsum(counts) - counts)[order], counts[order]
    steps = int(size[0]) if len(size) else 0
    active = np.searchsorted(-size, -np.arange(steps), side="left")
    label, origin = np.zeros(len(scores), np.int16), np.zeros(scores.shape, np.int16)
    best, own = np.zeros((len(counts), scores.shape[1]), np.float32), np.arange(scores.shape[1], dtype=np.int16)
    for t in range(steps):
        n = active[t]
        at, now = first[:n] + t, best[:n]
        leader = now.argmax(axis=1)
        switched = now[np.arange(n), leader][:, None] - np.float32(penalty)
        stay = now >= switched
        origin[at] = np.where(stay, own, leader[:, None].astype(np.int16))
        now = np.where(stay, now, switched) + scores[at]
        best[:n] = now - now.max(axis=1, keepdims=True)
    state = best.argmax(axis=1)
    for t in range(steps - 1, -1, -1):
        n = active[t]
        at = first[:n] + t
        label[at] = state[:n]
        state[:n] = origin[at, state[:n]]
    return label


def label_words(texts: list[str | None], model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, and per word its start, end and language."""
    counts, starts, ends, labels, scores = np.zeros(len(texts), np.int64), [], [], [], []
    a = first_open = held = 0
    while a < len(texts):
        b, size = a, 0
        while b < len(texts) and (b == a or size < _CHUNK):
            size += len(texts[b] or "") + 1
            b += 1
        words = find_words("\n".join(t or "" for t in texts[a:b]))
        first = np.cumsum([0, *(len(t or "") + 1 for t in texts[a : b - 1])])
        text = np.searchsorted(first, words.start, "right") - 1
        counts[a:b] = np.bincount(text, minlength=b - a)
        starts.append((words.start - first[text]).astype(np.int32))
        ends.append((words.end - first[text]).astype(np.int32))
        scores.append(model.word_scores(words))
        a, held = b, held + size
        if held >= _PATHS or a == len(texts):
            labels.append(best_paths(np.concatenate(scores), counts[first_open:a]))
            first_open, held, scores = a, 0, []
    return counts, np.concatenate(starts), np.concatenate(ends), np.concatenate(labels)


def learn_languages(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Learn from the text and lang of ``docs`` (doc_id, text, lang), rows without either left out.

    At most ``sample_texts`` whole texts per language are read, chosen by a hash of
    doc_id.  Counts are gathered per letter triple, of which there are ``TRIPLES``.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "lang", F.xxhash64("doc_id").alias("hash"))
    # The lowest hashes of a language of many texts are among this share of all hashes, so few rows reach the ranking.
    share = known.groupBy("lang").agg((F.lit(2.0 * sample_texts) / F.count("*")).alias("share"))
    low = known.join(F.broadcast(share), "lang").where(F.col("hash") / F.lit(2.0**64) + 0.5 <= F.col("share"))
    ranked = low.select("doc_id", "lang", F.row_number().over(Window.partitionBy("lang").orderBy("hash")).alias("n"))
    chosen = ranked.where(F.col("n") <= sample_texts).select("doc_id").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                words = find_words(text)
                seen = np.r_[words.triples, TRIPLES + np.repeat(words.script, words.end - words.start).astype(np.int64)]
                totals.setdefault(lang, np.zeros(TRIPLES + len(SCRIPTS) + 1, np.int64))
                np.add.at(totals[lang], seen, 1)
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(total[at])], names=["lang", "place", "n"])

    sample = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id")
    counted = sample.mapInArrow(count, "lang string, place long, n long").groupBy("lang", "place").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    totals = np.zeros((TRIPLES + len(SCRIPTS) + 1, len(languages)))
    totals[counted["place"].to_numpy(np.int64), np.searchsorted(languages, counted["lang"].to_numpy(str)) if languages else []] = counted["n"]
    triples, scripts = totals[:TRIPLES], totals[TRIPLES:]
    known = max(1, int((triples.sum(axis=1) > 0).sum()))
    scores = np.log((triples + 0.5) / (triples.sum(axis=0) + 0.5 * known))
    scores[triples.sum(axis=1) == 0] = 0
    scores -= scores.mean(axis=1, keepdims=True) if languages else 0
    return LanguageModel(languages, scores.astype(np.float32), scripts >= 0.01 * np.maximum(scripts.sum(axis=0), 1))


def identify_languages(docs: DataFrame, model: LanguageModel, spans: bool = False) -> DataFrame:
    """doc_id, lang_pred and score of every row, and with ``spans`` its spans (start, end, lang) in code points.

    lang_pred is the language of most letters (ties to the first by name) and score
    its share of all letters.  A text that is null or has no letter, or any text if
    nothing was learnt, is ``und`` with score 0.  Every word of a text counts.
    """
    schema = "doc_id long, lang_pred string, score double" + ", spans array<struct<start:long,end:long,lang:string>>" * spans
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            if not model.languages:
                columns = [batch["doc_id"], pa.array([UNDETERMINED] * n), pa.array(np.zeros(n)), pa.array([[]] * n, kind)]
                yield pa.RecordBatch.from_arrays(columns[: 3 + spans], names=["doc_id", "lang_pred", "score", "spans"][: 3 + spans])
                continue
            counts, start, end, label = label_words(batch["text"].to_pylist(), model)
            letters = np.zeros((n, len(model.languages)), np.int64)
            text = np.repeat(np.arange(n), counts)
            np.add.at(letters, (text, label), end - start)
            total = letters.sum(axis=1)
            names = np.where(total > 0, np.array(model.languages, object)[letters.argmax(axis=1)], UNDETERMINED)
            columns = [batch["doc_id"], pa.array(names, pa.string()), pa.array(letters.max(axis=1) / np.maximum(total, 1))]
            if spans:
                new = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (label[1:] != label[:-1])][: len(text)])
                last = np.r_[new[1:], len(text)][: len(new)] - 1
                found: list[list] = [[] for _ in range(n)]
                for a, b in zip(new, last, strict=True):
                    found[text[a]].append({"start": int(start[a]), "end": int(end[b]), "lang": model.languages[label[a]]})
                columns.append(pa.array(found, kind))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score", "spans"][: 3 + spans])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(read, schema)


def keep_languages(docs: DataFrame, model: LanguageModel, least_share: float) -> DataFrame:
    """The rows of ``docs`` whose text has letters, at least ``least_share`` of them in one known language.

    A null lang is filled in with that language; everything else stays as it is.
    If nothing was learnt, texts with letters cannot be told apart and all stay.
    """

    @F.pandas_udf("string")
    def accepted(texts):
        if not model.languages:
            return texts.map(lambda t: "" if t and any(c.isalpha() for c in t) else None).astype(object)
        counts, start, end, label = label_words([t if isinstance(t, str) else None for t in texts], model)
        letters = np.zeros((len(texts), len(model.languages)), np.int64)
        np.add.at(letters, (np.repeat(np.arange(len(texts)), counts), label), end - start)
        total = letters.sum(axis=1)
        good = (total > 0) & (letters.max(axis=1) >= least_share * total)
        return pd.Series(np.where(good, np.array(model.languages, object)[letters.argmax(axis=1)], None))

    # Else the filter would make Spark label all texts twice.
    accepted = accepted.asNondeterministic()
    told = docs.select(F.struct(*docs.columns).alias("document"), accepted("text").alias("told")).where("told is not null")
    lang = F.coalesce("document.lang", F.nullif("told", F.lit("")))
    return told.select(*(lang.alias(c) if c == "lang" else F.col("document")[c].alias(c) for c in docs.columns))
