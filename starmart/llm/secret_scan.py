"""Secrets in texts: known forms, and strings too random to be words.

Known forms are found by pattern.  Other long runs of letters and digits go
through a battery of randomness tests for the encoding that their characters
suggest: chi-squared uniformity over its alphabet, runs of character classes and
serial correlation, that is, which letters follow each other.  Each gives the
chance that an ordinary string looks as random; combined, they are held against
all runs of similar length in the whole table, so that few ordinary strings are
reported however many there are.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds of spans, in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# A cheap sign of an assignment: one of its words.
_WORDS = ("passw", "secret", "token", "apikey", "api_key")

# '=' belongs to a run only as padding at its end, so that the value behind NAME= is a run of its own.
RUN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{14,}+(?:=+(?![A-Za-z0-9+/_=-]))?")
# Encodings from the smallest alphabet to the largest.
ENCODINGS = {
    "hexadecimal": ("0123456789abcdef", re.compile(r"[0-9a-f]+")),
    "upper hexadecimal": ("0123456789ABCDEF", re.compile(r"[0-9A-F]+")),
    "base32": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", re.compile(r"[A-Z2-7]+=*")),
    "lower base36": ("0123456789abcdefghijklmnopqrstuvwxyz", re.compile(r"[0-9a-z]+")),
    "upper base36": ("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", re.compile(r"[0-9A-Z]+")),
    "base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", re.compile(r"[A-Za-z0-9+/]+=*")),
    "base64url": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_", re.compile(r"[A-Za-z0-9_-]+=*")),
}
# Of the reported random strings at most this share should be ordinary.
FALSE_DISCOVERIES = 0.01
# In ordinary strings two characters are alike, and neighbours differ in class, so often.
LIKE_CHARACTERS, CLASS_CHANGES = 0.06, 0.12
# The most frequent pairs of letters in English, French, German and Spanish, and the least share that they have in ordinary strings.
FREQUENT_PAIRS = frozenset(
    "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic ne ea ra ce li ch ll be ma si om ur "
    "et el la em ns qu ai ie ue us ei ge un au di sc os ad ta".split()
)
FREQUENT_SHARE = 0.4
# Lengths are judged in classes that begin here; chances in tenths of a power of ten.
LENGTH_CLASSES = (14, 20, 28, 40, 64, 128)
_FINEST = 400


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the known forms, by start, then kind; ends are exclusive.

    Per kind, matches are leftmost and do not overlap; those that are too short
    are dropped after matching.
    """
    found = []
    small = text.lower()
    if any(w in small for w in _WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _binomial_tail(k: int, n: int, p: float) -> float:
    """The chance of ``k`` or more in ``n``."""
    if k <= n * p:
        return 1.0
    logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p) for i in range(k, n + 1)]
    return min(1.0, math.exp(logs[0]) * sum(math.exp(x - logs[0]) for x in logs))


def _uniform_chance(characters: str, size: int) -> float:
    """Chi-squared uniformity over ``size`` characters: the chance that those of an ordinary string are spread as evenly.

    The mean of the statistic for ordinary strings follows from how often their characters are alike.
    """
    n = len(characters)
    statistic = size / n * sum(characters.count(c) ** 2 for c in set(characters)) - n
    usual = size * (1 + (n - 1) * LIKE_CHARACTERS) - n
    spread = size * math.sqrt(2 * LIKE_CHARACTERS * (n - 1) / n)
    return 0.5 * math.erfc((usual - statistic) / spread / math.sqrt(2))


def _runs_chance(run: str) -> float:
    """The chance that an ordinary string changes as often between capitals, small letters and digits.

    The first capital of a word belongs to its small letters.
    """
    classes = re.sub("[^A-Za-z0-9]", "", run)
    for characters, kind in (("[A-Z](?=[a-z])|[a-z]", "a"), ("[A-Z]", "A"), ("[0-9]", "0")):
        classes = re.sub(characters, kind, classes)
    changes = sum(a != b for a, b in zip(classes, classes[1:], strict=False))
    return _binomial_tail(changes, len(classes) - 1, CLASS_CHANGES)


def _serial_chance(small: str) -> float:
    """The chance that letters of an ordinary string follow each other as rarely in frequent pairs."""
    pairs = [a + b for a, b in zip(small, small[1:], strict=False) if a.isalpha() and b.isalpha()]
    return _binomial_tail(sum(x not in FREQUENT_PAIRS for x in pairs), len(pairs), 1 - FREQUENT_SHARE)


def randomness_chance(run: str) -> float:
    """The chance that an ordinary string of this length looks as random; 1 for strings in no encoding.

    A string of letters of one case, or of digits alone, counts as ordinary.
    """
    if sum(re.search(c, run) is not None for c in ("[a-z]", "[A-Z]", "[0-9]")) < 2:
        return 1.0
    alphabet = next((a for a, pattern in ENCODINGS.values() if pattern.fullmatch(run)), None)
    if alphabet is None:
        return 1.0
    small = run.rstrip("=").lower()
    chances = _uniform_chance(small, len(set(alphabet.lower()))), _runs_chance(run), _serial_chance(small)
    # Fisher's combination: chi-squared with six degrees of freedom.
    half = -sum(math.log(max(p, 1e-300)) for p in chances)
    return math.exp(-half) * (1 + half + half**2 / 2)


def _tested(text: str) -> list[tuple[int, int, float]]:
    return [(m.start(), m.end(), randomness_chance(m[0])) for m in RUN.finditer(text) if m.end() - m.start() >= LENGTH_CLASSES[0]]


def _length_class(length: int) -> int:
    return sum(length >= x for x in LENGTH_CLASSES) - 1


def _fineness(chance: float) -> int:
    return min(_FINEST, int(-10 * math.log10(max(chance, 1e-300))))


def discovery_limits(docs: DataFrame, share: float = FALSE_DISCOVERIES) -> list[int]:
    """Per class of length, how fine a chance must be to be reported.

    The Benjamini-Hochberg rule over the runs of all whole texts; only their
    counts per class and tenth of a power of ten are gathered.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(LENGTH_CLASSES), _FINEST + 1), np.int64)
        for batch in batches:
            for text in batch["text"]:
                for start, end, chance in _tested(text.as_py() or ""):
                    total[_length_class(end - start), _fineness(chance)] += 1
        kind, fine = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(kind), pa.array(fine), pa.array(total[kind, fine])], names=["kind", "fine", "n"])

    counts = np.zeros((len(LENGTH_CLASSES), _FINEST + 1))
    for kind, fine, n in docs.select("text").mapInArrow(count, "kind long, fine long, n long").groupBy("kind", "fine").agg(F.sum("n")).collect():
        counts[kind, fine] = n
    as_fine = counts[:, ::-1].cumsum(axis=1)[:, ::-1]
    chance = 10 ** (-np.arange(_FINEST + 1) / 10)
    passed = chance * counts.sum(axis=1, keepdims=True) <= share * as_fine
    return [int(np.flatnonzero(p)[0]) if p.any() else _FINEST + 1 for p in passed]


def all_spans(text: str, limits: list[int]) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """The known forms, and these with the random strings that overlap none of them."""
    base = base_spans(text)
    more = [(a, 3, b) for a, b, p in _tested(text) if p < 1 and _fineness(p) >= limits[_length_class(b - a)] and not any(s < b and a < e for s, _, e in base)]
    return base, sorted(base + more)


def _told(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def find_secrets(docs: DataFrame, share: float = FALSE_DISCOVERIES) -> DataFrame:
    """Secrets in every whole text: doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_random.

    ``spans`` lists kind:start:end in code points, ends exclusive, comma-joined by
    start, then kind; base_sha256 is the SHA-256 of that list of known forms alone.
    A null text counts as empty; each row of a repeated doc_id is told; an empty
    table gives no rows.
    """
    limits = discovery_limits(docs, share)
    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_random long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [all_spans(x.as_py() or "", limits) for x in batch["text"]]
            counts = [pa.array([sum(s[1] == kind for s in spans) for _, spans in found], pa.int64()) for kind in range(4)]
            digests = pa.array([hashlib.sha256(_told(base).encode()).hexdigest() for base, _ in found], pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *counts[:3], digests, pa.array([_told(s) for _, s in found], pa.string()), counts[3]], names=[c.split()[0] for c in schema.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(read, schema)


def mask_secrets(docs: DataFrame, share: float = FALSE_DISCOVERIES, mask: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in its texts replaced by ``mask``; overlapping ones by one mask.

    All rows stay, and so do all other columns, but for n_chars, if there is one:
    it counts the code points of the changed texts.
    """
    limits = discovery_limits(docs, share)

    @F.pandas_udf("string")
    def masked(texts):
        def change(text):
            if not text:
                return text
            parts, at = [], 0
            for a, _, b in all_spans(text, limits)[1]:
                if a >= at:
                    parts += [text[at:a], mask]
                at = max(at, b)
            return "".join([*parts, text[at:]]) if parts else text

        return texts.map(change, na_action="ignore")

    changed = docs.withColumn("text", masked.asNondeterministic()("text"))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.col("text").contains(mask), F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return changed
