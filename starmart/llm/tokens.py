"""Token ids of whole texts by a byte-level BPE tokenizer file."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

TOKENIZER_NAME = "byte_bpe_50k.json"
# Kept words per Python worker: about 200 bytes each.
KEPT_WORDS = 500_000

_SPACE = "\t\n\v\f\r \x85\xa0                　"
# Runs of white space, within which a text is not cut at each space or line end.
_RUNS = [f"{a}{b}" for c in _SPACE for a, b in {(" ", c), ("\n", c), (c, "\n")}]
_ASCII_RUNS = [run for run in _RUNS if run.isascii()]
_PIECES = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_LATIN = "[A-Za-zÀ-ÖØ-öø-ɏ]+"
_WORD = re.compile(_LATIN)
_MARKED = re.compile(rf"({_LATIN})([!-/:-@\[-`{{-~]+)")


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def _byte_letters() -> dict[int, str]:
    """The printable character by which byte-level BPE writes each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class TextEncoder(dict):
    """Encodes texts; remembers the ids of each word with the space or line end before it.

    The tokenizer parts letters, digits, marks and white space before it looks for
    tokens, and joins only a space to the word behind it.  So a text may be cut
    before each single space or line end, and the ids of its parts joined are the
    ids of the text.  The name of a special token in a text gives its id, as the
    tokenizer has it, or with ``plain`` the ids of its letters.
    """

    def __init__(self, path: str, plain: bool = False) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.special = [] if plain else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.marks: dict[str, bytes] = {}
        self.line_end = self.encode_directly("\n")

    def encode_directly(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        """The ids of a word behind a space, or behind a line end if the word begins with one."""
        starts = word[:1] == "\n"
        if _WORD.fullmatch(word, starts):
            spelled = (word[1:] if starts else f" {word}").encode().decode("latin-1").translate(self.letters)
            ids = array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()
        elif parts := _MARKED.fullmatch(word, starts):
            marks = parts[2]
            if marks not in self.marks:
                if len(self.marks) >= KEPT_WORDS // 10:
                    self.marks.clear()
                self.marks[marks] = self.encode_directly(marks)
            ids = self[word[: parts.end(1)]] + self.marks[marks]
        else:
            ids = self.encode_directly(word[1:] if starts else f" {word}")
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole text as little-endian unsigned 32-bit integers; a null text has none."""
        if not text:
            return b""
        if any(name in text for name in self.special):
            return self.encode_directly(text)
        if text[-1] in _SPACE or any(run in text for run in (_ASCII_RUNS if text.isascii() else _RUNS)):
            parts = _PIECES.findall(text)
            return b"".join([self[p[1:]] if p[0] == " " and p[1:2].strip(_SPACE) else self.encode_directly(p) for p in parts])
        lines = []
        for line in text.split("\n"):
            first, *rest = line.split(" ")
            lines.append((self[f"\n{first}"] if first else b"") + b"".join(map(self.__getitem__, rest)))
        return self.line_end.join(lines)


@lru_cache(maxsize=2)
def text_encoder(path: str, plain: bool = False) -> TextEncoder:
    """One encoder per Python worker and tokenizer file."""
    return TextEncoder(path, plain)


def encoded(texts: Iterable[str | None], path: str, end_id: int, plain: bool = False) -> Iterator[np.ndarray]:
    """The ids of each text, closed by ``end_id``; ``plain`` texts hold no special tokens."""
    encoder, end = text_encoder(path, plain), np.array([end_id], dtype="<u4").tobytes()
    for text in texts:
        yield np.frombuffer(encoder.encode(text) + end, dtype="<u4")
