"""Text column expressions built from Spark's native functions."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point that counts as white space for trimming (the Unicode
# White_Space set plus the ASCII separators), derived by rule.
WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())

# Accented letters folded by the orders city dictionary, and their plain forms.
ACCENTED = "èéêâàôîïüû"
PLAIN = "eeeaaoiiuu"

# A letter run starts right after any non-letter; each piece is one run plus
# the non-letters that follow it.
_RUN_START = r"(?<=\P{L})(?=\p{L})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove white space at both ends (any Unicode white space)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every letter run and lower-case the rest.

    A run starts after any non-letter (space, hyphen, apostrophe, digit), so
    ``jean-luc d'olive`` becomes ``Jean-Luc D'Olive``.  Null stays null.
    """
    pieces = F.split(_col(c), _RUN_START)
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def fold_accents(c: Column | str) -> Column:
    """Replace the ten accented letters used by the city dictionary."""
    return F.translate(_col(c), ACCENTED, PLAIN)


@cache
def _without_marks() -> tuple[str, str]:
    """Characters that are one letter and combining marks, and these letters."""
    bare = {}
    for c in map(chr, range(0xC0, 0x20000)):
        parts = [x for x in unicodedata.normalize("NFD", c) if not unicodedata.combining(x)]
        if len(parts) == 1 and parts[0] != c:
            bare[c] = parts[0]
    return "".join(bare), "".join(bare.values())


def strip_accents(c: Column | str) -> Column:
    """Letters without their accents, whether these are part of a character or follow it."""
    return F.regexp_replace(F.translate(_col(c), *_without_marks()), r"\p{M}", "")


def nullify_tokens(c: Column | str, tokens: tuple[str, ...] = ("NA", "N/A", "null")) -> Column:
    """Null a value that is empty, only white space, or exactly one of ``tokens``."""
    return F.when((strip_ws(c) == "") | _col(c).isin(*tokens), F.lit(None).cast("string")).otherwise(_col(c))


def recode(c: Column | str, mapping: Mapping[str, str], default: str | None) -> Column:
    """Look a text up in a literal dictionary; a miss or null gives ``default``."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    hit = F.try_element_at(m, _col(c))
    return hit if default is None else F.coalesce(hit, F.lit(default))


def matches_fully(c: Column | str, pattern: str) -> Column:
    """True when the whole text matches ``pattern`` (null stays null)."""
    return _col(c).rlike("^(?:" + pattern + r")\z")
