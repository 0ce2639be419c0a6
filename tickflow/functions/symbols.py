"""Spellings of instrument symbols."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@cache
def _accents() -> tuple[str, str]:
    """Accented letters followed by lone accents, and the bare letters, as ``translate`` takes them."""
    marks, letters, bare = [], [], []
    for character in map(chr, range(128, sys.maxunicode + 1)):
        if unicodedata.category(character) == "Mn":
            marks.append(character)
        elif unicodedata.decomposition(character)[:1] not in ("", "<"):
            rest = [c for c in unicodedata.normalize("NFD", character) if unicodedata.category(c) != "Mn"]
            if len(rest) == 1:
                letters.append(character)
                bare.append(rest[0])
    return "".join(letters + marks), "".join(bare)


def plain_symbol(symbol: Column) -> Column:
    """A symbol in upper case without accents and without white space around it."""
    return F.translate(F.upper(F.regexp_replace(symbol, r"(?U)^\s+|\s+\z", "")), *_accents())
