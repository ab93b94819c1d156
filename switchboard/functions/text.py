"""Roster text helpers: accent folding and initials."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@cache
def _fold_table() -> tuple[str, str]:
    """Characters to replace and what to replace them with, for ``translate``.

    Built from the Unicode database: a character becomes the base letter left
    when its canonical decomposition loses its combining marks.  Combining
    marks themselves stand last and have no replacement, which removes them.
    Syllables that decompose into several letters (Hangul) stay whole.
    """
    letters, marks = {}, []
    for char in map(chr, range(0xC0, 0x30000)):
        kept = "".join(c for c in unicodedata.normalize("NFD", char) if not unicodedata.combining(c))
        if not kept:
            marks.append(char)
        elif kept != char and len(kept) == 1:
            letters[char] = kept
    return "".join([*letters, *marks]), "".join(letters.values())


def fold_accents(text: Column | str) -> Column:
    """Remove accents: 'Ínbelito Belzúaga' -> 'Inbelito Belzuaga'; case is kept."""
    text = F.col(text) if isinstance(text, str) else text
    return F.translate(text, *_fold_table())


def initial(text: Column | str) -> Column:
    """Upper-cased first character of a text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.upper(F.substring(text, 1, 1))
