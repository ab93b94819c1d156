"""Document fingerprints from closed syncmers.

A k-mer -- here ``k`` consecutive words -- is an anchor if the smallest hash
among its runs of ``s`` words stands at its first or its last place.  Whether
a k-mer is chosen depends on its own words alone, so an edit changes only the
anchors that touch it, and equal passages have equal anchors wherever they
stand.  The fingerprint keeps the smallest distinct anchor hashes of the whole
text; comparing two fingerprints estimates the share of common anchors.

Only built-in column functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, functions as F

from switchboard.llm.columns import let, neighbours, words


def anchors(text: Column, k: int = 4, s: int = 2) -> Column:
    """Hashes of the closed syncmers of a text, in order, repeats included.

    A short text that has none gets one anchor, the hash of all its words; a
    null or blank text has none.
    """
    return let(placed_anchors(text, k, s), lambda found: F.transform(found, lambda a: a["anchor"]))


def placed_anchors(text: Column, k: int = 4, s: int = 2) -> Column:
    """The anchors of a whole text, each with the place of its first word, from 0, as ``anchor`` and ``word``."""
    if not 1 <= s < k:
        raise ValueError("the inner run must be shorter than the k-mer")
    last = k - s

    def chosen(inner: Column) -> Column:
        def anchor(first: Column, at: Column) -> Column:
            own = [first, *(F.get(inner, at + i) for i in range(1, last + 1))]
            edge = reduce(lambda a, b: a | b, (
                reduce(lambda a, b: a & b, (own[e] <= own[i] for i in range(1, last)), F.lit(True)) for e in (0, last)))
            return F.when(edge & own[last].isNotNull(), F.struct(F.xxhash64(*own[::s], own[last]).alias("anchor"), at.alias("word")))
        return F.filter(F.transform(inner, anchor), lambda a: a.isNotNull())

    def of_words(w: Column) -> Column:
        runs = w if s == 1 else F.slice(
            F.transform(w, lambda _, i: F.xxhash64(*(F.get(w, i + j) for j in range(s)))) if s > 2
            else neighbours(w, 1, lambda a, b: F.xxhash64(a, b)), 1, F.greatest(F.size(w) - (s - 1), F.lit(0)))
        hashed = F.transform(runs, lambda x: F.xxhash64(x)) if s == 1 else runs
        return F.when(F.size(w) == 0, F.array().cast("array<struct<anchor:bigint,word:int>>")).otherwise(
            let(let(hashed, chosen), lambda a: F.when(F.size(a) == 0, F.array(F.struct(
                F.xxhash64(w).alias("anchor"), F.lit(0).alias("word")))).otherwise(a)))

    return let(words(text), of_words)


def fingerprint(text: Column, k: int = 4, s: int = 2, most: int = 64) -> Column:
    """The ``most`` smallest distinct anchors, 32 bits each, ascending; empty for a text without words."""
    short = F.transform(anchors(text, k, s), lambda a: a.bitwiseAND(F.lit(0xFFFFFFFF)))
    return F.slice(F.sort_array(F.array_distinct(short)), 1, most)


def likeness(left: Column, right: Column, most: int = 64) -> Column:
    """Estimated share of common anchors, 0 to 1; 1 for two empty fingerprints.

    Of the ``most`` smallest anchors of both texts together, the share that
    both have.
    """
    def shared(union: Column) -> Column:
        return F.size(F.array_intersect(F.array_intersect(union, left), right)) / F.size(union)

    union = F.slice(F.sort_array(F.array_union(left, right)), 1, most)
    return F.coalesce(let(union, lambda u: F.when(F.size(u) > 0, shared(u))), F.lit(1.0))


def as_text(prints: Column) -> Column:
    """A fingerprint as one string of eight lower-case hex digits per anchor."""
    return F.lower(F.array_join(F.transform(prints, lambda a: F.lpad(F.hex(a), 8, "0")), ""))
