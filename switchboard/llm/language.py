"""Language identification with interpolated Kneser-Ney character models.

Each language gets a character model from a sample of its labelled documents.
The n-grams of all models lie in arrays sorted by hash, each with the languages
that have it, so that a text is scored by binary search and the models grow only
with what occurs.  The
language with the lowest cross-entropy per character wins; a text whose
cross-entropy is far beyond what held-back documents of that language have is
rejected.  Languages with few documents have the limits usual for the others.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

ORDER = 4
DISCOUNT = 0.75
UNSEEN = -math.log(140_000)  # a letter that a language doesn't have is any letter in Unicode
TOGETHER = 1 << 16  # characters of a text that are looked up at once
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def letters(text: str) -> str:
    """Lower-case words of letters between single blanks, with a blank at each end; empty without letters."""
    found = "".join(c if c.isalpha() else " " for c in text.lower()).split() if not text.isascii() else text.lower().translate(NO_LETTER).split()
    return f" {' '.join(found)} " if found else ""


NO_LETTER = {i: " " for i in range(128) if not chr(i).isalpha()}


def hashes(codes: np.ndarray, order: int) -> list[np.ndarray]:
    """For each length from 1 to ``order``, the hash of the n-gram that ends at each character.

    N-grams that would begin before the text have no meaning.
    """
    found = [(codes.astype(np.uint64) + np.uint64(1)) * FACTOR]
    for _ in range(1, order):
        longer = found[0].copy()
        longer[1:] += (found[-1][:-1] ^ (found[-1][:-1] >> np.uint64(29))) * FACTOR
        found.append(longer)
    return found


def gram_hashes(grams: list[str]) -> np.ndarray:
    """Hashes of n-grams of one length, equal to those that ``hashes`` finds in a text."""
    n = len(grams[0]) if grams else 1
    codes = np.frombuffer("".join(grams).encode("utf-32-le"), dtype="<u4")
    return hashes(codes, n)[-1][n - 1::n]


def kneser_ney(counts: dict[str, int], order: int = ORDER) -> tuple[dict[str, float], dict[str, float]]:
    """Interpolated probability of each n-gram's last character, and each context's weight for shorter ones.

    Shorter n-grams count how many different characters stand before them.
    """
    by_length = {order: counts}
    for n in range(order - 1, 0, -1):
        by_length[n] = Counter(gram[1:] for gram in by_length[n + 1])
    probability: dict[str, float] = {}
    weight: dict[str, float] = {}
    for n in range(1, order + 1):
        total: dict[str, int] = defaultdict(int)
        kinds: dict[str, int] = defaultdict(int)
        for gram, count in by_length[n].items():
            total[gram[:-1]] += count
            kinds[gram[:-1]] += 1
        for context in total:
            weight[context] = DISCOUNT * kinds[context] / total[context]
        for gram, count in by_length[n].items():
            shorter = probability[gram[1:]] if n > 1 else 1 / (len(by_length[1]) + 1)
            probability[gram] = (count - DISCOUNT) / total[gram[:-1]] + weight[gram[:-1]] * shorter
    return probability, weight


def gram_counts(texts: Iterable[str]) -> Counter:
    """How often each n-gram of the full length occurs in the letters of some texts."""
    found: Counter = Counter()
    for text in map(letters, texts):
        found.update(map("".join, zip(*(text[i:] for i in range(ORDER)))))
    return found


def usual(each: list[np.ndarray]) -> tuple[float, float, float]:
    """Mean of the characters' cross-entropies in some documents, and its variance between and within them."""
    means, sizes = np.array([e.mean() for e in each]), np.array([len(e) for e in each])
    mean = float(np.average(means, weights=sizes))
    return mean, float(np.average((means - mean) ** 2, weights=sizes)), float(np.average([e.var() for e in each], weights=sizes))


def changes(counts: dict[str, int], order: int = ORDER) -> pd.DataFrame:
    """What each n-gram of a language adds to the log probability of a character: ``length``, ``gram``, ``gain``, ``passed``.

    A character starts as an unseen one.  Each n-gram that ends with it adds its
    ``gain`` over the estimate from shorter ones, and each that ends before it
    adds the logarithm of its weight as a context, ``passed``.  The sum is the
    interpolated probability of the longest n-gram that the language has.
    """
    probability, weight = kneser_ney(counts, order)
    tables = []
    for n in range(1, order + 1):
        grams = [g for g in probability if len(g) == n]
        gains = [math.log(probability[g]) - (math.log(weight[g[:-1]] * probability[g[1:]]) if n > 1 else UNSEEN) for g in grams]
        only = [c for c in weight if len(c) == n and c not in probability]
        passed = [math.log(weight.get(g, 1.0)) for g in grams + only]
        tables.append(pd.DataFrame({"length": n, "gram": gram_hashes(grams + only).view(np.int64), "gain": gains + [0.0] * len(only),
                                    "passed": passed}))
    return pd.concat(tables, ignore_index=True)


@dataclass
class Grams:
    """The n-grams of one length: sorted hashes, where the rows of each begin, and a row for each language that has it."""

    keys: np.ndarray
    starts: np.ndarray
    language: np.ndarray
    gain: np.ndarray
    passed: np.ndarray
    both: np.ndarray

    @classmethod
    def of(cls, rows: pd.DataFrame) -> "Grams":
        hashed = rows["gram"].to_numpy().view(np.uint64)
        place = np.argsort(hashed, kind="stable")
        keys, starts = np.unique(hashed[place], return_index=True)
        gain, passed = rows["gain"].to_numpy()[place], rows["passed"].to_numpy()[place]
        return cls(keys, np.append(starts, len(hashed)), rows["language"].to_numpy(np.int64)[place], gain, passed, gain + passed)

    def rows(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many rows each of some keys has, and all these rows."""
        first = self.starts[at]
        sizes = self.starts[at + 1] - first
        ends = np.cumsum(sizes)
        return sizes, np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


@dataclass
class Models:
    """The models of all languages: n-grams by length, and each language's usual cross-entropy."""

    languages: list[str]
    grams: list[Grams]
    limits: np.ndarray

    @classmethod
    def of(cls, counts: dict[str, dict[str, int]], order: int = ORDER) -> "Models":
        """Models from the n-grams of each language."""
        return cls.joined(pd.concat([changes(found, order).assign(lang=language) for language, found in counts.items()]))

    @classmethod
    def joined(cls, rows: pd.DataFrame) -> "Models":
        """Models from the ``changes`` of all languages, with the language as ``lang``.

        A letter that a language doesn't have is as unlikely in all of them, so
        that a language with few letters doesn't win texts in other scripts.
        """
        languages = sorted(rows["lang"].unique())
        rows = rows.assign(language=pd.Categorical(rows["lang"], languages).codes)
        return cls(languages, [Grams.of(r) for _, r in rows.groupby("length")], np.full((len(languages), 3), np.inf))

    def looked_up(self, text: str) -> Iterator[tuple[Grams, np.ndarray, np.ndarray, np.ndarray]]:
        """The n-grams of a text: their table, places of their last characters, and their numbers of rows and rows."""
        hashed = hashes(np.frombuffer(text.encode("utf-32-le"), dtype="<u4"), len(self.grams))
        for n, grams in enumerate(self.grams):
            for start in range(n, len(text), TOGETHER):
                wanted = hashed[n][start:start + TOGETHER]
                at = np.searchsorted(grams.keys, wanted)
                hit = np.flatnonzero(grams.keys.take(at, mode="clip") == wanted)
                if len(hit):
                    yield grams, hit + start, *grams.rows(at[hit])

    def totals(self, text: str) -> np.ndarray:
        """The log probability of all characters but the first, for each language."""
        total = np.full(len(self.languages), UNSEEN * (len(text) - 1))
        codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
        for n, (grams, hashed) in enumerate(zip(self.grams, hashes(codes, len(self.grams)))):
            for start in range(n, len(text), TOGETHER):
                wanted = hashed[start:start + TOGETHER]
                at = grams.keys.searchsorted(wanted)
                known = grams.keys.take(at, mode="clip") == wanted
                # The first character is given, and nothing follows the last.
                if start == 0 and known[0]:
                    own = slice(grams.starts[at[0]], grams.starts[at[0] + 1])
                    total[grams.language[own]] -= grams.gain[own]
                if start + len(wanted) == len(text) and known[-1]:
                    own = slice(grams.starts[at[-1]], grams.starts[at[-1] + 1])
                    total[grams.language[own]] -= grams.passed[own]
                at = at[known]
                if len(grams.keys) < len(at):  # few n-grams that repeat: each once, times its count
                    count = np.bincount(at)
                    at = np.flatnonzero(count)
                    sizes, rows = grams.rows(at)
                    total += np.bincount(grams.language[rows], grams.both[rows] * np.repeat(count[at], sizes), len(total))
                elif len(at):
                    rows = grams.rows(at)[1]
                    total += np.bincount(grams.language[rows], grams.both[rows], len(total))
        return total

    def logarithms(self, text: str, at: int) -> np.ndarray:
        """The log probability of each character but the first in one language."""
        each = np.full(len(text) + 1, UNSEEN)
        for grams, places, sizes, rows in self.looked_up(text):
            own = grams.language[rows] == at
            places, rows = np.repeat(places, sizes)[own], rows[own]
            each[places] += grams.gain[rows]
            each[places + 1] += grams.passed[rows]
        return each[1:-1]

    def identify(self, text: str | None, strictness: float = 15.0) -> tuple[str, float, bool]:
        """The language, a score from 0 to 1, and whether the text is accepted as that language.

        A text is rejected if its cross-entropy is ``strictness`` standard
        deviations above the mean of its language, for a text of its length:
        in no known language rather than in two of them.
        """
        plain = letters(text or "")
        if not plain or not self.languages:
            return "und", 0.0, False
        n = len(plain) - 1
        entropy = -self.totals(plain) / n
        best = int(entropy.argmin())
        score = 1 / np.exp((entropy[best] - entropy) * min(n, 50)).sum()
        mean, between, within = self.limits[best]
        accepted = not entropy[best] > mean + strictness * math.sqrt(between + within / n)
        return self.languages[best], float(score), accepted

    def calibrate(self, texts: dict[str, list[str]], few: dict[str, list[str]] | None = None) -> None:
        """Set each language's usual cross-entropy: its mean, and its variance between and within documents.

        ``texts`` were held back from the models.  A language with fewer than
        two of them gets the medians of the others: a model of few documents is
        flat, and by its own measure noise would be usual.  If no language has
        enough, those in ``few``, with all their documents, are cross-validated.
        """
        for at, language in enumerate(self.languages):
            each = [-self.logarithms(t, at) for t in map(letters, texts.get(language, [])) if len(t) > 2]
            if len(each) > 1:
                self.limits[at] = usual(each)
        known = np.isfinite(self.limits[:, 0])
        if not known.any():
            for at, language in enumerate(self.languages):
                each = self.cross_validated((few or {}).get(language, []))
                if each:
                    self.limits[at] = usual(each)
            known = np.isfinite(self.limits[:, 0])
        if known.any():
            self.limits[~known] = np.median(self.limits[known], axis=0)

    def cross_validated(self, texts: list[str], folds: int = 5) -> list[np.ndarray]:
        """The characters' cross-entropies in each text, by models of the texts in other folds."""
        texts = [t for t in map(letters, texts) if len(t) > 2]
        if len(texts) == 1:  # its two halves
            words = texts[0].split()
            texts = [t for t in map(" ".join, (words[::2], words[1::2])) if t]
        found = []
        for fold in range(min(folds, len(texts))):
            counts = gram_counts(t for i, t in enumerate(texts) if i % folds != fold)
            if counts:
                model = Models.of({"": counts})
                found += [-model.logarithms(letters(t), 0) for t in texts[fold::folds]]
        return found


def train(labelled: DataFrame, per_language: int = 1000, held_back: int = 100) -> Models:
    """Models from the columns ``doc_id``, ``text`` and ``lang``; rows with a null are left out.

    The sample has about ``per_language`` documents of every language, chosen
    by the hash of their id; ``held_back`` more of each,
    or the same share of a language with fewer documents, calibrate the
    rejection.  Languages of which that share would be under five documents
    hold none back.  N-grams are counted by Spark over whole texts.
    """
    usable = labelled.select("doc_id", "text", "lang").dropna()
    sizes = usable.groupBy("lang").agg(F.count("*").alias("size")).collect()
    # One row per language, as in the models themselves, so texts need no shuffle.
    known = labelled.sparkSession.createDataFrame(sizes, "lang string, size bigint")
    usable, size = usable.join(F.broadcast(known), "lang"), F.col("size")
    most = per_language + held_back
    share = F.floor(size * held_back / most)
    is_few = share < 5
    is_aside = ~is_few & (F.col("draw") < F.least(F.lit(held_back), share))
    drawn = (usable.withColumn("draw", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30) * size)
             .where(F.col("draw") < most).withColumn("aside", is_aside).withColumn("few", is_few))

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                found = gram_counts(texts)
                yield pd.DataFrame({"lang": language, "gram": list(found), "n": list(found.values())})

    def learned(rows: pd.DataFrame) -> pd.DataFrame:
        return changes(dict(zip(rows["gram"], rows["n"].tolist()))).assign(lang=rows["lang"].iloc[0])

    counted = (drawn.where("not aside").select("lang", "text").mapInPandas(grams, "lang string, gram string, n bigint")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    found = counted.groupBy("lang").applyInPandas(learned, "length int, gram bigint, gain double, passed double, lang string").toPandas()
    if found.empty:
        return Models([], [], np.zeros((0, 3)))
    models = Models.joined(found)
    measured = drawn.where("aside or few").select("lang", "text", "few").toPandas()
    aside, few = ({language: list(texts) for language, texts in rows.groupby("lang")["text"]}
                  for rows in (measured[~measured["few"]], measured[measured["few"]]))
    models.calibrate(aside, few)
    return models


def identified(docs: DataFrame, models: Models, keep: bool = False) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``accepted`` of every row, from its text alone.

    A null text and a text without letters are ``und`` with the score 0 and
    are not accepted.  With ``keep`` all columns of ``docs`` stay; those with
    the name of a result are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @pandas_udf("lang_pred string, score double, accepted boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.identify(t) for t in texts], columns=["lang_pred", "score", "accepted"])

    found = (docs if keep else docs.select("doc_id", "text")).withColumn("_found", identify("text"))
    for name in ("lang_pred", "score", "accepted"):
        found = found.withColumn(name, F.col("_found")[name])
    return found.drop("_found") if keep else found.drop("_found", "text")
