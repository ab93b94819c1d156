"""Byte-level BPE encoding by dynamic programming over prefixes.

BPE gives every prefix of a piece of text exactly one encoding, so one token
per prefix -- its last one -- describes the encodings of all prefixes.  An
automaton over the vocabulary follows suffix links to list the tokens that end
at each byte; the one that may stand behind the last token of the prefix
before it is the last token of this prefix.  Following these tokens back from
the end gives the ids, without running any merge.

Two tokens may stand side by side if no merge across their boundary would have
come before both of them were complete.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

# The split pattern of the byte-level pre-tokenizer.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NEVER = 1 << 60
# Words up to this many characters are encoded together.
SHORT = 64


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files, with its byte.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Spaced(Exception):
    """A blank has more white space next to it."""


class Remembered(dict):
    """Results of a function by argument; starts afresh when it holds ``most`` of them."""

    def __init__(self, function: Callable, most: int):
        super().__init__()
        self.function, self.most = function, most

    def __missing__(self, key: Hashable):
        if len(self) >= self.most:
            self.clear()
        self[key] = value = self.function(key)
        return value


class Table:
    """Whole numbers by whole numbers, looked up for many keys at once."""

    def __init__(self, entries: dict[int, int]):
        bits = (4 * len(entries)).bit_length()
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.values = np.full(1 << bits, -1, dtype=np.int64), np.zeros(1 << bits, dtype=np.int64)
        keys, values = np.array(list(entries), dtype=np.int64), np.array(list(entries.values()), dtype=np.int64)
        at = self.slots(keys)
        while len(keys):
            free = self.keys[at] < 0
            self.keys[at[free]] = keys[free]
            placed = self.keys[at] == keys
            self.values[at[placed]] = values[placed]
            keys, values, at = keys[~placed], values[~placed], at[~placed] + 1 & self.last

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def get(self, keys: np.ndarray, default: int) -> np.ndarray:
        at = self.slots(keys)
        held = self.keys[at]
        found = np.where(held == keys, self.values[at], default)
        left = np.flatnonzero((held != keys) & (held >= 0))  # keys that had to go to a later slot, if anywhere
        while len(left):
            at[left] = at[left] + 1 & self.last
            held = self.keys[at[left]]
            hit = held == keys[left]
            found[left[hit]] = self.values[at[left[hit]]]
            left = left[~hit & (held >= 0)]
        return found


class ByteBpe:
    """Encoder and decoder for one vocabulary.

    ``remembered`` bounds how many words an encoder keeps with their ids, and
    how many pairs of tokens with whether they may stand side by side.
    """

    def __init__(self, path: str, remembered: int = 600_000):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        alphabet = byte_alphabet()
        raw = {token: bytes(alphabet[c] for c in token) for token in spec["model"]["vocab"]}
        ids = spec["model"]["vocab"]
        self.size = max([*ids.values(), *(t["id"] for t in spec["added_tokens"])]) + 1
        self.text = [b""] * self.size
        for token, number in ids.items():
            self.text[number] = raw[token]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for token, number in self.special.items():
            self.text[number] = token.encode()
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pieces, self.letters = regex.compile(PIECES), regex.compile(r" ?\p{L}+")

        # When each token comes into being, and the two tokens it is merged from.
        self.born = [-1] * self.size
        self.parts: list[tuple[int, int] | None] = [None] * self.size
        self.joined: dict[tuple[int, int], int] = {}
        for when, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = ids[left], ids[right]
            whole = ids[left + right]
            self.joined.setdefault(pair, when)
            if self.parts[whole] is None:
                self.born[whole], self.parts[whole] = when, pair
        self.automaton = ahocorasick.Automaton()
        for token, number in ids.items():
            parts = self.parts[number]
            if len(raw[token]) == 1 or parts and self.apart(*parts, self.born[number]):
                self.automaton.add_word(raw[token].decode("latin-1"), number)
        self.automaton.make_automaton()
        self.lengths = [len(t) for t in self.text]
        self.build_arrays()
        # A pair is one number, which is looked up faster than a tuple.
        self.fits = Remembered(lambda pair: self.apart(*divmod(pair, self.size)), remembered)
        self.words = Remembered(self.word, remembered)
        self.bare = Remembered(self.packed, remembered // 4)  # pieces without a blank before them
        self.marks = {mark: self.chunk(mark) for mark in ".,;:!?"}

    def word(self, text: str) -> bytes:
        """The ids of a blank and the text after it, up to the next blank.

        Letters alone are one piece, and a mark behind them is another.
        """
        if text.isalpha():
            return self.packed(" " + text)
        if text[-1:] in self.marks and text[:-1].isalpha():
            return self.words[text[:-1]] + self.marks[text[-1]]
        if not text or text[0].isspace() or text[-1].isspace():
            raise Spaced
        return self.chunk(" " + text)

    def apart(self, left: int, right: int, until: int = NEVER) -> bool:
        """Whether no merge across the boundary of two tokens happens before ``until``.

        Goes back in time: the token that was completed last is undone first.
        Of merges of the same kind the leftmost happens first.
        """
        while self.joined.get((left, right), NEVER) >= until:
            if self.born[left] < 0 and self.born[right] < 0:
                return True
            if self.born[left] > self.born[right]:
                until, left = self.born[left], self.parts[left][1]
            else:
                until, right = self.born[right] + 1, self.parts[right][0]
        return False

    def piece(self, data: bytes) -> list[int]:
        """The ids of one piece of the split pattern."""
        last = [-1] * (len(data) + 1)
        fits, lengths, size, done = self.fits, self.lengths, self.size, -1
        for at, token in self.automaton.iter(data.decode("latin-1")):
            if at != done:
                before = at + 1 - lengths[token]
                if not before or fits[last[before] * size + token]:
                    last[at + 1], done = token, at
        found, end = [], len(data)
        while end:
            token = last[end]
            found.append(token)
            end -= lengths[token]
        return found[::-1]

    def build_arrays(self) -> None:
        """The same rules as arrays, for many pieces at once."""
        self.sizes, self.born_at = np.array(self.lengths, dtype=np.int64), np.array(self.born, dtype=np.int64)
        self.left_part, self.right_part = np.array([p or (0, 0) for p in self.parts], dtype=np.int64).T
        self.merges = Table({left * self.size + right: when for (left, right), when in self.joined.items()})
        # The automaton's tokens as a tree of bytes: node 0 is its root.
        edges, tokens = {}, [-1]
        for word, token in self.automaton.items():
            node = 0
            for byte in word.encode("latin-1"):
                following = edges.setdefault(node * 256 + byte, len(tokens))
                if following == len(tokens):
                    tokens.append(-1)
                node = following
            tokens[node] = token
        self.edges, self.tokens = Table(edges), np.array(tokens, dtype=np.int64)
        # Most steps are the first two from the root: the node by both bytes.
        self.two = self.edges.get(np.repeat(self.edges.get(np.arange(256), 0), 256) * 256 + np.tile(np.arange(256), 256), 0)
        self.one = self.tokens[self.edges.get(np.arange(256), 0)]
        # Verdicts on pairs; pairs can replace each other, so the size is fixed.
        self.judged, self.verdicts = np.full(1 << 21, -1, dtype=np.int64), np.zeros(1 << 21, dtype=bool)

    def all_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``apart`` for many pairs."""
        found, at, until = np.zeros(len(left), dtype=bool), np.arange(len(left)), np.full(len(left), NEVER)
        while len(at):
            whole = self.merges.get(left * self.size + right, NEVER) >= until
            at, left, right = at[whole], left[whole], right[whole]
            one, other = self.born_at[left], self.born_at[right]
            single = (one < 0) & (other < 0)
            found[at[single]] = True
            at, left, right, one, other = (x[~single] for x in (at, left, right, one, other))
            later = one > other
            until = np.where(later, one, other + 1)
            left, right = np.where(later, self.right_part[left], left), np.where(later, right, self.left_part[right])
        return found

    def all_fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``all_apart`` with the verdicts remembered."""
        pairs = left * self.size + right
        slots = (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(43)).astype(np.int64)
        found = self.verdicts[slots]
        new = np.flatnonzero(self.judged[slots] != pairs)
        if len(new):
            found[new] = self.all_apart(left[new], right[new])
            self.judged[slots[new]], self.verdicts[slots[new]] = pairs[new], found[new]
        return found

    def short_pieces(self, joined: bytes, starts: np.ndarray) -> list[bytes]:
        """The ids of pieces that lie one after another, as little-endian unsigned 32-bit integers.

        Finds the tokens of all pieces first, one byte longer at a time.  The
        dynamic programme then goes from prefix to prefix as in ``piece``, each
        step over all pieces that are long enough.
        """
        data, ends = np.frombuffer(joined, dtype=np.uint8).astype(np.int64), np.append(starts[1:], len(joined))
        begin, stop = np.arange(len(data)), np.repeat(ends, ends - starts)
        place, matches = begin - np.repeat(starts, ends - starts), [(begin, self.one[data])]
        begin = np.flatnonzero(begin + 1 < stop)
        node, length = self.two[data[begin] * 256 + data[begin + 1]], 2
        while len(begin):
            token = self.tokens[node]
            matches.append((begin[token >= 0], token[token >= 0]))
            go = np.flatnonzero((node > 0) & (begin + length < stop[begin]))
            begin = begin[go]
            node, length = self.edges.get(node[go] * 256 + data[begin + length], 0), length + 1
        begin, token = (np.concatenate(x) for x in zip(*matches))
        reach = place[begin] + self.sizes[token]
        order = np.argsort(reach.astype(np.int16), kind="stable")
        begin, token, bounds = begin[order], token[order], np.cumsum(np.bincount(reach)).tolist()
        last = np.full(len(data) + 1, -1, dtype=np.int64)  # of the prefix that ends before each byte
        for low, high in zip(bounds, bounds[1:]):
            b, t = begin[low:high], token[low:high]
            whole = place[b] == 0
            last[b[whole] + self.sizes[t[whole]]] = t[whole]
            b, t = b[~whole], t[~whole]
            fits = self.all_fit(last[b], t)
            last[b[fits] + self.sizes[t[fits]]] = t[fits]
        return self.followed_back(last, starts, ends)

    def followed_back(self, last: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The tokens that lead back from the end of each piece to its start."""
        chosen, at, start = np.zeros(len(last), dtype=bool), ends, starts
        while len(at):
            chosen[at] = True
            at = at - self.sizes[last[at]]
            at, start = at[at > start], start[at > start]
        places = np.flatnonzero(chosen)
        data = last[places].astype("<u4").tobytes()
        cuts = (4 * np.searchsorted(places, ends, side="right")).tolist()
        return [data[a:b] for a, b in zip([0, *cuts], cuts)]

    def learn(self, words: set[str]) -> None:
        """Remember the ids of new words, encoding all letters that follow a blank together."""
        letters = {w for w in words if w.isalpha()}
        others = set(self.letters.findall(" " + " ".join(words - letters)))
        bare = {p for p in others if p[0] != " "}
        letters.update(p[1:] for p in others - bare)
        for memory, blank, pieces in ((self.words, " ", letters), (self.bare, "", bare)):
            if len(memory) + len(pieces) > memory.most:
                memory.clear()
            new = [p for p in pieces if len(p) <= SHORT and p not in memory]
            if new:
                lengths = np.fromiter((len((blank + p).encode()) for p in new), dtype=np.int64, count=len(new))
                joined = blank + blank.join(new)
                memory.update(zip(new, self.short_pieces(joined.encode(), np.cumsum(lengths) - lengths)))

    def chunk(self, text: str) -> bytes:
        """The ids of a text without special tokens, as little-endian unsigned 32-bit integers."""
        return b"".join(self.words[p[1:]] if p[0] == " " and p[1:].isalpha() else self.bare[p] for p in self.pieces.findall(text))

    def packed(self, piece: str) -> bytes:
        ids = self.piece(piece.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def plain(self, words: list[str]) -> bytes:
        """Like ``chunk`` for a text split at its blanks, but words between single blanks are looked up first.

        The pattern joins a blank to what follows it and never to what stands
        before, unless more white space lies next to it; a stretch with such
        white space is encoded as a whole.
        """
        head, *rest = words
        if not head[-1:].isspace():
            try:
                return self.chunk(head) + b"".join(map(self.words.__getitem__, rest))
            except Spaced:
                pass
        found, held = [], head
        for part in rest:
            if held[-1:].isspace() or not part or part[0].isspace():
                held += " " + part
            else:
                found.append(self.chunk(held))
                held = " " + part
        return b"".join(found) + self.chunk(held)

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        if self.special_pattern is None or not self.special_pattern.search(text):
            return self.plain(text.split(" "))
        return b"".join(np.array([self.special[part]], dtype="<u4").tobytes() if part in self.special else self.plain(part.split(" "))
                        for part in self.special_pattern.split(text) if part)

    def encode_all(self, texts: Iterable[str | None], together: int = 1 << 20) -> Iterator[bytes]:
        """The ids of each text; the new words of about ``together`` characters are encoded at once."""
        texts = [t or "" for t in texts]
        groups = np.cumsum([len(t) for t in texts]) // together
        for _, group in groupby(zip(groups.tolist(), texts), key=itemgetter(0)):
            held = [text for _, text in group]
            split = [text.split(" ") for text in held]
            self.learn(set().union(*split) - self.words.keys())
            for text, words in zip(held, split):
                special = self.special_pattern is not None and self.special_pattern.search(text)
                yield self.encode(text) if special or not text else self.plain(words)

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.text.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode("utf-8", "replace")


_loaded: dict[str, ByteBpe] = {}


def loaded(path: str) -> ByteBpe:
    """The encoder for a vocabulary file, made once in each Python worker."""
    if path not in _loaded:
        _loaded[path] = ByteBpe(path)
    return _loaded[path]


def default_vocabulary() -> str:
    """The byte-level vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every document: ``doc_id``, ``ids`` (binary, unsigned 32-bit little-endian).

    A null or empty text has no ids.  Rows are independent: repeated rows and
    null ids give one row each; other columns are ignored.
    """
    @pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(loaded(vocabulary).encode_all(texts), dtype=object)

    return docs.select("doc_id", encode("text").alias("ids"))


def decoded(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """The columns ``doc_id`` and ``ids`` with the ``text`` they stand for; null ids give an empty text."""
    @pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([loaded(vocabulary).decode(i or b"") for i in ids], dtype=object)

    return tokens.select("doc_id", "ids", decode("ids").alias("text"))


def round_trips(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the SHA-256 of each document's ids and of the text decoded from them."""
    return decoded(encoded(docs, vocabulary), vocabulary).select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
