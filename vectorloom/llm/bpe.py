"""Byte-level BPE that encodes shared beginnings of words once."""

from __future__ import annotations

import hashlib
import json
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# How this kind of tokenizer cuts text into words before it merges bytes.
WORDS = r""" ?\p{L}+|'(?:[stmd]|re|ve|ll)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same for texts without characters that the two libraries class differently; it takes half the time.
PLAIN_WORDS = r""" ?[^\W\d_]+|'(?:[stmd]|re|ve|ll)| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def word_splitter() -> Callable[[str], list[str]]:
    """``WORDS`` as a function from a text to its words."""
    every = "".join(chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000)
    other = set()
    for exact, plain in ((r"\p{L}", r"[^\W\d_]"), (r"\p{N}", r"\d"), (r"\s", r"\s")):
        other |= set(regex.findall(exact, every)) ^ set(re.findall(plain, every))
    exact, plain = regex.compile(WORDS).findall, re.compile(PLAIN_WORDS).findall
    return lambda text: plain(text) if other.isdisjoint(text) else exact(text)


def byte_letters() -> dict[str, int]:
    """The printable letters that stand for the 256 bytes in vocabulary files: themselves, or the next free ones from 256."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Vocabulary:
    """Tokens as bytes, merges with their ranks, and special strings, from a tokenizer's JSON text."""

    ids: dict[bytes, int]
    ranks: dict[tuple[bytes, bytes], int]
    special: dict[str, int]
    fits: dict[tuple[int, int], bool] = field(default_factory=dict)

    @classmethod
    def parse(cls, text: str) -> Vocabulary:
        file, letters = json.loads(text), byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in file["model"]["merges"]]
        ranks = {(raw(a), raw(b)): i for i, (a, b) in enumerate(pairs)}
        made = {a + b for a, b in ranks}
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        ids = {raw(t): i for t, i in file["model"]["vocab"].items() if t not in special}
        ids = {t: i for t, i in ids.items() if len(t) == 1 or t in made}  # what merging can give
        return cls(ids, ranks, special)

    def __post_init__(self) -> None:
        self.bytes = [b""] * (1 + max([*self.ids.values(), *self.special.values()]))
        for token, i in [*self.ids.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.bytes[i] = token
        # What stands at a token's left and right edge while merging builds it, each with the rank of the
        # merge that takes it away.  A merge always ranks after those that made its parts.
        self.left: dict[bytes, list[tuple[bytes, int]]] = {}
        self.right: dict[bytes, list[tuple[bytes, int]]] = {}
        never = len(self.ranks)
        for token in sorted(self.ids, key=len):
            parts = self.merged(token, last=True)
            if len(token) == 1:
                self.left[token] = self.right[token] = [(token, never)]
            elif len(parts) == 2 and parts in self.ranks and parts[0] in self.left and parts[1] in self.right:
                rank = self.ranks[parts]
                self.left[token] = [*self.left[parts[0]][:-1], (parts[0], rank), (token, never)]
                self.right[token] = [*self.right[parts[1]][:-1], (parts[1], rank), (token, never)]
        # A token that merging never leaves whole can't be the last one of anything.
        self.ids = {t: i for t, i in self.ids.items() if t in self.left}
        self.longest: dict[bytes, int] = {}  # of the tokens with the same last three bytes
        for token in self.ids:
            self.longest[token[-3:]] = max(len(token), self.longest.get(token[-3:], 0))
        self.packed = [i.to_bytes(4, "little") for i in range(len(self.bytes))]

    def merged(self, word: bytes, last: bool = False) -> tuple[bytes, ...]:
        """Merge the pair of lowest rank, leftmost first, until no pair merges (``last``: or two parts are left)."""
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > 1 + last:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return tuple(parts)

    def follows(self, before: int, token: int) -> bool:
        """Whether the two tokens, side by side, are what merging makes of their bytes.

        They are unless some merge across their border comes before both of its parts are taken away.
        """
        pair = before, token
        known = self.fits.get(pair)
        if known is None:
            if len(self.fits) >= 500_000:
                self.fits.clear()
            rank, never = self.ranks.get, len(self.ranks)
            known = self.fits[pair] = not any(
                (r := rank((a, b), never)) < gone and r <= lost and r < never
                for a, gone in self.right[self.bytes[before]] for b, lost in self.left[self.bytes[token]])
        return known


def encode_words(vocabulary: Vocabulary, words: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """The token ids of distinct words, packed in 32 bits each, by one depth-first walk over the trie of the words.

    The state of a trie node is the last token of the encoding of the bytes down to it.  It is the one
    token that ends there and may follow the state of the node where it begins, so an encoding is read off
    backwards, and a beginning that many words share is worked out once.
    """
    ids, fits, follows = vocabulary.ids.get, vocabulary.fits.get, vocabulary.follows
    longest, tokens, packed = vocabulary.longest.get, vocabulary.bytes, vocabulary.packed
    # Sorted words enter the trie in depth-first order: only the path to the last word is needed.
    path, states = b"", []
    for word in sorted(words):
        shared = 0
        for a, b in zip(path, word):
            if a != b:
                break
            shared += 1
        del states[shared:]
        for end in range(shared + 1, len(word) + 1):
            for start in range(max(0, end - longest(word[end - 3:end], 2)) if end > 2 else 0, end):
                token = ids(word[start:end])
                if token is not None:
                    if not start:
                        break
                    fit = fits((states[start - 1], token))
                    if fit or fit is None and follows(states[start - 1], token):
                        break
            states.append(token)
        path, out, end = word, [], len(word)
        while end:
            out.append(packed[states[end - 1]])
            end -= len(tokens[states[end - 1]])
        yield word, b"".join(out[::-1])


@lru_cache(maxsize=1)
def codec(tokenizer: str) -> Codec:
    """One codec per Python worker, so that later tasks find its words."""
    return Codec(Vocabulary.parse(tokenizer))


class Codec:
    """Encodes and decodes whole texts; remembers the words of earlier ones up to a bound."""

    def __init__(self, vocabulary: Vocabulary, remembered: int = 500_000) -> None:
        self.vocabulary, self.remembered = vocabulary, remembered
        self.known: dict[str, bytes] = {}
        self.split = word_splitter()
        special = sorted(vocabulary.special, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, special)) + ")").split if special else lambda text: [text]

    def words(self, text: str) -> list[str]:
        parts = self.cut(text)
        if len(parts) == 1:
            return self.split(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.split(part))]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        held, size = [], 0
        for text in texts:
            held.append(self.words(text))
            size += len(text)
            if size > 1 << 20:
                yield from self._encode(held)
                held, size = [], 0
        yield from self._encode(held)

    def _encode(self, texts: list[list[str]]) -> Iterator[bytes]:
        new = set().union(*texts).difference(self.known)
        if len(self.known) + len(new) > self.remembered:
            self.known.clear()
            new = set().union(*texts)
        special = self.vocabulary.special
        self.known |= {w: self.vocabulary.packed[special[w]] for w in new if w in special}
        for word, ids in encode_words(self.vocabulary, [w.encode("utf-8", "replace") for w in new if w not in special]):
            self.known[word.decode()] = ids
        for words in texts:
            yield b"".join(map(self.known.__getitem__, words))

    def decode(self, ids: bytes) -> bytes:
        """The bytes of a text; what is not valid UTF-8 in them is the caller's to replace."""
        return b"".join(map(self.vocabulary.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def bpe_round_trip(tokenizer: str, text: str | Column = "text") -> Column:
    """``n_tokens, ids_sha256, decoded_sha256`` of every whole text, encoded and decoded again.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer; special strings in a text become
    their own ids.  A null text counts as an empty one, which has no tokens.
    """
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = codec(tokenizer)
        for texts in batches:
            rows = []
            for ids in own.encode([x if isinstance(x, str) else "" for x in texts]):
                decoded = own.decode(ids).decode("utf-8", "replace").encode()
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests.asNondeterministic()(text)
