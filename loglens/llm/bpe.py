"""Byte-pair encoding and decoding with an index of pair occurrences.

The distinct words of a batch of texts are laid out as one array of symbols. An index maps
each pair that has a merge rank to all its positions in the batch; ranks are applied in
ascending order, each at all its positions at once, and the pairs that a merge creates
join the index. One pass over the ranks in use thus encodes every word of the batch.

Reads vocabulary files of the `tokenizers` library whose model is byte-level BPE with a
word-end suffix, on lower-cased text without white space. Added tokens that occur in a
text are recognised as that library does. Decoding joins the tokens' strings by a space.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A task forgets the words it has encoded beyond this many, to bound its memory.
REMEMBERED_WORDS = 400_000
#: Words merged at once; the index takes about a kilobyte for each.
MERGED_WORDS = 65_536
#: Where whole encodings are returned, texts encoded at once and words remembered between them: ids and decoded texts take memory too.
TEXTS_AT_ONCE, REMEMBERED_WITH_TEXTS = 500, 60_000

#: White space as Unicode defines it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_SPACE}\p{{L}}\p{{N}}]+")
_ASCII_WORD = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^{_SPACE}a-z0-9]+")
_DEAD, _EDGE = -2, -1


@dataclass(frozen=True)
class Vocabulary:
    """Merges sorted by pair, the ids of single bytes inside and at the end of a word, and the token strings."""

    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    inner: np.ndarray
    final: np.ndarray
    tokens: list[str]
    added: dict[str, int]

    @property
    def width(self) -> int:
        return len(self.tokens)


def load_vocabulary(path: str) -> Vocabulary:
    """Read a vocabulary file; refuses one whose merges could create a pair of lower rank than their own."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    ids, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = [""] * (max(chain(ids.values(), added.values())) + 1)
    for token, i in chain(ids.items(), added.items()):
        tokens[i] = token
    merges = [(ids[a], ids[b], ids[a + b]) for a, b in spec["model"]["merges"]]
    made = {c: rank for rank, (_, _, c) in enumerate(merges)}
    if len(made) < len(merges) or any(made.get(part, -1) >= rank for rank, (a, b, _) in enumerate(merges) for part in (a, b)):
        raise ValueError(f"{path}: merges are not in the order in which their parts arise")
    table = np.array(merges, np.int64).reshape(-1, 3)
    pairs = table[:, 0] * len(tokens) + table[:, 1]
    order = np.argsort(pairs)
    letters = _byte_letters()
    single = lambda end: np.array([ids[c + end] for c in letters], np.int64)
    return Vocabulary(pairs[order], order, table[:, 2], single(""), single(suffix), tokens, added)


def encoded(vocabulary: Vocabulary, text: Column) -> Column:
    """Struct (ids, decoded) of a text column: token ids, and the text they decode to. A null text has no tokens."""

    @F.pandas_udf("ids array<int>, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(vocabulary, REMEMBERED_WITH_TEXTS)
        for texts in batches:
            yield from _encoded_parts(encoder, texts)

    return encode(text)


def _encoded_parts(encoder: Encoder, texts: pd.Series) -> Iterator[pd.DataFrame]:
    """Ids and decoded text of each text, in frames of a bounded number of them."""
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        split = encoder.split(texts.iloc[start : start + TEXTS_AT_ONCE])
        rows = [(np.fromstring(" ".join([encoder.known[w][1] for w in words]), np.int32, sep=" "), encoder.decode(words)) for words in split]
        yield pd.DataFrame(rows, columns=["ids", "decoded"])


def encoding_digests(vocabulary: Vocabulary, text: Column) -> Column:
    """Struct (n_tokens, ids_sha256, decoded_sha256) of a text column, without carrying the ids themselves.

    The digests are of the decimal ids joined by a space and of the decoded text in UTF-8.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            rows = []
            for words in encoder.split(texts):
                found = [encoder.known[w] for w in words]
                ids, decoded = (" ".join([f[k] for f in found]) for k in (1, 2))
                rows.append((sum([f[0] for f in found]), sha256(ids.encode()).hexdigest(), sha256(decoded.encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)


class Encoder:
    """Splits texts into words and keeps, for each word met: token count, ids and tokens, both joined by a space."""

    def __init__(self, vocabulary: Vocabulary, remembered: int = REMEMBERED_WORDS):
        self.vocabulary, self.remembered = vocabulary, remembered
        self.added = re.compile("|".join(map(re.escape, sorted(vocabulary.added, key=len, reverse=True))) or r"(?!)")
        self.reset()

    def reset(self) -> None:
        self.known = {token: (1, str(i), token) for token, i in self.vocabulary.added.items()}

    def split(self, texts: pd.Series) -> Iterator[list[str]]:
        """Words of each text, all of them encoded before the first text's are returned.

        Texts are split twice, so that only the distinct words of a batch are held at once.
        """
        if len(self.known) > self.remembered:
            self.reset()
        fresh: set[str] = set()
        for text in texts:
            fresh |= set(self._words(text)).difference(self.known)
        words = sorted(fresh)
        for start in range(0, len(words), MERGED_WORDS):
            self._encode(words[start : start + MERGED_WORDS])
        return map(self._words, texts)

    def decode(self, words: list[str]) -> str:
        return " ".join([self.known[w][2] for w in words])

    def _words(self, text: str | None) -> list[str]:
        if not text:
            return []
        words, at = [], 0
        for token in self.added.finditer(text):
            words += _plain_words(text[at : token.start()])
            words.append(token[0])
            at = token.end()
        return words + _plain_words(text[at:]) if at else _plain_words(text)

    def _encode(self, words: list[str]) -> None:
        flat, ends = merge_words(self.vocabulary, words)
        numbers = list(map(str, flat.tolist()))
        names = [self.vocabulary.tokens[i] for i in flat.tolist()]
        start = 0
        for word, end in zip(words, ends.tolist(), strict=True):
            self.known[word] = (end - start, " ".join(numbers[start:end]), " ".join(names[start:end]))
            start = end


def merge_words(vocabulary: Vocabulary, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of distinct non-empty words, one after the other, and where each word's ids end."""
    data = [w.encode("utf-8") for w in words]
    sizes = np.array([len(d) for d in data])
    # One edge symbol before each word and one after the last keep pairs inside words.
    text = np.frombuffer(b"\0" + b"\0".join(data) + b"\0", np.uint8)
    symbols = vocabulary.inner[text]
    edges = np.concatenate([[0], np.cumsum(sizes + 1)])
    symbols[edges[1:] - 1] = vocabulary.final[text[edges[1:] - 1]]
    symbols[edges] = _EDGE
    following, previous = np.arange(1, len(text) + 1), np.arange(-1, len(text) - 1)

    index: dict[int, list[np.ndarray]] = {}
    active: list[int] = []

    def add(positions: np.ndarray) -> None:
        """Enter the pairs that begin at these positions, where they have a rank."""
        first, second = symbols[positions], symbols[following[positions]]
        codes = first * vocabulary.width + second
        place = np.searchsorted(vocabulary.pairs, codes).clip(max=len(vocabulary.pairs) - 1)
        real = (vocabulary.pairs[place] == codes) & (first >= 0) & (second >= 0)
        positions, ranks = positions[real], vocabulary.ranks[place[real]]
        order = np.argsort(ranks, kind="stable")
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        for rank, same in zip(ranks[starts].tolist(), np.split(positions, starts[1:]), strict=False):
            if rank not in index:
                index[rank] = []
                heapq.heappush(active, rank)
            index[rank].append(same)

    if len(vocabulary.pairs):
        add(np.arange(len(text) - 1))
    pair_of = np.empty_like(vocabulary.pairs)
    pair_of[vocabulary.ranks] = vocabulary.pairs
    while active:
        rank = heapq.heappop(active)
        left = np.sort(np.concatenate(index.pop(rank)))
        left = left[np.diff(left, prepend=-1) > 0]
        a, b = divmod(int(pair_of[rank]), vocabulary.width)
        left = left[(symbols[left] == a) & (symbols[following[left]] == b)]
        if a == b and len(left):
            left = _every_other(left, following)
        if not len(left):
            continue
        right = following[left]
        after = following[right]
        symbols[left], symbols[right] = vocabulary.merged[rank], _DEAD
        following[left], previous[after] = after, left
        add(np.concatenate([left, previous[left]]))
    alive = symbols >= 0
    return symbols[alive], np.cumsum(alive)[edges[1:] - 1]


def _every_other(left: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Of pairs of one symbol with itself, those that remain when a run such as `aaaa` is merged from its left."""
    fresh = np.ones(len(left), bool)
    fresh[1:] = following[left[:-1]] != left[1:]
    run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(left)), 0))
    return left[(np.arange(len(left)) - run_start) % 2 == 0]


def _plain_words(text: str) -> list[str]:
    if text.isascii():
        return _ASCII_WORD.findall(text.lower())
    # Lower-casing goes letter by letter, without the special form of a word's last sigma.
    return _WORD.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]
