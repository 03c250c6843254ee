"""Align the tokens that two tokenizers cut a text into, and count which tokens go together.

Both token sequences cover the same bytes, so each is an array of byte offsets at which its
tokens end. Offsets where tokens of both end cut the text into groups. Most tokens are cut
alike: there the two arrays agree place by place at a fixed shift. Such a stretch is jumped by
comparing slices of doubling length; only where the arrays part is a group walked token by
token, after which the shift is new.

How often a pair of tokens ends together is counted over the whole corpus. The few frequent
pairs are sent to all tasks; each text's other pairs are joined to their counts.
"""

from __future__ import annotations

import json
import re
from functools import cached_property
from hashlib import sha256

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.bpe import _byte_letters
from loglens.llm.storage import written

#: A pair is frequent if it has over this share of all links; there are fewer such pairs than its inverse.
FREQUENT_SHARE = 1 / 2**17
REMEMBERED_PAIRS = 200_000
#: Tokens compared at once where a stretch begins.
FIRST_STEP = 4

#: How byte-level BPE splits a text before it merges.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Compatibility forms, combining marks and white space that a normalising model would change.
_ODD_TEXT = "  ﬁ①Ａ  e\u0301\u3000\t\n "


class Tokenizers:
    """A byte-level BPE vocabulary file (A) and a piece model with byte fallback (B), opened where they are used."""

    def __init__(self, byte_level: str, pieces: str):
        with open(byte_level, encoding="utf-8") as file:
            spec = json.load(file)
        code = {letter: byte for byte, letter in enumerate(_byte_letters())}
        special = {token["id"] for token in spec["added_tokens"]}
        self.ranks = {bytes(map(code.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if i not in special}
        merged = [self.ranks[bytes(map(code.__getitem__, "".join(pair)))] for pair in spec["model"]["merges"]]
        if any(a >= b for a, b in zip(merged, merged[1:], strict=False)):
            raise ValueError(f"{byte_level}: token ids are not in the order of merges")
        with open(pieces, "rb") as file:
            self.piece_model = file.read()
        if self.b.normalize(_ODD_TEXT) != f"▁{_ODD_TEXT}".replace(" ", "▁"):
            raise ValueError(f"{pieces}: the model changes texts before it cuts them")

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "piece_model": self.piece_model}

    @cached_property
    def a(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("byte_level", pat_str=_SPLIT, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def b(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.piece_model)

    @cached_property
    def sizes_a(self) -> np.ndarray:
        sizes = np.zeros(max(self.ranks.values()) + 1, np.int64)
        sizes[list(self.ranks.values())] = list(map(len, self.ranks))
        return sizes

    @cached_property
    def bytes_b(self) -> list[bytes]:
        pieces = [self.b.id_to_piece(i) for i in range(self.width)]
        return [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in pieces]

    @cached_property
    def sizes_b(self) -> np.ndarray:
        return np.array(list(map(len, self.bytes_b)), np.int64)

    @cached_property
    def width(self) -> int:
        return self.b.get_piece_size()

    @cached_property
    def group_names(self) -> _GroupNames:
        return _GroupNames()

    @cached_property
    def pair_names(self) -> _PairNames:
        return _PairNames(self.width)


def alignment(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    A link is a pair of tokens that end at the same byte; its count is how many links of all
    texts hold the same two ids. n_best counts the links whose count is the highest of their B
    id, count_sum adds up the counts. Null and empty texts, and texts that the tokens don't
    reproduce, have no tokens: zeros and an empty digest. Other columns are ignored.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", aligned(tokenizers, F.col("text")).alias("found"))
    rows = written(numbered.select("row", "doc_id", "found.*"), "aligned")
    entry = F.explode(F.arrays_zip("pairs", "times")).alias("entry")
    entries = rows.select("row", entry).select("row", F.col("entry.pairs").alias("pair"), F.col("entry.times").alias("times"))

    counts = entries.groupBy("pair").agg(F.sum("times").alias("count")).withColumn("b", F.pmod("pair", F.lit(tokenizers.width)))
    counts = written(counts, "pair-counts")
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))  # one row for each token of B
    counts = written(counts.join(F.broadcast(highest), "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best")), "pairs")

    links = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    frequent = F.broadcast(counts.where(F.col("count") > links * FREQUENT_SHARE))  # under 1 / FREQUENT_SHARE rows
    other = counts.where(F.col("count") <= links * FREQUENT_SHARE)
    settled = entries.join(frequent, "pair").unionByName(entries.join(frequent, "pair", "left_anti").join(other, "pair"))
    scores = settled.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"),
    )
    zero = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return rows.join(scores, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256")


def aligned(tokenizers: Tokenizers, text: Column) -> Column:
    """Struct of a text's alignment: token, group and link counts, digest of the groups, distinct linked pairs and how often each is linked.

    A pair's number is A's id times B's number of ids, plus B's id.
    """

    @F.pandas_udf("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>")
    def align(texts: pd.Series) -> pd.DataFrame:
        columns = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]
        return pd.DataFrame([_aligned(tokenizers, text) for text in texts], columns=columns)

    return align(text)


def _aligned(tokenizers: Tokenizers, text: str | None) -> tuple:
    nothing = (0, 0, 0, 0, "", [], [])
    if not text:
        return nothing
    data = f" {text}".encode()
    ids_a, ids_b = tokenizers.a.encode_ordinary(f" {text}"), tokenizers.b.encode(text, num_threads=1)
    a, b = np.array(ids_a, np.int64), np.array(ids_b, np.int64)
    ends_a, ends_b = tokenizers.sizes_a[a].cumsum(), tokenizers.sizes_b[b].cumsum()
    # Tokens are slices of the text in order, so they reproduce it if they are as long. Only a "▁" in it is read as a shorter space.
    if ends_a[-1] != len(data) or ends_b[-1] != len(data):
        return nothing
    uneven = uneven_groups(ends_a.tolist(), ends_b.tolist())
    starts_a, stops_a, starts_b, stops_b = np.array(uneven, np.int64).reshape(-1, 4).T
    last_a, last_b = _group_ends(len(a), starts_a, stops_a), _group_ends(len(b), starts_b, stops_b)
    linked = a[last_a] * tokenizers.width + b[last_b]

    names = tokenizers.group_names
    groups = list(map(tokenizers.pair_names.__getitem__, linked.tolist()))
    for place, (i, end_a, j, end_b) in zip(np.searchsorted(last_a, starts_a).tolist(), uneven, strict=True):
        groups[place] = names[(*ids_a[i:end_a], -1, *ids_b[j:end_b])]
    listed = ";".join(groups)
    pairs, times = np.unique(linked, return_counts=True)
    return len(a), len(b), len(groups), len(linked), sha256(listed.encode()).hexdigest(), pairs, times


def _group_ends(tokens: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Places of the tokens that end a group: all but those before the last one of an uneven group."""
    inside = np.zeros(tokens, np.int64)
    inside[starts] += 1
    inside[ends - 1] -= 1
    return np.flatnonzero(inside.cumsum() == 0)


def uneven_groups(a: list[int], b: list[int]) -> list[tuple[int, int, int, int]]:
    """The groups that don't have one token on either side, as ranges of places (start and end in `a`, then in `b`).

    `a` and `b` are the increasing ends of the tokens; their last ones are equal.
    """
    found, i, j, tokens = [], 0, 0, len(a)
    while i < tokens:
        # Jump while both sequences are cut alike: double the step, then halve it to stop where they part.
        step = FIRST_STEP
        while i < tokens and a[i : i + step] == b[j : j + step]:
            i, j, step = i + step, j + step, 2 * step
        while i < tokens and step > 1:
            step //= 2
            if a[i : i + step] == b[j : j + step]:
                i, j = i + step, j + step
        if i >= tokens:
            break
        # Here one side has more tokens: step over the earlier end until both end together.
        start_a, start_b = i, j
        end_a, end_b = a[i], b[j]
        while end_a != end_b:
            if end_a < end_b:
                i += 1
                end_a = a[i]
            else:
                j += 1
                end_b = b[j]
        i, j = i + 1, j + 1
        found.append((start_a, i, start_b, j))
    return found


class _GroupNames(dict):
    """Uneven groups as text by their ids, with -1 between the sides, remembered up to a bound."""

    def __missing__(self, ids: tuple[int, ...]) -> str:
        if len(self) >= REMEMBERED_PAIRS:
            self.clear()
        found = self[ids] = ",".join(map(str, ids)).replace(",-1,", "|")
        return found


class _PairNames(dict):
    """Linked pairs as text by their number, remembered up to a bound."""

    def __init__(self, width: int):
        self.width = width

    def __missing__(self, pair: int) -> str:
        if len(self) >= REMEMBERED_PAIRS:
            self.clear()
        found = self[pair] = f"{pair // self.width}|{pair % self.width}"
        return found
