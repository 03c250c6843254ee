"""Token alignment against a plain version that compares every pair of token ends."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from loglens.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def vocabularies():
    return os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def ends_by_offsets(text, vocabularies):
    """(id, end) of each token of both libraries, ends in bytes of space + text."""
    tokenizer, pieces = Tokenizer.from_file(vocabularies[0]), sentencepiece.SentencePieceProcessor(model_file=vocabularies[1])
    tokenizer.encode_special_tokens = True
    table = {c: b for b, c in enumerate(alignment._byte_letters())}
    found = []
    for tokens in (
        [(i, bytes(table[c] for c in tokenizer.id_to_token(i))) for i in tokenizer.encode(" " + text, add_special_tokens=False).ids],
        [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text)],
    ):
        if b"".join(data for _, data in tokens) != f" {text}".encode():
            return None
        end = 0
        found.append([(i, end := end + len(data)) for i, data in tokens])
    return found


def by_brute_force(texts, vocabularies):
    rows, counts = [], Counter()
    for text in texts:
        both = ends_by_offsets(text, vocabularies) if text else None
        if both is None:
            rows.append(None)
            continue
        a, b = both
        links = [(i, j) for i, end in a for j, other in b if end == other]
        cuts = sorted({end for _, end in a} & {end for _, end in b})
        groups = [[[str(i) for i, end in side if low < end <= high] for side in both] for low, high in zip([0, *cuts], cuts, strict=False)]
        digest = sha256(";".join("|".join(map(",".join, group)) for group in groups).encode()).hexdigest()
        rows.append((len(a), len(b), len(cuts), links, digest))
        counts.update(links)
    highest = {}
    for (_, j), n in counts.items():
        highest[j] = max(n, highest.get(j, 0))
    return [(*r[:3], len(r[3]), sum(counts[k] == highest[k[1]] for k in r[3]), sum(counts[k] for k in r[3]), r[4]) if r else (0,) * 6 + ("",) for r in rows]


@pytest.mark.parametrize("frequent_share", [alignment.FREQUENT_SHARE, 0.02])
def test_alignment(spark, vocabularies, monkeypatch, frequent_share):
    monkeypatch.setattr(alignment, "FREQUENT_SHARE", frequent_share)
    rng = random.Random(4)
    words = ["the", "Internationalisation", "naïve", "don't", "  ", "\n\n", "12345", "Größe", "日本語", "🙂", "<|endoftext|>", "<s>", "é", "\t", "x=1;", "unbelievably"]
    texts = [None, "", " ", "a", "▁", "a▁b", "the the the", "\x00", "z" * 3000, "a ", "a  ", "a\n  b \n c", "a\x1c b!\x1c  c\u3000 d\xa0\xa0 e"] + [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40)]
    docs = spark.createDataFrame([(i // 2, t, "clash", "clash") for i, t in enumerate(texts)], "doc_id long, text string, row string, pair string")
    found = [tuple(r) for r in alignment.alignment(docs, alignment.Tokenizers(*vocabularies)).collect()]
    expected = [(i // 2, *r) for i, r in enumerate(by_brute_force(texts, vocabularies))]
    assert sorted(found) == sorted(expected)
    assert sum(r[1] == 0 for r in found) == 4


def test_alignment_of_an_empty_table(spark, vocabularies):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.alignment(docs, alignment.Tokenizers(*vocabularies)).collect() == []


def test_uneven_groups():
    rng = random.Random(9)
    for _ in range(300):
        size = rng.randint(1, 80)
        a, b = ([k for k in range(1, size) if rng.random() < 0.8] + [size] for _ in range(2))
        cuts = sorted(set(a) & set(b))
        sides = [[[k for k, end in enumerate(side) if low < end <= high] for side in (a, b)] for low, high in zip([0, *cuts], cuts, strict=False)]
        expected = [(x[0], x[-1] + 1, y[0], y[-1] + 1) for x, y in sides if len(x) > 1 or len(y) > 1]
        assert alignment.uneven_groups(a, b) == expected
