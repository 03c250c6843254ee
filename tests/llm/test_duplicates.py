"""Duplicate, repeated-passage and contamination operators against brute-force versions on small rows."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loglens.llm import contamination, exact, near, repeats
from loglens.llm.components import connected_components

SCHEMA = "doc_id long, text string, kept string, n int, component_id string"


def made_up_text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefg", k=rng.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented rows: copies, edited copies, shared passages, nulls, empty, short, long and repeated texts."""
    rng = random.Random(3)
    base, passage = made_up_text(rng, 120), made_up_text(rng, 60)
    texts = [base, base + "\n", base.replace(" ", "  "), None, "", " \t", "a", "A", "a b", "one two", "é É", "ab" * 300, "x " * 400]
    for k in range(12):
        words = base.split()
        words[10 * k : 10 * k + 2] = ["edited", str(k)]
        texts.append(" ".join(words))
        texts.append(f"{made_up_text(rng, 40)} {passage} {made_up_text(rng, 40)}")
    texts.append(made_up_text(rng, 5000))
    rows = [(i, text, "clash", 1, "clash") for i, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, SCHEMA)


def as_dict(df):
    return {row["doc_id"]: row.asDict() for row in df.collect()}


def test_exact_duplicates(docs):
    rows = docs.collect()
    groups: dict[str, list] = {}
    for row in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", row.text or ""), []).append((-len(row.text or ""), row.doc_id))
    found = as_dict(exact.exact_duplicates(docs))
    assert len(found) == len(rows)
    for text, members in groups.items():
        for _, doc_id in members:
            keep = min(members)[1]
            expected = {"doc_id": doc_id, "keep_id": keep, "group_size": len(members), "kept": doc_id == keep, "text_sha256": sha256(text.encode()).hexdigest()}
            assert found[doc_id] == expected


def test_exact_duplicates_decide_by_row(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "ab"), (None, "c"), (None, "c"), (2, "d"), (2, "e")], "doc_id long, text string")
    found = [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact.exact_duplicates(docs).collect()]
    expected = [(1, 1, 3, True), (1, 1, 3, False), (1, 1, 3, False), (None, None, 2, True), (None, None, 2, False), (2, 2, 1, True), (2, 2, 1, True)]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert exact.exact_duplicates(docs.limit(0)).count() == 0


def test_contamination_keeps_rows_with_one_id_apart(spark):
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(None, "clean text"), (None, f"a {item} b"), (None, None), (1, "clean"), (1, item), (1, item)], "doc_id long, text string")
    found = contamination.benchmark_overlap(docs, spark.createDataFrame([("i", item)], "item_id string, text string"))
    rows = [(r.doc_id, r.n_words, r.n_hit, r.contaminated) for r in found.collect()]
    expected = [(None, 2, 0, False), (None, 12, 10, True), (None, 0, 0, False), (1, 1, 0, False), (1, 10, 10, True), (1, 10, 10, True)]
    assert sorted(rows, key=repr) == sorted(expected, key=repr)


def shingle_set(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicates(docs):
    sets = {row.doc_id: shingle_set(row.text) for row in docs.collect()}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = as_dict(near.near_duplicates(docs))
    assert found == {i: {"doc_id": i, "n_shingles": len(sets[i]), "component_id": component[i], "kept": component[i] == i} for i in sets}
    assert max(Counter(component.values()).values()) > 5


def test_all_members_of_a_long_list_meet(spark, monkeypatch):
    monkeypatch.setattr(near, "PART", 30)
    group = {i: i // 40 * 40 for i in range(80)}
    members = [(1, i, 100, 100) for i in range(100)] + [(2, i, 100, 100) for i in (5, 200)] + [(3, i, 100, left) for i, left in ((300, 85), (301, 100))]
    rows = [(name, i, size, group.get(i, i), left) for name, i, size, left in [*members, (4, 400, 75, 75), (4, 401, 100, 75), (4, 402, 74, 74)]]
    found = near.all_pairs_apart(spark.createDataFrame(rows, "list long, id long, size long, own long, left long"))
    expected = {(a, b) for b in range(100) for a in range(b) if group.get(a, a) != group.get(b, b)} | {(5, 200), (400, 401), (400, 402)}
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_linked_sets_share_a_rare_shingle():
    """Whatever is common and wherever the differences lie: one set inside another, or each with text of its own."""
    rng = np.random.default_rng(12)
    for _ in range(3000):
        shared = rng.integers(0, 2**64, size=rng.integers(3, 400), dtype=np.uint64)
        spare = len(shared) / 3  # shingles that only one of the two may have at 75%
        own = int(rng.integers(0, spare + 1)) if rng.random() < 0.5 else int(spare)
        extra = rng.integers(0, 2**64, size=int(spare), dtype=np.uint64)
        a, b = np.unique(np.append(shared, extra[:own])), np.unique(np.append(shared, extra[own:]))
        assert 100 * len(shared) >= 75 * len(np.union1d(a, b))
        common = np.sort(rng.choice(shared, len(shared) // int(rng.integers(1, 6)), replace=False))
        place = common, rng.permutation(len(common))
        lists = [set(np.concatenate(near._rare(found, *place)).tolist()) for found in (a, b)]
        assert lists[0] & lists[1]


def test_common_shingles_are_counted_in_all_texts(spark):
    """Twenty invented passages that four texts each hold, among many others."""
    passages = [f"passage number {k} is shared" for k in range(20)]
    texts = [p for p in passages for _ in range(4)] + [f"this text {k} is alone" for k in range(30000)]
    found = near.common_shingles(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1))
    assert set(found.tolist()) == {int(near.shingles(p, near._WordHashes())[0]) for p in passages}


def test_common_shingles_are_counted_without_copies_of_a_batch():
    rng = random.Random(8)
    words = [f"w{i}" for i in range(2000)]
    some = [" ".join(rng.choices(words, k=400)) for _ in range(900)]
    texts = pd.DataFrame({"text": [*some, *some[:60], *some[:40], None, ""]})
    hashes = near._WordHashes()
    each = [near.shingles(t, hashes) for t in texts["text"]]
    expected = {s: n for s, n in Counter(np.concatenate(each).view(np.int64).tolist()).items() if n > 1}
    tracemalloc.start()
    found = list(near._repeated_shingles([texts, texts.iloc[-2:]]))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert dict(zip(found[0]["shingle"].tolist(), found[0]["n"].tolist(), strict=True)) == expected
    assert sum(map(len, found[1:])) == 0
    assert peak < 2 * sum(e.nbytes for e in each)


def test_workers_get_few_texts_at_once(spark, monkeypatch):
    monkeypatch.setattr(near, "TEXTS_AT_ONCE", 3)
    size = F.pandas_udf(lambda rows: pd.Series([len(rows)] * len(rows)), "long")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    found = near._written(spark.range(100, numPartitions=1).select(size("id").alias("n")), "sizes")
    assert found.agg(F.max("n"), F.count("*")).first()[:] == (3, 100)
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before


def test_a_family_on_both_sides_of_the_limit(spark):
    """Invented texts of one template with random edits: most pairs are just below the limit, some above."""
    rng = random.Random(8)
    template = made_up_text(rng, 140).split()
    texts = []
    for _ in range(160):
        words = list(template)
        for at in rng.sample(range(len(words)), rng.randint(1, 7)):
            words[at] = made_up_text(rng, 1)
        texts.append(" ".join(words[: rng.choice([70, 100, 140])]))
    sets = [shingle_set(text) for text in texts]
    links = {(a, b) for b in range(160) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    component = list(range(160))
    for _ in component:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    found = near.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(component))
    assert 10 < len(set(component)) < 150


def test_connected_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(row) for row in found} == {(i, 1) for i in range(1, 41)} | {(i, 100) for i in range(100, 140)}


@pytest.mark.parametrize("length", [200, 60])
def test_repeated_passages(docs, length):
    texts = {row.doc_id: (row.text or "").encode() for row in docs.collect()}
    seen = Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    found = as_dict(repeats.without_repeats(docs, length))
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        left = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        spans = sum(g and not before for before, g in zip([False, *gone], gone))
        row = found[doc_id]
        assert (row["kept_text"], row["n_bytes"], row["n_removed"], row["n_spans"]) == (left, len(text), sum(gone), spans)
        assert row["kept_sha256"] == sha256(left).hexdigest()


def item_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


def test_benchmark_overlap(spark, docs):
    texts = {row.doc_id: item_words(row.text) for row in docs.collect()}
    passages = [row.text for row in docs.collect() if row.text and len(row.text) > 500]
    items = [(1, " ".join(passages[3].split()[20:45]).upper()), (2, "One, two"), (3, None), (4, "É"), (5, "..."), (6, "not in any text"), (10, passages[0][:300]), (2, "x x")]
    hits = {i: (set(), set()) for i in texts}
    for doc_id, words in texts.items():
        for item_id, item in items:
            item = item_words(item)
            for s in range(max(len(item) - 9, 1) if item else 0):
                window = item[s : s + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hits[doc_id][0].update(range(at, at + len(window)))
                        hits[doc_id][1].add(str(item_id))
    found = as_dict(contamination.benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string")))
    for doc_id, (places, names) in hits.items():
        expected = {"doc_id": doc_id, "n_words": len(texts[doc_id]), "n_hit": len(places), "n_items": len(names), "item_ids": sorted(names), "contaminated": bool(names)}
        assert found[doc_id] == expected
    assert sum(bool(names) for _, names in hits.values()) > 5


def test_empty_tables(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame([], "item_id long, text string")
    assert exact.exact_duplicates(none).count() == 0
    assert near.near_duplicates(none).count() == 0
    assert repeats.without_repeats(none).count() == 0
    assert contamination.benchmark_overlap(none, items).count() == 0
    assert not contamination.benchmark_overlap(docs, items).where("contaminated").count()


def test_rows_without_an_id(spark):
    rows = spark.createDataFrame([(None, "a b c"), (None, None), (1, "a  b c")], "doc_id long, text string")
    assert exact.exact_duplicates(rows).where("group_size = 2 AND keep_id = 1").count() == 2
    assert near.near_duplicates(rows).where("component_id IS NULL").count() == 2
    assert repeats.without_repeats(rows).count() == 3
