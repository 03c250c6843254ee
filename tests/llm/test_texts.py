"""Operators that work on each text by itself: exact round trips, brute-force versions and held-out accuracy."""

from __future__ import annotations

import os
import random
import re

import pandas as pd
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from loglens.llm import bpe, language, main_text, personal_data, queries, toxicity

ODD = [None, "", "  \n", "a", "12 34", "Ünïcode Σας ÉÉ", "word " * 3000, "9" * 5000, "x" * 50_000]


def odd_docs(spark):
    rows = [(i, text, "en", "clash") for i, text in enumerate(ODD)] + [(3, "a", None, "clash"), (None, "b c", "en", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def vocabulary_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_tokens_equal_the_tokenizers_library(spark):
    path = vocabulary_path()
    rng = random.Random(5)
    # Invented texts, some with added tokens and letters of several scripts.
    texts = [*ODD, "It's <|endoftext|>and <|startoftext|>", "aaaa aaaaaaaa hahaha 1999 don't!!", "한국어 日本語 Ελλάς", "a\0b\x1c c"]
    texts += [" ".join("".join(rng.choices("abcdetéß'.", k=rng.randint(1, 12))) for _ in range(30)) for _ in range(50)]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    reference = tokenizers.Tokenizer.from_file(path)
    for i, found in rows.select("i", bpe.encoded(bpe.load_vocabulary(path), F.col("text"))).collect():
        ids = reference.encode(texts[i] or "", add_special_tokens=False).ids
        assert found.ids == ids
        assert found.decoded == reference.decode(ids, skip_special_tokens=False)


def test_few_texts_and_words_are_held_at_once(monkeypatch):
    """Invented words, each of them in one text only."""
    monkeypatch.setattr(bpe, "TEXTS_AT_ONCE", 10)
    encoder = bpe.Encoder(bpe.load_vocabulary(vocabulary_path()), remembered=50)
    texts = pd.Series([" ".join("abcdefghij"[int(c)] for c in str(i)) + f" {'x' * i}" for i in range(95)])
    sizes, known = [], []
    for part in bpe._encoded_parts(encoder, texts):
        sizes.append(len(part))
        known.append(len(encoder.known))
    assert sizes == [10] * 9 + [5]
    assert max(known) < 95


# The addresses, numbers and accounts below are made up for the tests.
@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("write to a.b@mail.example.org, now", ["email:9:29"]),
        ("a@b@c.example d@e", ["email:2:13"]),
        ("host 10.0.0.255 not 10.0.0.256", ["ip:5:15"]),
        ("card 4111 1111 1111 1111 and 4111 1111 1111 1112", ["card:5:24"]),
        ("+49 (30) 1234-567 or +12 3", ["phone:0:17"]),
        ("IBAN GB82 WEST 1234 5698 7654 32", ["iban:5:32"]),
        ("IBAN GB82 WEST 1234 5698 7654 33", []),
        ("phone 030 1234 5678", ["local_phone:6:19"]),
        ("build 030 1234 5678", []),
    ],
)
def test_personal_data(text, found):
    assert [f"{s.kind}:{s.start}:{s.end}" for s in personal_data.spans(text)] == found


def test_context_raises_the_score():
    plain, told = (personal_data.spans(t)[0].score for t in ("4111 1111 1111 1111", "credit card 4111 1111 1111 1111"))
    assert plain < told <= 1


def test_pattern_spans_equal_the_plain_patterns():
    rng = random.Random(2)
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for _ in range(3000):
        text = "".join(rng.choices("ab1@.-+ %(5)0", k=60))
        for kind, pattern in plain.items():
            expected = [m.span() for m in re.finditer(pattern, text) if kind == "email" or 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
            assert [s[1:3] for s in personal_data.spans(text) if s.kind == kind] == expected


def test_main_text():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
    <nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="cookie-notice">We use cookies on this page.</div>
    <div id="story"><h2>A  headline &amp; more</h2><p>First paragraph of the story, long enough to count as text.</p>
    <p>Short.</p><p>Second <b>paragraph</b> of the<br>story, with an &eacute; and a &lt;tag&gt; in it.</div>
    <div class="comments"><p>I disagree with all of this, at length.</p></div><footer>&copy; Site</footer></body></html>"""
    assert main_text.extract_main_text(page).split("\n") == [
        "A headline & more",
        "First paragraph of the story, long enough to count as text.",
        "Short.",
        "Second paragraph of the story, with an é and a <tag> in it.",
    ]


@pytest.mark.parametrize("around", ["article", "div"])
def test_main_text_keeps_linked_lines_of_the_article(around):
    page = f"""<div><a href="/">Home</a></div><{around}><h1><a href="/story">Linked headline</a></h1>
    <p>First paragraph of the story, which is long enough to count as text.</p><ul><li><a href="/a">Linked item</a></li></ul>
    <div class="share"><a href="/s">Share</a></div><p>Last paragraph of the story.</p></{around}><div><a href="/next">Next</a></div>"""
    assert main_text.extract_main_text(page).split("\n") == [
        "Linked headline",
        "First paragraph of the story, which is long enough to count as text.",
        "Linked item",
        "Last paragraph of the story.",
    ]


@pytest.mark.parametrize("page", ["", "<", "<p", "plain", "<nav><a href='x'>only a menu</a></nav>", "<article><p>cut off in the mid", "<script>var a = 1"])
def test_main_text_of_odd_pages(page):
    # A page with nothing but a short text has that as its main text.
    assert main_text.extract_main_text(page) == ("cut off in the mid" if "article" in page else "plain" if page == "plain" else "")


STORY = "<p>First paragraph of the story, which is long enough to count as text.</p>"


@pytest.mark.parametrize(
    ("block", "lines"),
    [
        ('<p><a href="/a">A linked line</a></p>', ["A linked line"]),
        ('<ul><li><a href="/a">1</a></li><li><a href="/b">2</a></li><li><a href="/c">3</a></li><li><a href="/d">4</a></li></ul><p>End.</p>', ["1", "2", "3", "4", "End."]),
        ('<div class="social-history"><p>How people lived.</p></div>', ["How people lived."]),
        ('<div id="notice-period"><p>Three months.</p></div>', ["Three months."]),
        ('<section class="sharePrice"><p>Up by two.</p></section>', ["Up by two."]),
        ('<p>Before <svg viewBox="0 0 1 1"/> and after.</p>', ["Before and after."]),
        ("<p>Drawn <svg><text>label</text></svg> here.</p><p>And <svg><path></p><p>on.</p>", ["Drawn here.", "And", "on."]),
    ],
)
def test_main_text_loses_no_block_of_the_article(block, lines):
    first = re.sub("<[^>]*>", "", STORY)
    tail = '<div class="share-buttons">Share</div></article><div class="related-posts">Other stories that you may like to read after this one.</div>'
    assert main_text.extract_main_text(f"<article>{STORY}{block}{tail}").split("\n") == [first, *lines]
    assert main_text.extract_main_text(f"<article>{block}{STORY}{tail}").split("\n") == [*lines, first]
    assert main_text.extract_main_text(f"<article>{block}{tail}").split("\n") == lines


def test_main_text_of_a_table_of_pages(spark):
    rows = [(1, None, 1), (2, "", 1), (2, f"<div>{STORY}</div>", 1), (None, f"<main>{'<p>Long page.</p>' * 20_000}</main>", 1)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text int")
    found = [r[0] for r in pages.select(main_text.main_text(F.col("html"))).collect()]
    assert found == ["", "", re.sub("<[^>]*>", "", STORY), "\n".join(["Long page."] * 20_000)]
    assert pages.limit(0).select(main_text.main_text(F.col("html"))).count() == 0


def test_languages_of_held_out_documents(spark, sf1):
    found = queries.document_languages(spark, sf1).where("held_out").join(spark.read.parquet(f"{sf1}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_languages_of_odd_texts(spark):
    docs = odd_docs(spark)
    model = language.fit(language.training_sample(docs))
    found = docs.select("text", language.predicted_language(model, F.col("text")).alias("p")).select("text", "p.*").collect()
    assert all((row.lang_pred == "und") == (not re.search(r"[^\W\d_]", row.text or "")) for row in found)
    unknown = language.fit(language.training_sample(docs.limit(0)))
    assert {r[0] for r in docs.select(language.predicted_language(unknown, F.col("text"))["lang_pred"]).collect()} == {"und"}


def test_toxicity_of_held_out_documents(spark, sf1):
    found = queries.document_toxicity(spark, sf1).where("held_out").join(spark.read.parquet(f"{sf1}/labels.parquet"), "doc_id")
    right, wrong = found.select(F.avg(F.when(F.col("toxic") == 1, F.col("predicted"))), F.avg(F.when(F.col("toxic") == 0, F.col("predicted")))).first()
    assert right > 0.8
    assert wrong < 0.02


def test_toxicity_without_labels_and_of_odd_texts(spark):
    docs = odd_docs(spark)
    labels = spark.createDataFrame([(1, 1), (1, 0), (4, None), (5, 0), (None, 1)], "doc_id long, toxic int")
    for sample in (labels, labels.limit(0), labels.where("doc_id = 5")):
        model = toxicity.fit(toxicity.training_sample(docs, sample))
        scores = [row[0] for row in docs.select(toxicity.toxicity_score(model, F.col("text"))).collect()]
        assert len(scores) == docs.count()
        assert all(0 <= s <= 1 for s in scores)


def test_stages_decide_on_rows_with_null_and_repeated_ids(spark, sf001):
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").where("length(text) > 100").first()["text"]
    rows = [(None, "same text"), (None, "same  text"), (7, "twice"), (7, "twice"), (8, "twice"), (8, "clean"), (9, item), (9, "also clean"), (None, item + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.remove_exact_duplicates(spark, docs, sf001)
    left = [(None, "same  text"), (7, "twice"), (8, "clean"), (9, "also clean")]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [*left, (9, item), (None, item + " end")]))
    assert sorted(map(str, map(tuple, corpus_pipeline.remove_contaminated(spark, kept, sf001).collect()))) == sorted(map(str, left))


def test_near_copies_without_an_id_leave_one_row(spark, sf001):
    docs = spark.createDataFrame([(None, "a b c"), (None, "A b c"), (1, "d e f")], "doc_id long, text string")
    assert corpus_pipeline.remove_near_duplicates(spark, docs, sf001).count() == 2


def test_stages_drop_few_rows_without_moving_texts(spark, sf001):
    rng = random.Random(5)
    texts = [rng.randbytes(5000).hex() for _ in range(20)]
    docs = spark.createDataFrame([*enumerate(texts), (20, texts[0])], "doc_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")  # the texts are larger than this, and the dropped rows smaller
    try:
        for stage in (corpus_pipeline.remove_exact_duplicates, corpus_pipeline.remove_contaminated):
            kept = stage(spark, docs, sf001)
            plan = kept._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan
            assert "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_rows_of_files_are_numbered_without_a_copy(spark, tmp_path):
    spark.range(40).selectExpr("id % 3 doc_id", "'a' text").repartition(4).write.parquet(str(tmp_path / "docs"))
    rows = corpus_pipeline._numbered(spark.read.parquet(str(tmp_path / "docs")))
    numbers = {row[corpus_pipeline.ROW] for row in rows.collect()}
    assert len(numbers) == 40
    assert {row[corpus_pipeline.ROW] for row in rows.where("doc_id = 1").collect()} < numbers
    assert all(str(tmp_path) in file for file in rows.inputFiles())


def test_pipeline_keeps_clean_documents(spark, sf01):
    vocabulary_path()
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    found = corpus_pipeline.run(spark, sf01)
    assert found.columns == ["doc_id", "ids", "decoded"]
    assert 0.6 * docs.count() < found.count() < docs.count()
    assert found.select("doc_id").distinct().join(docs, "doc_id").count() == found.count()
