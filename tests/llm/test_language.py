"""Language identification: the automaton, held-out texts and odd ones."""

from __future__ import annotations

import os

import numpy as np
from closingbell.llm import language
from pyspark.sql import functions as F
from tests.conftest import data_root


def test_phrases_are_the_longest_known_substrings():
    rng = np.random.default_rng(4)
    known = rng.integers(2, 5, 60).tolist()
    moves = language.suffix_automaton(known)
    text = bytes(known)
    for _ in range(50):
        query = rng.integers(2, 6, 30).astype(np.uint8)
        count, i = 0, 0
        while i < len(query):
            size = 1
            while i + size < len(query) and bytes(query[i : i + size + 1]) in text:
                size += 1
            count, i = count + 1, i + size
        assert language.phrases(query[:, None], moves).tolist() == [count]


def test_held_out_texts_and_odd_rows(spark):
    docs = spark.read.parquet(os.path.join(data_root(), "sf0.01", "documents.parquet")).withColumn("score", F.lit("mine"))
    learned, other = docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1")
    found = language.predict_language(other, learned, score="sure")
    assert found.columns == [*docs.columns, "lang_pred", "sure"]
    total, right = found.agg(F.count("*"), F.count_if(F.expr("lang = lang_pred"))).first()
    assert right >= 0.98 * total
    odd = spark.createDataFrame([(1, None, None), (2, "", "en"), (3, "12 ... 7", None), (4, "x", None), (4, "the " * 100_000, None)], "doc_id long, text string, lang string")
    got = [(r.doc_id, r.lang_pred, 0 <= r.score <= 1) for r in language.predict_language(odd, learned).orderBy("doc_id").collect()]
    assert got[:3] == [(1, "und", True), (2, "und", True), (3, "und", True)] and all(ok for *_, ok in got)
    assert {r.lang_pred for r in language.predict_language(odd, learned.limit(0)).collect()} == {"und"}
    assert language.predict_language(odd.limit(0), learned).count() == 0


def test_scripts_with_many_letters(spark):
    """Made-up words over 300 Chinese letters, 300 Korean ones and the Latin alphabet."""
    rng = np.random.default_rng(7)
    words = {
        lang: ["".join(chr(first + c) for c in rng.integers(0, kinds, size)) for size in rng.integers(2, 7, 200)]
        for lang, first, kinds in (("en", ord("a"), 26), ("ko", 0xAC00, 300), ("zh", 0x4E00, 300))
    }
    text = lambda lang, n: " ".join(rng.choice(words[lang], n))
    learned = spark.createDataFrame([(i, text(lang, 80), lang) for i, lang in enumerate(sorted(words) * 60)], "doc_id long, text string, lang string")
    asked = [(i, text(lang, 1 + i % 9), lang) for i, lang in enumerate(sorted(words) * 30)]
    found = language.predict_language(spark.createDataFrame(asked, "doc_id long, text string, lang string"), learned).collect()
    assert [r for r in found if r.lang_pred != r.lang or not 0 < r.score <= 1] == []


def test_emoji_are_no_letters(spark):
    learned = spark.createDataFrame([(1, "some plain words", "en"), (2, "einige andere Worte", "de")], "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(1, "\U0001f600\U0001f680 \U0001f600"), (2, "12 \U0001f600"), (3, "plain \U0001f600")], "doc_id long, text string")
    assert [r.lang_pred for r in language.predict_language(asked, learned).orderBy("doc_id").collect()] == ["und", "und", "en"]
