"""Passage search against a plain scan over word lists."""

from __future__ import annotations

import random
import re

from closingbell.llm.decontamination import contamination, find_passages, passages, positional_index, words
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, item_id string, term string"


def plain_words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_scan(docs, items, length):
    out = {}
    for doc_id, text in docs:
        w, hit, found = plain_words(text), set(), set()
        for item_id, item in items:
            t = plain_words(item)
            for i in range(max(len(t) - length, 0) + 1 if t else 0):
                run = t[i : i + length]
                for s in range(len(w) - len(run) + 1):
                    if w[s : s + len(run)] == run:
                        hit.update(range(s, s + len(run)))
                        found.add(str(item_id))
        out[doc_id] = (len(w), len(hit), sorted(found), bool(hit))
    return out


def compare(spark, docs, items, length):
    frame = spark.createDataFrame([(d, t, "x", None) for d, t in docs], SCHEMA)
    bench = spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit(7))
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in contamination(frame, bench, length).collect()}
    assert got == plain_scan(docs, items, length)
    return got


def test_odd_texts(spark):
    items = [(1, "One two THREE four"), (2, "été à Noël"), (10, "one two three four five six"), (3, None), (4, "!!"), (1, "One two THREE four")]
    docs = [
        (1, "zero one, two-three FOUR five"), (2, None), (3, ""), (4, "Été à noël"), (5, "été à Noël été à Noël"),
        (6, "one two three one two three four one two three four five six"), (7, "... one"), (8, "of " * 30_000 + "one two three four"),
    ]
    got = compare(spark, docs, items, 4)
    assert got[4][1] == 0 and got[5][1] == 6  # only A-Z are folded


def test_random_texts_from_few_words(spark):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice("a b c d".split()) for _ in range(n))
    compare(spark, [(i, text(rng.randrange(60))) for i in range(60)], [(i, text(rng.randrange(9))) for i in range(12)], 5)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a b c")], "doc_id long, item_id long, text string")
    assert contamination(none, some).count() == 0
    assert [r.n_hit for r in contamination(some, none).collect()] == [0]


def test_proximity(spark):
    items = spark.createDataFrame([(1, "red green blue")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "red green blue"), (2, "red or green or blue"), (3, "red a b c d green e f g blue")], "doc_id long, text string")
    runs = passages(items, 3)
    terms = runs.select("term", F.xxhash64("term").alias("term_id"))
    index = positional_index(docs, terms)
    wanted = runs.withColumn("term_id", F.xxhash64("term"))
    near = lambda slack: {r.doc_id for r in find_passages(index, wanted, slack).collect()}
    assert near(0) == {1} and near(2) == {1, 2}


def test_words(spark):
    row = spark.createDataFrame([("Ab-Çd9_é",)], "t string").select(words(F.col("t"))).first()
    assert row[0] == ["ab", "Çd9", "é"]
