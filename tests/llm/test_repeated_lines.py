"""Repeated lines against plain counting, and the index against a dictionary."""

from __future__ import annotations

import random
import re

import numpy as np
from closingbell.llm import repeated_lines
from closingbell.llm.repeated_lines import build_shard, documents_with, drop_repeated_lines


def plain_drop(documents, least):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = {}
    for i, (_, text) in enumerate(documents):
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    rows = []
    for doc_id, text in documents:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or len(holders[key(line)]) < least]
        rows.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(rows, key=str)


def sample():
    rng = random.Random(5)
    common = ["Home | About", "home | about ", "\tHOME | ABOUT\r", "É", "é", "a", "\x0b", " ", "", "All rights reserved."]
    texts = [None, "", "\n", "a", "A\nA\nA", " \n a"] + [
        "\n".join(rng.choice(common) if rng.random() < 0.5 else f"line {rng.randrange(80)}" for _ in range(rng.randrange(12))) for _ in range(150)
    ]
    texts += ["\n".join(f"own {i}" for i in range(50_000)) + "\nAll rights reserved."]
    return [(i if i % 50 else None, t) for i, t in enumerate(texts + texts[:3])]


def test_same_as_plain_counting(spark):
    documents = sample()
    frame = spark.createDataFrame([(d, t, 0, "k") for d, t in documents], "doc_id long, text string, n_dropped long, content string")
    for least in (1, 3, 10):
        assert sorted(map(tuple, drop_repeated_lines(frame, least).collect()), key=str) == plain_drop(documents, least)


def test_many_shards_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(repeated_lines, "SHARD", 20)
    documents = sample()
    frame = spark.createDataFrame(documents, "doc_id long, text string")
    assert sorted(map(tuple, drop_repeated_lines(frame, 3, memory=20 * 16 * 2).collect()), key=str) == plain_drop(documents, 3)


def test_no_documents(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_index_holds_every_key_once_and_no_other():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**63, (50_000, 2)).astype(np.uint64)
    keys[:100, 0] = 7  # equal first halves
    shard = build_shard(keys[:40_000], np.arange(1, 40_001))
    assert (documents_with(shard, keys[:40_000]) == np.arange(1, 40_001)).all()
    assert not documents_with(shard, keys[40_000:]).any()
    assert len(shard.counts) == 40_000 and sum(shard.sizes) < 40_000 * 4
