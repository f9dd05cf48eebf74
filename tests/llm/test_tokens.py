"""Token counts and packed rows: against plain sums and an exact round trip."""

from __future__ import annotations

import random

import numpy as np
from closingbell.llm.packing import best_fit_decreasing, pack_documents
from closingbell.llm.token_counts import context_limits, length_histogram, truncated_total
from closingbell.llm.tokenizer import END_OF_TEXT, encoding, rank_file

TEXTS = [None, "", "a", "One two  three", "été " * 500, "x" * 30_000, " " * 5_000, "word " * 9_000, "😀 <|endoftext|>", "One two  three"]


def encoder():
    with open(rank_file(), "rb") as file:
        return encoding(file.read())


def test_round_trip(spark):
    docs = list(enumerate(TEXTS))
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, ids string")
    parts, size = {}, 256
    for row in pack_documents(frame, size).collect():
        ids = np.frombuffer(row.ids, "<u2")
        ends = row.cu_seqlens
        assert len(ids) == size and ends[0] == 0 and ends[:-1] == row.position_resets and (ids[ends[-1] :] == END_OF_TEXT).all()
        for doc, part, a, b in zip(row.doc_ids, row.parts, ends, ends[1:]):
            assert (doc, part) not in parts
            parts[doc, part] = ids[a:b].tolist()
    for i, text in docs:
        ids = [t for key in sorted(k for k in parts if k[0] == i) for t in parts[key]]
        assert ids.pop() == END_OF_TEXT and encoder().decode(ids) == (text or "")


def test_best_fit_takes_the_tightest_row():
    rng = random.Random(0)
    for _ in range(50):
        lengths = [rng.randint(1, 20) for _ in range(rng.randrange(60))]
        rows, free = [], []
        for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
            fitting = [f for f in free if f >= lengths[i]]
            free.remove(min(fitting)) if fitting else None
            free.append((min(fitting) if fitting else 20) - lengths[i])
        rows = best_fit_decreasing(lengths, 20)
        assert sorted(i for r in rows for i in r) == list(range(len(lengths)))
        assert sorted(20 - sum(lengths[i] for i in r) for r in rows) == sorted(free)


def test_totals_for_every_limit(spark):
    frame = spark.createDataFrame([(t, 5) for t in TEXTS], "text string, n_tokens int")
    lengths = [len(encoder().encode_ordinary(t or "")) for t in TEXTS]
    limits = context_limits(length_histogram(frame))
    rows = {r.context_limit: r for r in limits.collect()}
    assert set(rows) == set(lengths)
    for limit, r in rows.items():
        assert r.truncated_tokens == sum(min(n, limit) for n in lengths) and r.total_tokens == sum(lengths)
        assert r.longer_documents == sum(n > limit for n in lengths) and r.longer_tokens == sum(n for n in lengths if n > limit)
        assert abs(r.quantile - sum(n <= limit for n in lengths) / len(lengths)) < 1e-9
    for limit in (0, 3, 700, 10**6):
        assert truncated_total(limits, limit) == sum(min(n, limit) for n in lengths)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(none).count() == 0
    assert context_limits(length_histogram(none)).count() == 0
