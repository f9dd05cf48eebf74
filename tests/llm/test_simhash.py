"""SimHash groups against all pairs of independently computed fingerprints."""

from __future__ import annotations

import random

import xxhash
from closingbell.llm import simhash
from closingbell.llm.shared import connected_components
from pyspark.sql import functions as F


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    root = {d: d for d in prints}
    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a in prints:
        for b in prints:
            if a < b and bin(prints[a] ^ prints[b]).count("1") <= max_bits:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: find(d) for d in prints}


def test_texts(spark):
    rng = random.Random(1)
    long = [rng.choice(["sun", "moon", "Été", "rain", "x"]) + str(rng.randrange(300)) for _ in range(3000)]
    texts = [None, "", " \t", "one", "One", "one two", "a b c", "A  b\nc", " ".join(long), " ".join(long + ["end"]), " ".join(long[1:]), "x " * 100_000]
    docs = list(enumerate(texts + texts[:4], 5))
    frame = spark.createDataFrame([(d, t, "z") for d, t in docs], "doc_id long, text string, bits string")
    got = {r.doc_id: r for r in simhash.simhash_groups(frame).collect()}
    prints = {d: plain_fingerprint(t) for d, t in docs}
    assert {d: r.fingerprint for d, r in got.items()} == {d: f"{p:016x}" for d, p in prints.items()}
    assert {d: r.component_id for d, r in got.items()} == plain_groups(prints, 2)


def test_empty_table(spark):
    assert simhash.simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_pairs_and_midpoints_link_the_same_groups(spark, monkeypatch):
    rng = random.Random(3)
    prints = {}
    for base in [rng.getrandbits(64) for _ in range(6)]:
        for _ in range(40):
            base ^= 1 << rng.randrange(64)
            if rng.random() < 0.6:
                base ^= 1 << rng.randrange(64)
            if rng.random() < 0.2:
                base ^= 1 << rng.randrange(64)
            prints[len(prints)] = base
    distinct = {v: k for k, v in reversed(prints.items())}
    signed = [(k, v - (1 << 64) if v >> 63 else v) for v, k in distinct.items()]
    frame = spark.createDataFrame(signed, "id long, bits long")
    for crowded in (256, 1):
        monkeypatch.setattr(simhash, "CROWDED", crowded)
        for max_bits in (0, 1, 2):
            got = {r.id: r.component_id for r in connected_components(simhash.close_pairs(frame, max_bits)).collect()}
            want = plain_groups({k: v for v, k in distinct.items()}, max_bits)
            assert {k: got.get(k, k) for k in want} == want


def test_components_of_a_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(50)]
    hub = [(1000, i) for i in range(2000, 2300)]
    links = spark.createDataFrame(chain + hub + [(5, 5)], "a long, b long")
    got = connected_components(links).groupBy("component_id").agg(F.count("*").alias("n")).collect()
    assert {r.component_id: r.n for r in got} == {0: 51, 1000: 301}
