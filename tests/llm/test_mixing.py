"""Mixing: rates meet the targets, the classifier holds on unseen labels."""

from __future__ import annotations

import os

import numpy as np
import pytest
from closingbell.llm.mixing import DOMAINS, fit_rates, mix
from pyspark.sql import functions as F
from tests.conftest import data_root


def shares(rates, weight="rate"):
    row = rates.agg(*[F.sum(F.expr(f"n_tokens * {weight} * {d}")).alias(d) for d in DOMAINS]).first()
    return [v / sum(row) for v in row]


def test_rates_meet_targets_without_negative_use(spark):
    rows = [(i, 10 + i % 7, *p) for i in range(300) for p in [((0.9, 0.1, 0.0), (0.2, 0.7, 0.1), (0.0, 0.1, 0.9))[i % 3]]]
    members = spark.createDataFrame(rows, "doc_id long, n_tokens long, clean double, poor double, toxic double")
    rates = fit_rates(members, {"clean": 0.8, "poor": 0.15, "toxic": 0.05})
    assert rates.where("rate < 0").count() == 0
    assert all(abs(a - b) < 0.01 for a, b in zip(shares(rates), (0.8, 0.15, 0.05)))


def nearest_rates(tokens, chances, wanted, most):
    """The rates within 0 and ``most`` that meet ``wanted`` and lie closest to 1, by projecting to both in turn."""
    root = np.sqrt(tokens)
    a = chances * root[:, None]  # rates are scaled by the root of the tokens
    to_targets = lambda x: x - a @ np.linalg.solve(a.T @ a, a.T @ x - wanted)
    x, p, q = root.copy(), 0, 0
    for _ in range(5000):
        y = to_targets(x + p)
        p = x + p - y
        x = np.clip(y + q, 0, most * root)
        q = y + q - x
    return x / root


def test_rates_are_the_least_squares_solution(spark):
    rng = np.random.default_rng(4)
    chances = rng.dirichlet([0.3, 0.4, 0.2], 200)
    tokens = rng.integers(1, 50, 200)
    members = spark.createDataFrame([(i, int(n), *map(float, p)) for i, (n, p) in enumerate(zip(tokens, chances))], "doc_id long, n_tokens long, clean double, poor double, toxic double")
    targets = {"clean": 0.7, "poor": 0.1, "toxic": 0.2}
    got = np.array([r.rate for r in fit_rates(members, targets, 3.0).orderBy("doc_id").collect()])
    wanted = np.array([*targets.values()]) / 0.7 * (tokens @ chances)[0]
    assert np.abs(got - nearest_rates(tokens, chances, wanted, 3.0)).max() < 0.01


@pytest.mark.parametrize("toxic", [0, 3])
def test_rare_domain_neither_drops_nor_multiplies_documents(spark, toxic):
    """Made-up texts: clean and poor ones, and none or one in a thousand that is toxic."""
    kind = f"case when id < {toxic} then 2 when id % 10 = 0 then 1 else 0 end"
    text = "array('the morning sun rose over quiet hills ', 'BUY NOW !!! cheap $$$ pills ', 'ugly nasty hateful words ')"
    docs = spark.range(3000).selectExpr("id as doc_id", f"{kind} as kind", f"concat(element_at({text}, 1 + {kind}), id) as text")
    labels = docs.selectExpr("doc_id", "int(kind = 0) as quality", "int(kind = 2) as toxic")
    used = {r.kind: r for r in mix(docs, labels).join(docs, "doc_id").groupBy("kind").agg(F.avg("copies").alias("mean"), F.max("copies").alias("most")).collect()}
    assert 0.99 < used[0].mean < 1.01 and max(r.most for r in used.values()) <= 4
    assert used[1].mean < 0.7


def test_unseen_labels_and_odd_rows(spark):
    folder = os.path.join(data_root(), "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 4000").withColumn("clean", F.lit("x"))
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    extra = spark.createDataFrame([(90_001, None), (90_002, ""), (90_002, ""), (None, "word")], "doc_id long, text string")
    rates = mix(docs.unionByName(extra, allowMissingColumns=True), labels.where("doc_id % 3 > 0"))
    assert rates.count() == docs.count() + 4 and rates.where("rate < 0 or copies < 0").count() == 0
    held = rates.join(labels.where("doc_id % 3 = 0").select("doc_id", "quality", F.col("toxic").alias("bad")), "doc_id")
    right = held.agg(F.avg(F.expr("if(bad = 1, toxic > 0.5, toxic < 0.5)").cast("int"))).first()[0]
    assert right > 0.93
    assert held.where("quality = 1 and bad = 0").agg(F.avg("copies")).first()[0] > 0.95


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c d e")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r.copies for r in mix(docs, none).collect()] == [1, 1]
    assert mix(docs.limit(0), none).count() == 0


def test_copies_meet_targets_beside_a_dominant_domain(spark):
    """Made-up texts, 95 % of them poor: those are needed less than once in 300 times."""
    text = "if(id % 20 = 0, concat('the morning sun rose over quiet hills ', id), concat('BUY NOW !!! cheap $$$ pills ', id))"
    docs = spark.range(40_000).selectExpr("id as doc_id", f"{text} as text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 20 = 0) as quality", "0 as toxic")
    got = shares(mix(docs, labels, {"clean": 0.95, "poor": 0.05}), "copies")
    assert abs(got[0] - 0.95) < 0.02 and abs(got[1] - 0.05) < 0.02
