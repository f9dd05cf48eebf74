"""Embedding groups against all pairs."""

from __future__ import annotations

import numpy as np
from closingbell.llm.embeddings import near_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int, id string, pass int"


def plain(rows):
    def usable(v, label):
        return label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)

    links = {i: set() for i, _, _ in rows}
    for i, v, a in rows:
        for j, w, b in rows:
            if i < j and a == b and usable(v, a) and usable(w, b) and len(v) == len(w):
                x, y = np.float32(v).astype(float), np.float32(w).astype(float)
                if x @ y / np.sqrt(x @ x) / np.sqrt(y @ y) >= 0.98:
                    links[i].add(j)
                    links[j].add(i)
    out = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            todo += (new := links[todo.pop()] - seen)
            seen |= new
        out[i] = (len(links[i]), min(seen), min(seen) == i)
    return out


def run(spark, rows):
    frame = spark.createDataFrame([(i, v, label, "x", 1) for i, v, label in rows], SCHEMA)
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicates(frame).collect()}


def test_groups_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(0)
    rows = []
    for _ in range(40):
        base = rng.standard_normal(16)
        for _ in range(rng.integers(1, 6)):
            rows.append((len(rows), (base * rng.uniform(0.5, 2) + 0.08 * rng.standard_normal(16)).tolist(), int(rng.integers(2))))
    rows += [(1000 + i, rows[3][1], rows[3][2]) for i in range(9)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows += [(2000 + i, v, 0) for i, v in enumerate(odd)] + [(3000, rows[0][1], None), (3001, rows[0][1], None)]
    assert run(spark, rows) == plain(rows)


def test_recall_beyond_one_window(spark):
    rng = np.random.default_rng(1)
    bases = rng.standard_normal((4000, 32))
    close = bases[:1500] + 0.1 * rng.standard_normal((1500, 32))
    rows = [(i, v, 0) for i, v in enumerate(np.vstack([bases, close]).tolist())]
    got = run(spark, rows)
    unit = np.float32([v for _, v, _ in rows]).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.98).sum(1) - 1
    found = np.array([got[i][0] for i in range(len(rows))])
    assert (found <= want).all() and found.sum() >= 0.97 * want.sum()


def test_every_link_of_a_dense_group_counts(spark):
    rng = np.random.default_rng(2)
    centre = rng.standard_normal(32)
    # Most pairs lie near the threshold, and the group fills many windows and several tasks.
    vectors = np.float32(centre + 0.14 * np.linalg.norm(centre) / np.sqrt(32) * rng.standard_normal((12_000, 32)))
    frame = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<float>, label int")
    got = near_duplicates(frame).toPandas().sort_values("vec_id")
    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    want = np.concatenate([(unit[i : i + 1000] @ unit.T >= 0.98).sum(1) for i in range(0, len(unit), 1000)]) - 1
    assert 1000 < want.mean() < 11_000
    linked = want > 0
    assert (got["n_links"].to_numpy() == want)[linked].mean() > 0.999 and (got["component_id"].to_numpy()[linked] == got["component_id"].min()).mean() > 0.999


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
