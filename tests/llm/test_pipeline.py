"""The pipeline over made-up documents with odd rows."""

from __future__ import annotations

import corpus_pipeline
from closingbell.sinks.staging import stage


def test_stages_keep_columns_and_act(spark, tmp_path):
    clean = "The morning sun rose over quiet hills and {} people walked to the old market by the river number {}"
    docs = [(i, clean.format("many" * (i % 7 + 1), i * i), "en", "s", 1) for i in range(40)]
    passage = "what is the boiling point of water at the top of the highest mountain"
    docs += [(100, None, None, None, None), (101, "123 456", "en", "s", 1), (102, docs[0][1], "en", "s", 1), (103, "So " + passage + " then", "en", "s", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score string, bits int"
    frame = spark.createDataFrame([(*d, "mine", 3) for d in docs], schema)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 40, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    ids = []
    for name, step in corpus_pipeline.STAGES[:-1]:
        frame = stage(step(spark, frame, str(tmp_path)), "step")
        assert frame.columns == [f.split()[0] for f in schema.split(", ")], name
        ids.append({r.doc_id for r in frame.collect()})
    assert ids[0] == {d[0] for d in docs} - {100, 101}
    assert 0 in ids[1] and 102 not in ids[1] and 103 in ids[1] and 103 not in ids[2]
    packed = corpus_pipeline.pack_tokens(spark, frame, str(tmp_path)).collect()
    assert {d for r in packed for d in r.doc_ids} == ids[3]


def test_empty_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_documents_are_used_as_often_as_the_mix_says(spark, tmp_path, monkeypatch):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    copies = {1: 0, 2: 1, 3: 3, None: 2}
    docs = spark.createDataFrame([(i, f"text {i}") for i in copies], "doc_id long, text string")
    monkeypatch.setattr(corpus_pipeline.mixing, "mix", lambda *_: spark.createDataFrame([*copies.items()], "doc_id long, copies int"))
    used = [r.doc_id for r in corpus_pipeline.mix_domains(spark, docs, str(tmp_path)).collect()]
    assert {i: used.count(i) for i in copies} == copies
