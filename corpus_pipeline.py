"""From raw documents to packed training rows: the corpus operators in sequence.

Each stage takes the session, the documents its predecessor kept and the
folder with the other tables.  Stages write their result before the next one
starts, so a failure repeats one stage only.

``doc_id`` names a document: rows that share it, or have none, stay or go
together.  Nulls in other columns are kept as they are, and extra columns are
carried along up to the last stage.  An empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm import decontamination, language, mixing, packing, simhash
from closingbell.llm.shared import table
from closingbell.sinks.staging import stage


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any recognisable language, such as null and empty texts."""
    found = language.predict_language(docs, docs, "__language", "__confidence")
    return found.where(found["__language"] != language.UNDETERMINED).drop("__language", "__confidence")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; rows without an id stay."""
    groups = simhash.simhash_groups(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = decontamination.contamination(docs, table(spark, data_dir, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat each document as often as the domain targets ask for, which is not at all for many of overrepresented domains."""
    rates = mixing.mix(docs, table(spark, data_dir, "labels"))
    # Most documents are used once; only the others take part in the join.
    changed = rates.groupBy(F.col("doc_id").alias("__id")).agg(F.max("copies").alias("__copies")).where("__copies != 1")
    used = docs.join(changed, F.col("doc_id").eqNullSafe(F.col("__id")), "left")
    return used.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.coalesce("__copies", F.lit(1))))).select(docs.columns)


def pack_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode and pack all documents that are left."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_languages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_domains),
    ("token ids", pack_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
