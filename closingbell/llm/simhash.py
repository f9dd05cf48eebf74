"""Near-duplicate documents by SimHash, found through pivot distance tables.

Every fingerprint gets its Hamming distances to a set of reference
fingerprints (pivots).  By the triangle inequality, two fingerprints within
``max_bits`` of each other have distances to any pivot that differ by at most
``max_bits``; pairs that break this are discarded before the exact comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm.shared import connected_components, table, text_bytes
from closingbell.sinks.staging import stage

SEED = 42
PIVOTS = 16
CROWDED = 256  # fingerprints that share a band: beyond this they are linked through midpoints


def fingerprint(text: bytes, shingle: int) -> int:
    """The majority bits of the hashes of all word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        part = hashes[i : i + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and the 64 fingerprint bits as a signed number."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("content")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return text_bytes(documents, F.col("doc_id").cast("long").alias("doc_id")).mapInArrow(hashed, "doc_id long, bits long")


def _bands(max_bits: int) -> list[int]:
    """Masks that split 64 bits into ``max_bits + 1`` bands; close fingerprints agree on at least one."""
    edges = np.linspace(0, 64, max_bits + 2).astype(int)
    masks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``max_bits`` bits.

    ``prints`` has distinct ``bits`` and an ``id`` each.  Pairs that agree on
    a band are filtered by their pivot distances and then compared exactly.
    Where more than ``CROWDED`` fingerprints share a band, listing pairs would
    grow with the square of the group, so its members are linked through the
    bit patterns lying between them: two fingerprints are at most two flips
    apart exactly if one flip each can make them meet.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    references = [int(v) for v in np.random.default_rng(SEED).integers(-(2**63), 2**63, PIVOTS)]
    distances = [F.bit_count(F.col("bits").bitwiseXOR(F.lit(p))).cast("byte").alias(f"d{i}") for i, p in enumerate(references)]
    bands = F.array(*[F.struct(F.lit(i).alias("band"), F.col("bits").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(_bands(max_bits))])
    rows = prints.select("id", "bits", F.explode(bands).alias("at")).select("id", "bits", "at.*")
    sizes = rows.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    shared = stage(rows.join(sizes, ["band", "key"]), "bands")

    pivoted = shared.where(F.col("n") <= CROWDED).select("band", "key", "id", "bits", *distances)
    left, right = pivoted.alias("l"), pivoted.alias("r")
    apart = F.greatest(*[F.abs(F.col(f"l.d{i}") - F.col(f"r.d{i}")) for i in range(PIVOTS)])
    differing = F.bit_count(F.col("l.bits").bitwiseXOR(F.col("r.bits")))
    same_band = (F.col("l.band") == F.col("r.band")) & (F.col("l.key") == F.col("r.key")) & (F.col("l.id") < F.col("r.id"))
    pairs = left.join(right, same_band & (apart <= max_bits) & (differing <= max_bits)).select(
        F.col("l.id").alias("a"), F.col("r.id").alias("b")
    )
    return pairs.union(_through_midpoints(shared.where(F.col("n") > CROWDED), max_bits))


def _through_midpoints(crowded: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints that reach a common pattern by at most one flip each (at most 65 per pattern)."""
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)])
    at = (
        crowded.select("id", "bits").distinct()
        .select("id", "bits", F.explode(flips).alias("flip"))
        .select(F.col("bits").bitwiseXOR(F.col("flip")).alias("pattern"), F.struct("id", "bits").alias("member"))
    )
    met = at.groupBy("pattern").agg(F.collect_list("member").alias("members")).where(F.size("members") > 1)
    if max_bits == 2:
        return met.select(F.array_min("members")["id"].alias("a"), F.explode("members.id").alias("b")).where("a != b")
    own = F.filter("members", lambda m: m["bits"] == F.col("pattern"))
    links = met.where(F.size(own) > 0).select(own[0]["id"].alias("a"), F.explode("members.id").alias("b"))
    return links.where("a != b" if max_bits else "false")


def simhash_groups(documents: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Each document's fingerprint and the smallest ``doc_id`` reachable over close fingerprints.

    Words are split at ASCII white space with A-Z in lower case.  Texts of
    fewer than ``shingle`` words are hashed whole; null, empty and blank texts
    have fingerprint 0 and are linked like any other.  Equal fingerprints are
    one class, so thousands of copies cost one row after the first grouping.
    Returns ``doc_id, fingerprint`` (16 hex digits) and ``component_id``, one
    row per input row; other columns are ignored.
    """
    marked = stage(fingerprints(documents, shingle), "fingerprints")
    classes = stage(marked.groupBy("bits").agg(F.min("doc_id").alias("id")), "fingerprint-classes")
    roots = connected_components(close_pairs(classes.where("id is not null"), max_bits))
    labelled = classes.join(roots, "id", "left").select("bits", F.coalesce("component_id", "id").alias("component_id"))
    return marked.join(labelled, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_groups(table(spark, data_dir, "documents"))
