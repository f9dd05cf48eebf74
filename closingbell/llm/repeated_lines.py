"""Drop lines that stand in many documents, such as menus, licences and signatures.

The frequent lines are indexed by minimal perfect hashing: each gets its own
place, without gaps, in an array of fingerprints and one of document counts.
The index consists of shards built in parallel.  Documents look their lines up
in the arrays, so texts are never shuffled and lines never joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm.shared import slices, table, text_bytes
from closingbell.sinks.staging import stage

LEAST = 10  # documents that make a line a repeated one
SHARD = 1_000_000  # lines in a shard of the index, on average
MEMORY = 128 << 20  # bytes of the index that a worker holds at a time
LINE_BYTES = 16  # bytes of the index per line, at most
SPACE = b" \t\n\x0b\x0c\r"


class Shard(NamedTuple):
    sizes: np.ndarray  # bits of each level
    bits: np.ndarray  # all levels, in words of 64 bits
    before: np.ndarray  # bits set before each word
    fingerprints: np.ndarray
    counts: np.ndarray


def _spots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """A place below ``size`` for each key (two numbers each); every level deals them anew."""
    mixed = keys[:, 0] + np.uint64(level) * (keys[:, 1] | np.uint64(1))
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


def build_shard(keys: np.ndarray, counts: np.ndarray) -> Shard:
    """Index distinct ``keys``: those alone at their spot keep it, all others try again on the next level."""
    levels, left = [], keys
    while len(left):
        size = -(-len(left) * 3 // 128) * 64
        spots = _spots(left, len(levels), size)
        alone = np.bincount(spots, minlength=size)[spots] == 1
        taken = np.zeros(size, bool)
        taken[spots[alone]] = True
        levels.append(taken)
        left = left[~alone]
    bits = np.packbits(np.concatenate(levels or [np.zeros(0, bool)]), bitorder="little").view(np.uint64)
    shard = make_shard(np.array([len(taken) for taken in levels], np.int64), bits, np.zeros(len(keys), np.uint64), np.zeros(len(keys), np.int64))
    at = places(shard, keys)
    shard.fingerprints[at], shard.counts[at] = keys[:, 1], counts
    return shard


def make_shard(sizes: np.ndarray, bits: np.ndarray, fingerprints: np.ndarray, counts: np.ndarray) -> Shard:
    before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
    return Shard(sizes, bits, before, fingerprints, counts)


def places(shard: Shard, keys: np.ndarray) -> np.ndarray:
    """The array index of each key, or -1; a key that is not in the shard can get any index."""
    found, open_, start = np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, size in enumerate(shard.sizes):
        spots = start + _spots(keys[open_], level, size)
        word, bit = shard.bits[spots >> 6], (spots & 63).astype(np.uint64)
        hit = (word >> bit) & np.uint64(1) == 1
        rank = shard.before[spots >> 6] + np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
        found[open_[hit]] = rank[hit]
        open_, start = open_[~hit], start + size
    return found


def documents_with(shard: Shard, keys: np.ndarray) -> np.ndarray:
    """In how many documents each key was found; 0 if it is not in the shard."""
    at = places(shard, keys)
    known = at >= 0
    known[known] = shard.fingerprints[at[known]] == keys[known, 1]
    return np.where(known, shard.counts[np.where(known, at, 0)], 0) if len(shard.counts) else np.zeros(len(keys), np.int64)


def _line_keys(text: bytes) -> list[bytes]:
    """A 128-bit hash per line, without outer white space and with A-Z in lower case; empty for blank lines."""
    stripped = [line.strip(SPACE) for line in text.lower().split(b"\n")]
    return [xxhash.xxh3_128_digest(line) if line else b"" for line in stripped]


def _as_numbers(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)


def frequent_lines(documents: DataFrame, least: int) -> DataFrame:
    """Keys ``k0, k1`` of the lines found in at least ``least`` documents, and ``n``, how many."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for text in batch.column("content"):
                found.update(set(_line_keys(text.as_py())))
            found.pop(b"", None)
            keys = _as_numbers(list(found)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(found.values(), pa.int64())], ["k0", "k1", "n"])

    lines = text_bytes(documents).mapInArrow(counted, "k0 long, k1 long, n long")
    return lines.groupBy("k0", "k1").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def build_index(lines: DataFrame, shards: int) -> DataFrame:
    """One row per shard with its arrays; lines are dealt to shards by their first key."""

    def built(lines: pa.Table) -> pa.Table:
        keys = np.stack([lines.column(c).to_numpy().view(np.uint64) for c in ("k0", "k1")], axis=1)
        shard = build_shard(keys, lines.column("n").to_numpy())
        arrays = [shard.sizes, shard.bits, shard.fingerprints, shard.counts]
        return pa.table({"shard": lines.column("shard")[:1], **{name: [a.tobytes()] for name, a in zip(ARRAYS, arrays)}})

    dealt = lines.withColumn("shard", F.pmod("k0", F.lit(shards)).cast("int"))
    return dealt.groupBy("shard").applyInArrow(built, "shard int, " + ", ".join(f"{name} binary" for name in ARRAYS))


ARRAYS = ("sizes", "bits", "fingerprints", "counts")


def _without_lines(texts: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """``texts`` (``doc_id, n_dropped, content``) without the lines that some shards of the index hold."""
    read = lambda row: make_shard(*[np.frombuffer(row[name], kind) for name, kind in zip(ARRAYS, (np.int64, np.uint64, np.uint64, np.int64))])
    shared = texts.sparkSession.sparkContext.broadcast({row["shard"]: read(row) for row in index.collect()})

    def repeated(keys: np.ndarray) -> np.ndarray:
        # The shard of a line is the remainder of its signed first key, as in the index.
        shard_of, hits = keys[:, 0].view(np.int64) % shards if shards > 1 else np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        for number, shard in shared.value.items():
            mine = np.flatnonzero(shard_of == number)
            hits[mine] = documents_with(shard, keys[mine]) > 0
        return hits

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = part.column("content").to_pylist()
                keys = [_line_keys(text) for text in texts]
                hits = iter(repeated(_as_numbers([key for line in keys for key in line if key])).tolist())
                kept, dropped = [], []
                for text, lines, before in zip(texts, keys, part.column("n_dropped").to_pylist()):
                    drop = [bool(key) and next(hits) for key in lines]
                    kept.append(b"\n".join(line for line, gone in zip(text.split(b"\n"), drop) if not gone) if any(drop) else text)
                    dropped.append(before + sum(drop))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(dropped, pa.int64()), pa.array(kept, pa.binary())], ["doc_id", "n_dropped", "content"])

    return texts.mapInArrow(cleaned, texts.schema)


def drop_repeated_lines(documents: DataFrame, least: int = LEAST, memory: int = MEMORY) -> DataFrame:
    """The texts without the lines that at least ``least`` documents hold.

    Lines end at ``\\n`` and are the same if they differ only in white space at
    their ends or in the case of A-Z; blank lines always stay.  ``documents``
    needs ``doc_id`` and ``text``; other columns are ignored, each row is a
    document of its own, and a null text is one blank line.  Returns per row
    ``doc_id, n_lines`` (before dropping), ``n_dropped`` and ``text``, which is
    empty if no line is left.

    A pass over the documents uses up to ``memory`` bytes of the index, about
    eight million lines by default.  With more repeated lines there are more
    passes, each of which writes the texts to the work folder.
    """
    lines = stage(frequent_lines(documents, least), "frequent-lines")
    shards = -(-lines.count() // SHARD)
    text = F.coalesce("text", F.lit(""))
    marked = documents.select(F.struct("doc_id", (F.size(F.split(text, "\n")).cast("long")).alias("n_lines")).alias("doc_id"), F.lit(0).cast("long").alias("n_dropped"), text.cast("binary").alias("content"))
    if shards:
        index = stage(build_index(lines, shards), "line-index")
        at_once = max(memory // (SHARD * LINE_BYTES), 1)
        for first in range(0, shards, at_once):
            marked = _without_lines(marked if not first else stage(marked, "texts"), index.where(F.col("shard").between(first, first + at_once - 1)), shards)
    return marked.select("doc_id.doc_id", "doc_id.n_lines", "n_dropped", F.col("content").cast("string").alias("text"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document before and after dropping repeated ones, with a digest of the text that is left."""
    cleaned = drop_repeated_lines(table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
