"""Words that belong together: phrases that occur more often than their parts suggest.

Only the longest runs of words are counted.  Sums over their first words give
the counts of all shorter phrases, whatever the phrase length.  Most runs in a
text are rare and cannot be part of a result.  A map of hashes, of fixed size,
tells where a run would become rare, and it ends there.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closingbell.llm.shared import slices, table, text_bytes
from closingbell.session import shuffle_partitions
from closingbell.sinks.staging import stage

BREAK = b"."
HASH_BITS = 40  # of a run while frequent ones are looked for
MAP_BITS = 27  # the map of frequent runs has 2 to this power bits
# A-Z in lower case, white space within a piece of text as spaces, and all signs that no phrase crosses as line ends.
LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + 9 * b"\n")
LONGEST = 3  # words in a phrase
LEAST = 10  # occurrences of a phrase
BEST = 2000  # phrases returned for each language
COVERED = 50  # percent of a phrase's occurrences within one longer phrase that make it part of that one


def _mix(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return keys ^ (keys >> np.uint64(29))


class Words:
    """The words of some texts in one language, numbered, with a break after each piece of text."""

    def __init__(self, lang: str, texts: list[bytes], longest: int) -> None:
        tokens = b" . ".join(text.translate(LETTERS).replace(b"\n", b" . ") for text in texts).split() + [BREAK] * longest
        encoded = pa.array(tokens, pa.binary()).dictionary_encode()
        self.codes, words = encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
        self.end = words.index(BREAK).as_py()
        self.words = pc.if_else(pc.equal(words, BREAK), b"", words).cast(pa.string())
        seed = lang.encode() + b" "
        self.hashes = np.fromiter((xxhash.xxh3_64_intdigest(seed + word) for word in words.to_pylist()), np.uint64, len(words))

    def lengths(self, longest: int, frequent: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For 2, 3, ... words from each place: their hash, and whether all shorter runs among them are frequent."""
        keys, possible = _mix(self.hashes[self.codes]), self.codes != self.end
        for size in range(2, longest + 1):
            keys = _mix(keys[:-1] + self.hashes[self.codes[size - 1 :]])
            possible = possible[:-1] & possible[1:]
            yield keys, possible
            possible = possible & _marked(frequent, keys)

    def runs(self, longest: int, frequent: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """The distinct runs, their words divided by spaces, and their counts.

        A run starts at every word and ends where its piece of text does, or
        before it would become rare; it is then filled up with empty words.
        """
        starts = np.flatnonzero(self.codes[: len(self.codes) - longest] != self.end)
        columns = [self.codes[starts]]
        for i, (keys, possible) in enumerate(self.lengths(longest, frequent), 1):
            goes_on = (possible & _marked(frequent, keys))[starts]
            columns.append(np.where(goes_on, self.codes[starts + i], self.end))
        keys = columns[0]
        for column in columns[1:]:
            keys = np.unique(keys, return_inverse=True)[1] * len(self.words) + column
        _, first, counts = np.unique(keys, return_index=True, return_counts=True)
        return pc.binary_join_element_wise(*[self.words.take(pa.array(column[first])) for column in columns], " "), counts


def _marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    spots = keys >> np.uint64(64 - MAP_BITS)
    return (bitmap[spots >> np.uint64(3)] >> (spots & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _by_language(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple[str, Words]]:
    for batch in batches:
        for part in slices(batch, 1 << 24):
            texts = defaultdict(list)
            for lang, text in zip(part.column("lang").to_pylist(), part.column("content")):
                texts[lang].append(text.as_py())
            for lang, found in texts.items():
                yield lang, Words(lang, found, longest)


def frequent_runs(texts: DataFrame, longest: int, least: int) -> np.ndarray:
    """A bitmap of fixed size with the bits of all runs of 2 to ``longest`` words that occur ``least`` times.

    Rare runs may share a bit with frequent ones, so the map only spares work.
    A longer run is looked at only if the shorter ones in it are frequent.
    """
    part_bits = MAP_BITS - 12

    def packed(spots: pa.Table) -> pa.Table:
        bits = np.zeros(1 << part_bits, bool)
        bits[spots.column("bit").to_numpy()] = True
        return pa.table({"part": spots.column("part")[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    bitmap = np.zeros((1 << 12, 1 << part_bits - 3), np.uint8)
    for size in range(2, longest + 1):
        found = texts.sparkSession.sparkContext.broadcast(bitmap.reshape(-1))

        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, words in _by_language(batches, longest):
                *_, (keys, possible) = words.lengths(size, found.value)
                keys, counts = np.unique(keys[possible] >> np.uint64(64 - HASH_BITS), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts, pa.int64())], ["run", "n"])

        runs = texts.mapInArrow(counted, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        spot = F.shiftright("run", HASH_BITS - MAP_BITS)
        spots = runs.select(F.shiftright(spot, part_bits).alias("part"), spot.bitwiseAND(F.lit((1 << part_bits) - 1)).alias("bit")).distinct()
        for row in spots.groupBy("part").applyInArrow(packed, "part long, bits binary").collect():
            bitmap[row["part"]] |= np.frombuffer(row["bits"], np.uint8)
    return bitmap.reshape(-1)


def run_counts(documents: DataFrame, longest: int, least: int) -> DataFrame:
    """How often each run of ``longest`` words occurs: ``lang``, its words ``w0, w1, ...`` and ``n``.

    Runs end early where no frequent phrase goes on; see :meth:`Words.runs`.
    """
    texts = text_bytes(documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text"), "lang")
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_runs(texts, longest, least))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _by_language(batches, longest):
            runs, counts = words.runs(longest, frequent.value)
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(counts)), runs, pa.array(counts, pa.int64())], ["lang", "run", "n"])

    runs = texts.mapInArrow(counted, "lang string, run string, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))
    words = runs.select("lang", F.split("run", " ").alias("words"), "n")
    return words.select("lang", *[F.col("words")[i].alias(f"w{i}") for i in range(longest)], "n")


def phrase_counts(documents: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang, phrase, size, f`` of all phrases up to ``longest`` words with at least ``least`` occurrences.

    The empty phrase of size 0 stands for all words of the language.
    """
    names = [f"w{i}" for i in range(longest)]
    sums = run_counts(documents, longest, least).rollup("lang", *names).agg(F.sum("n").alias("f")).where((F.col("f") >= least) & F.col("lang").isNotNull())
    words = F.array_compact(F.array(*names))
    return sums.where(~F.array_contains(words, "")).select("lang", F.array_join(words, " ").alias("phrase"), F.size(words).alias("size"), "f")


def _words_of(phrase: Column, first: Column, size: Column) -> Column:
    """``size`` words of a phrase, beginning with the ``first`` (from 1)."""
    upto = lambda text, count: F.call_function("substring_index", text, F.lit(" "), count)
    return upto(upto(phrase, first + size - 1), -size)


def collocations(documents: DataFrame, longest: int = LONGEST, least: int = LEAST, best: int = BEST, covered: int = COVERED) -> DataFrame:
    """The ``best`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``documents`` needs ``text`` and ``lang``; other columns are ignored, null
    texts are empty and the null language is ``und``.  Words are split at
    spaces and tabs, with A-Z in lower case.  A phrase of two or more words
    that occurs ``a`` times is cut in two where this gives the lowest score
    1,000,000 * a * a / (l * r), rounded down, with ``l`` and ``r`` the
    occurrences of both parts; of equal cuts the first counts.  Phrases are
    left out if a longer one covers ``covered`` percent of their occurrences.
    Equal scores are ordered by ``a``, then by phrase.  ``n`` is the number of
    words of the language.
    """
    phrases = stage(phrase_counts(documents, longest, least), "phrases")
    candidates = phrases.where(F.col("size") > 1)
    size, phrase = F.col("size"), F.col("phrase")

    part = lambda name, count: phrases.select(F.col("lang").alias(f"{name}_lang"), phrase.alias(name), F.col("f").alias(count))
    within = lambda name, words: (F.col("lang") == F.col(f"{name}_lang")) & (F.col(name) == words)
    cuts = (
        candidates.select("lang", "phrase", "size", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
        .join(part("first", "l"), within("first", _words_of(phrase, F.lit(1), F.col("k")))).select("lang", "phrase", "size", "a", "k", "l")
        .join(part("rest", "r"), within("rest", _words_of(phrase, F.col("k") + 1, size - F.col("k"))))
    )
    exact = lambda name: f"cast({name} as decimal(19, 0))"  # products can exceed 64 bits
    score = F.expr(f"(1000000 * {exact('a')} * {exact('a')}) div ({exact('l')} * {exact('r')})")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inside = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda m: F.transform(F.sequence(F.lit(1), size - m + 1), lambda i: _words_of(phrase, i, m))))
    longer = candidates.where(size > 2).select("lang", F.explode(inside).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    kept = lowest.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    rows = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # The best of each share of a language first, so that no task ranks all phrases of one.
    share = F.pmod(F.xxhash64("phrase"), F.lit(shuffle_partitions(documents.sparkSession)))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = (
        rows.withColumn("share", share).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= best)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    )
    totals = phrases.where("size = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of each language over all documents."""
    return collocations(table(spark, data_dir, "documents"))
