"""Language identification by cross-parsing.

For each language a suffix automaton holds every substring of a bounded sample
of its labelled text.  A text is cut greedily into the longest phrases that
the automaton knows; the language that needs the fewest phrases, normalised by
the size of its sample, wins.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm.shared import table

SYMBOLS = 64  # 0: a letter of no sample, 1: anything but letters, from 2 on: letters, the most frequent first; those below SYMBOLS have dense transitions
STRETCH = 512  # symbols parsed side by side; a phrase does not cross the end of a stretch
UNDETERMINED = "und"


class Moves(NamedTuple):
    """Transitions between states, which are numbered in units of SYMBOLS; 0 if there is none."""

    dense: np.ndarray  # by state + symbol, for symbols below SYMBOLS
    keys: np.ndarray  # state << 21 | symbol of the transitions by other symbols, ascending
    targets: np.ndarray

    def follow(self, state: np.ndarray, symbols: np.ndarray, rare: np.ndarray) -> np.ndarray:
        """The states after ``symbols``; ``rare`` holds the places of those from SYMBOLS on."""
        if not len(rare):
            return self.dense[state + symbols]
        following = self.dense[state + np.where(symbols < SYMBOLS, symbols, 0)]
        if len(self.keys):
            wanted = state[rare].astype(np.int64) << 21 | symbols[rare]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            following[rare] = np.where(self.keys[at] == wanted, self.targets[at], 0)
        return following


class Automata(NamedTuple):
    languages: list[str]
    symbol_of: np.ndarray  # by code point
    moves: list[Moves]
    bits: list[float]  # log2 of the sample's length: the cost of one phrase


def suffix_automaton(symbols: list[int]) -> Moves:
    """Transitions of the smallest automaton that reads every substring of ``symbols``."""
    moves, link, longest = [{}], [-1], [0]
    last = 0
    for symbol in symbols:
        new = len(moves)
        moves.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if longest[target] != longest[at] + 1:
                split = len(moves)
                moves.append(dict(moves[target]))
                longest.append(longest[at] + 1)
                link.append(link[target])
                link[target] = split
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = split
                    at = link[at]
                target = split
            link[new] = target
        last = new
    dense, others = np.zeros((len(moves), SYMBOLS), np.int32), {}
    for state, row in enumerate(moves):
        for symbol, target in row.items():
            if symbol < SYMBOLS:
                dense[state, symbol] = target * SYMBOLS
            else:
                others[state * SYMBOLS << 21 | symbol] = target * SYMBOLS
    keys = sorted(others)
    return Moves(dense.ravel(), np.array(keys, np.int64), np.array([others[k] for k in keys], np.int32))


def sample_texts(labelled: DataFrame, passages: int, length: int) -> dict[str, list[str]]:
    """About ``passages`` passages of ``length`` characters per language, from documents picked by a hash of their id."""
    usable = labelled.where("lang is not null and text is not null")
    sizes = usable.groupBy("lang").agg(F.count("*").alias("n"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003))
    place = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - length, F.lit(0)) + 1)
    rows = (
        usable.select("doc_id", "lang", "text").join(F.broadcast(sizes), "lang")
        .where(draw * F.col("n") <= 1_000_003 * passages)
        .select("lang", draw.alias("draw"), F.substring("text", place.cast("int") + 1, F.lit(length)).alias("passage"))
        .limit(2 * passages * max(sizes.count(), 1))
    )
    sample: dict[str, list[str]] = {}
    for row in sorted(rows.collect()):
        sample.setdefault(row.lang, []).append(row.passage)
    return sample


def learn(labelled: DataFrame, passages: int = 120, length: int = 250) -> Automata:
    """Automata from a sample of ``labelled`` (``doc_id, text, lang``) of at most ``2 * passages * length`` characters per language on average."""
    sample = sample_texts(labelled, passages, length)
    seen = Counter(c.lower()[0] for texts in sample.values() for text in texts for c in text if c.isalpha())
    letters = {c: i for i, (c, _) in enumerate(seen.most_common(), 2)}
    symbol_of = np.ones(sys.maxunicode + 1, np.int32)
    for code in range(len(symbol_of)):
        if (c := chr(code)).isalpha():
            symbol_of[code] = letters.get(c.lower()[0], 0)
    moves, bits, languages = [], [], sorted(sample)
    for language in languages:
        symbols = np.concatenate([_symbols(" " + text, symbol_of) for text in sample[language]])
        moves.append(suffix_automaton(symbols.tolist()))
        bits.append(math.log2(len(symbols) + 1))
    return Automata(languages, symbol_of, moves, bits)


def _symbols(text: str, symbol_of: np.ndarray) -> np.ndarray:
    """The symbols of ``text``; a run of anything but letters becomes one separator."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    symbols = symbol_of[codes]
    gap = symbols == 1
    repeated = np.zeros(len(symbols), bool)
    repeated[1:] = gap[1:] & gap[:-1]
    return symbols[~repeated]


def phrases(stretches: np.ndarray, moves: Moves, sizes: np.ndarray | None = None) -> np.ndarray:
    """How many phrases each column of ``stretches`` is cut into; an unseen symbol is a phrase.

    Only the first ``sizes`` symbols of the columns count, all if it is not
    given; the longest columns come first.
    """
    state = np.zeros(stretches.shape[1], np.int32)
    count = np.zeros(stretches.shape[1], np.int32)
    filled = np.full(len(stretches), len(state)) if sizes is None else np.searchsorted(-sizes, -np.arange(len(stretches)))
    for symbols, n in zip(stretches, filled):
        symbols, before = symbols[:n], state[:n]
        rare = np.flatnonzero(symbols >= SYMBOLS)
        following = moves.follow(before, symbols, rare)
        stuck = following == 0
        count[:n] += stuck | (before == 0)
        state[:n] = np.where(stuck, moves.follow(np.zeros_like(before), symbols, rare), following)
    return count


def identify(texts: list[str], automata: Automata) -> list[tuple[str, float]]:
    """The language of each text and a confidence: by which part the winner undercuts the runner-up."""
    parsed = [_symbols(text, automata.symbol_of) for text in texts]
    columns = [-(-len(s) // STRETCH) for s in parsed]
    padded = np.zeros(sum(columns) * STRETCH, np.int32)
    sizes = np.full(sum(columns), STRETCH)
    first = np.concatenate([[0], np.cumsum(columns)]).astype(int)
    for symbols, at, end in zip(parsed, first, first[1:]):
        padded[at * STRETCH : at * STRETCH + len(symbols)] = symbols
        sizes[end - 1 : end] -= (end - at) * STRETCH - len(symbols)
    order = np.argsort(-sizes, kind="stable")
    stretches = np.ascontiguousarray(padded.reshape(-1, STRETCH)[order].T)
    owner = np.repeat(np.arange(len(texts)), columns)[order]
    costs = np.zeros((len(automata.languages), len(texts)))
    for row, moves, bits in zip(costs, automata.moves, automata.bits):
        row[:] = np.bincount(owner, phrases(stretches, moves, sizes[order]), len(texts)) * bits
    found = []
    for cost, symbols in zip(costs.T, parsed):
        if not len(cost) or not np.any(symbols != 1):
            found.append((UNDETERMINED, 0.0))
            continue
        order = np.argsort(cost, kind="stable")
        rival = cost[order[1]] if len(order) > 1 else np.inf
        found.append((automata.languages[order[0]], float(1 - cost[order[0]] / rival)))
    return found


def predict_language(documents: DataFrame, labelled: DataFrame, prediction: str = "lang_pred", score: str = "score") -> DataFrame:
    """``documents`` with the columns ``prediction`` and ``score`` added (columns of these names are replaced).

    Learns from ``labelled`` (``doc_id, text, lang``), predicts from the whole
    text alone.  Null texts and texts without letters are ``und`` with score
    0, as is everything if nothing is labelled; ties go to the language first
    in the alphabet.
    """
    shared = documents.sparkSession.sparkContext.broadcast(learn(labelled))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found = identify([text or "" for text in part.column("text").to_pylist()], shared.value)
                added = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], names)

    kept = documents.drop(prediction, score)
    names = [*kept.columns, prediction, score]
    return kept.mapInArrow(predicted, kept.withColumns({prediction: F.lit(""), score: F.lit(0.0)}).schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a third of them is held out from learning."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    documents = table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    found = predict_language(documents.select("doc_id", "held_out", "text"), documents.where("not held_out"))
    return found.drop("text")
