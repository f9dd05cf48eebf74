"""Mix a corpus so that its domains reach target shares of the tokens.

A classifier learned from a labelled table gives each document a soft
membership in every domain.  Projected-gradient steps then fit a bounded,
nonnegative rate per document, so that the expected tokens of each domain meet
its target while most documents are used once.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm.shared import table, text_bytes
from closingbell.sinks.staging import stage

DOMAINS = ("clean", "poor", "toxic")
TARGETS = {"clean": 0.94, "poor": 0.05, "toxic": 0.01}
SAMPLE = 10_000  # labelled documents the classifier learns from, on average at most
TERMS = 300  # words whose presence the classifier looks at
MOST = 4.0  # how often a document may be used
STEPS = 25
log = logging.getLogger(__name__)

WORD = re.compile(rb"[a-z\x80-\xff]+")
LOOKS = 8  # numbers that describe how a text is written


class Classifier(NamedTuple):
    terms: dict[bytes, int]
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray  # by feature and domain; the last feature is constant


def appearance(text: bytes, words: list[bytes]) -> list[float]:
    """Shares of capitals, digits, signs and repeated words, and the usual lengths."""
    size, tokens = max(len(text), 1), text.split()
    kinds = np.bincount(KIND[np.frombuffer(text, np.uint8)], minlength=4) / size
    lines = text.split(b"\n")
    return [
        *kinds[1:4], len(set(words)) / max(len(words), 1) ** 0.8, len(words) / max(len(tokens), 1),
        len(set(lines)) / len(lines), np.log1p(size), size / max(len(tokens), 1) / 10,
    ]


KIND = np.zeros(256, np.uint8)  # 1: capital, 2: digit, 3: sign
KIND[65:91] = 1
KIND[48:58] = 2
KIND[[c for c in range(33, 127) if not chr(c).isalnum()]] = 3


def features(texts: list[bytes], terms: dict[bytes, int]) -> tuple[np.ndarray, list[int]]:
    """A row per text: which ``terms`` it has, then its appearance; and its number of tokens."""
    rows, tokens = np.zeros((len(texts), len(terms) + LOOKS), np.float32), []
    for row, text in zip(rows, texts):
        words = WORD.findall(text.lower())
        row[[terms[w] for w in terms.keys() & set(words)]] = 1
        row[len(terms) :] = appearance(text, words)
        tokens.append(len(text.split()))
    return rows, tokens


def _telling_terms(sample: DataFrame) -> dict[bytes, int]:
    """The words whose presence tells most about the domain, by mutual information."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [list(set(WORD.findall(t.as_py().lower()))) for t in batch.column("content")]
            yield pa.RecordBatch.from_arrays([batch.column("domain"), pa.array(words, pa.list_(pa.binary()))], ["domain", "words"])

    sizes = np.array([sample.where(F.col("domain") == i).count() for i in range(len(DOMAINS))], float)
    counts = (
        sample.mapInArrow(listed, "domain int, words array<binary>").select("domain", F.explode("words").alias("word"))
        .groupBy("word").agg(*[F.count_if(F.col("domain") == i).alias(f"n{i}") for i in range(len(DOMAINS))], F.count("*").alias("n"))
    )
    total = float(max(sizes.sum(), 1))

    def part(joint, word, domain):
        return F.when(joint > 0, joint / total * F.log(joint * total / (word * F.lit(float(domain))))).otherwise(0.0)

    gain = sum((part(F.col(f"n{i}"), F.col("n"), s) + part(s - F.col(f"n{i}"), total - F.col("n"), s) for i, s in enumerate(sizes) if s), F.lit(0.0))
    best = counts.where("n >= 5").select("word", gain.alias("gain")).orderBy(F.desc("gain"), "word").limit(TERMS).collect()
    return {bytes(r.word): i for i, r in enumerate(best)}


def learn_domains(documents: DataFrame, labels: DataFrame) -> Classifier:
    """Softmax regression on about ``SAMPLE`` documents that ``labels`` (``doc_id, quality, toxic``) covers."""
    domain = F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 0)
    known = labels.select("doc_id", domain.alias("domain")).where("domain is not null and doc_id is not null").dropDuplicates(["doc_id"])
    share = min(1.0, SAMPLE / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    sample = stage(text_bytes(documents.select("doc_id", "text").join(chosen, "doc_id"), "domain"), "labelled")
    terms = _telling_terms(sample)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, _ = features(batch.column("content").to_pylist(), terms)
            yield pa.RecordBatch.from_arrays([batch.column("domain"), pa.array(list(rows), pa.list_(pa.float32()))], ["domain", "row"])

    rows = sample.mapInArrow(described, "domain int, row array<float>").toPandas()
    width = len(terms) + LOOKS
    x = np.stack(rows["row"].to_list()) if len(rows) else np.zeros((0, width), np.float32)
    centre, spread = (x.mean(0), x.std(0) + np.float32(1e-3)) if len(x) else (np.zeros(width), np.ones(width))
    x = np.hstack([(x - centre) / spread, np.ones((len(x), 1), x.dtype)])
    y = np.eye(len(DOMAINS), dtype=x.dtype)[rows["domain"].to_numpy(int)]
    return Classifier(terms, centre, spread, _softmax_regression(x, y))


def _softmax_regression(x: np.ndarray, y: np.ndarray, rounds: int = 400, decay: float = 1e-3) -> np.ndarray:
    """Weights by accelerated gradient descent; without rows all domains are equally likely."""
    weights = ahead = np.zeros((x.shape[1], y.shape[1]), x.dtype)
    if not len(x):
        return weights
    step = x.dtype.type(1 / (0.5 * np.linalg.norm(x.T @ x / len(x), 2) + decay))
    for turn in range(rounds):
        new = ahead - step * (x.T @ (_softmax(x @ ahead) - y) / len(x) + decay * ahead)
        ahead = new + x.dtype.type(turn / (turn + 3)) * (new - weights)
        weights = new
    return weights


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(1, keepdims=True))
    return powers / powers.sum(1, keepdims=True)


def memberships(documents: DataFrame, model: Classifier) -> DataFrame:
    """``doc_id, n_tokens`` and the probability of each domain."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            x, tokens = features(batch.column("content").to_pylist(), model.terms)
            scores = (x - model.centre) / model.spread @ model.weights[:-1] + model.weights[-1]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(tokens, pa.int64()), *map(pa.array, _softmax(scores).T)], names)

    names = ["doc_id", "n_tokens", *DOMAINS]
    schema = "doc_id long, n_tokens long, " + ", ".join(f"{d} double" for d in DOMAINS)
    return text_bytes(documents, F.col("doc_id").cast("long").alias("doc_id")).mapInArrow(judged, schema)


def fit_rates(members: DataFrame, targets: dict[str, float], most: float = MOST) -> DataFrame:
    """``members`` with a ``rate``: how often to use each document, between 0 and ``most``.

    The domain with the largest target keeps its tokens, and the others get
    their shares beside it.  A domain too rare to reach its share at the
    highest rate has no target, so its documents are neither dropped nor
    multiplied for it.  Among all rates that meet the targets, those closest to
    1 in the least squares are sought: steps against the gaps to the targets
    add up, and what they ask of a document is projected to the allowed range.
    All that is kept between steps is a number per domain.
    """
    share = np.array(list(targets.values()), float)
    weight = F.col("n_tokens").cast("double")

    def asked(steps: np.ndarray, domains: list[str]) -> Column:
        return F.lit(1.0) + sum((F.col(d) * float(s) for d, s in zip(domains, steps)), F.lit(0.0))

    def totals(steps: np.ndarray, domains: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Expected tokens of each domain, and how they change with the steps."""
        rate = asked(steps, domains)
        free = F.when((rate > 0) & (rate < most), weight).otherwise(0.0)
        sums = [weight * F.col(d) * _within(rate, most) for d in domains] + [free * F.col(a) * F.col(b) for a in domains for b in domains]
        found = np.array(members.agg(*[F.coalesce(F.sum(s), F.lit(0.0)) for s in sums]).first(), float)
        return found[: len(domains)], found[len(domains) :].reshape(len(domains), -1)

    present, _ = totals(np.zeros(len(share)), list(targets))
    wanted = share / share.max() * present[share.argmax()]
    reachable = wanted <= most * present
    if not reachable.all():
        log.warning("Too rare for their targets: %s", ", ".join(d for d, r in zip(targets, reachable) if not r))
    domains, wanted = [d for d, r in zip(targets, reachable) if r], wanted[reachable]

    steps, length = np.zeros(len(domains)), 1.0
    now, change = totals(steps, domains)
    for _ in range(STEPS):
        gap = now - wanted
        if np.abs(gap).sum() <= 1e-4 * wanted.sum() or length < 1e-3:
            break
        steady = change + 1e-6 * np.trace(change) * np.eye(len(domains)) + 1e-9 * np.eye(len(domains))
        ahead = steps - length * np.linalg.solve(steady, gap)
        then, then_change = totals(ahead, domains)
        if np.linalg.norm(then - wanted) < np.linalg.norm(gap):
            steps, now, change, length = ahead, then, then_change, min(2 * length, 1.0)
        else:
            length /= 4
    if np.abs(now - wanted).sum() > 0.01 * wanted.sum():
        log.warning("Targets not met; tokens by domain: %s, wanted: %s", dict(zip(domains, now.round())), wanted.round())
    return members.withColumn("rate", _within(asked(steps, domains), most))


def _within(rate: Column, most: float) -> Column:
    return F.least(F.greatest(rate, F.lit(0.0)), F.lit(float(most)))


def mix(documents: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS, most: float = MOST) -> DataFrame:
    """How often each document should be used to give the domains their target shares of tokens.

    ``labels`` names the domain of some documents: toxic (``toxic`` = 1), else
    poor or clean (``quality`` 0 or 1); rows with nulls there are ignored.
    Returns per input row ``doc_id, n_tokens``, the probability of each
    domain, the fitted ``rate`` and ``copies``, the rate rounded up or down by
    a hash of ``doc_id``, so that its mean is kept.

    Null and empty texts have no tokens and follow the rates of their domains.
    Without labelled documents nothing tells the domains apart, and every
    document is used once.  Targets that cannot be met are logged.
    """
    if not set(targets) <= set(DOMAINS) or min(targets.values()) < 0 or not sum(targets.values()):
        raise ValueError(f"targets need nonnegative shares of {DOMAINS}, not all zero")
    model = learn_domains(documents, labels)
    members = stage(memberships(documents, model), "memberships")
    rates = fit_rates(members, targets, most) if model.weights.any() else members.withColumn("rate", F.lit(1.0))
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mix")), 11) / float(1 << 53)
    return rates.withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain probabilities and mixing rates of all documents."""
    return mix(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
