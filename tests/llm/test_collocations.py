"""Phrases against counts made word by word."""

from __future__ import annotations

import random
import re
from collections import Counter

from closingbell.llm.collocations import collocations


def plain_collocations(documents, longest, least, best, covered):
    counts, totals = {}, Counter()
    for lang, text in documents:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for m in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + m]) for i in range(len(words) - m + 1))
    rows = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in candidates.items():
            inside = any(len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))) and 100 * b >= covered * a for q, b in candidates.items())
            if not inside:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:best], 1):
            rows.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(rows)


def test_same_as_counting_word_by_word(spark):
    rng = random.Random(7)
    words = ["New", "york", "new", "taxi", "Ünder", "ünder", "é", "a", "b", "of", " x", "the"]
    odd = [None, "", " ", "...", "one", "a b", " a\tb  a b,a b", "x\r\ny\x0bz"]
    texts = odd + ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".\n"]) for _ in range(rng.randrange(200))) for _ in range(60)]
    texts += ["new york taxi " * 3000]
    documents = [(rng.choice([None, "en", "en", "de"]), t) for t in texts + texts[:9]]
    frame = spark.createDataFrame([(lang, t, 1, "w") for lang, t in documents], "lang string, text string, n long, w0 string")
    for longest, least, best, covered in ((3, 2, 2000, 50), (2, 10, 5, 50), (4, 3, 40, 90)):
        got = sorted(tuple(r) for r in collocations(frame, longest, least, best, covered).collect())
        assert got == plain_collocations(documents, longest, least, best, covered)


def test_scores_beyond_64_bits_are_exact(spark):
    text = "p q " * 700_000
    got = collocations(spark.createDataFrame([("en", text)], "lang string, text string"), longest=2).where("phrase = 'q p'").first()
    a, l, r = 699_999, 700_000, 700_000
    assert (got.a, got.l, got.r, got.score) == (a, l, r, 10**6 * a * a // (l * r))


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
