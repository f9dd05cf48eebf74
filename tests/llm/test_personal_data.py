"""Personal data spans against Python's own pattern search; all values are made up."""

from __future__ import annotations

import random
import re

from closingbell.llm.personal_data import base_spans, find_personal_data, protect

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    found = set()
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or "", re.ASCII):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 8 <= len(digits) <= 15
            ):
                found.add((kind, m.start(), m.end(), m[0]))
    return found


def test_base_spans(spark):
    rng = random.Random(2)
    pieces = ["a.b@c.de", "x@y", "%d@e.f-g.h", "@", ".", "1.2.3.4", "999.1.1.1", "0007.1.1.255.3.4.5.6", "4539 1488 0343 6467", "4539-1488-0343-6467",
              "4539148803436468", "+1 (132) 555-1352", "+12", "+49 (0) 30.", "é", "😀", " ", "\n", "-", "word", "12", "7"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(25))) for _ in range(400)]
    texts += [None, "", "1" * 60_000, "a." * 60_000, "1-" * 30_000 + "1", "a@b.c " * 3_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {}
    for r in base_spans(rows.na.fill("")).collect():
        got.setdefault(r.doc_id, set()).add((r.kind, r.start, r.end, r.value))
    for i, text in enumerate(texts):
        assert got.get(i, set()) == plain_spans(text), text[:200]


def test_a_name_that_only_stands_beside_one_address_is_removed(spark):
    asks = ["please ask", "then call", "or write to", "forward it to", "a note for"]
    docs = [(i, f"{ask} Zorblax at z@mail.example.com today") for i, ask in enumerate(asks)]
    docs += [(10 + i, f"please ask or write today, call number {i} at noon then forward a note for it to us") for i in range(60)]
    docs += [(100, "we met Zorblax"), (101, None)]
    rows = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, word string")
    kinds = {(r.doc_id, r.kind) for r in find_personal_data(rows).collect()}
    assert {(i, "email") for i in range(5)} <= kinds
    clean = {r.doc_id: r.clean_text for r in protect(rows).collect()}
    assert clean[1] == "then call  at [email] today" or clean[1] == "then call [related] at [email] today"
    assert "Zorblax" not in clean[100] and clean[10] == docs[5][1] and clean[101] == ""


def test_copies_are_no_evidence(spark):
    rows = spark.createDataFrame([(i, "Only Quixby uses q@mail.example.com here") for i in range(50)], "doc_id long, text string")
    assert {r.kind for r in find_personal_data(rows).collect()} == {"email"}


def test_clean_texts_of_any_length(spark):
    rng = random.Random(3)
    pieces = ["a.b@c.de", "1.2.3.4", "1.2.3.4@x.de", "4539 1488 0343 6467", "+1 (132) 555-1352", "é", "😀", " ", "\n", "12", ", " * 700, "-" * 1000]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(30))) for _ in range(200)] + ["é a@b.example " * 32_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in protect(rows).collect():
        parts, upto = [], 0
        for start, end, kind in sorted((s.start, s.end, s.kind) for s in r.spans):
            if start >= upto:
                parts += [texts[r.doc_id][upto:start], "" if kind == "revealing" else f"[{kind}]"]
            upto = max(upto, end)
        assert r.clean_text == "".join(parts) + texts[r.doc_id][upto:], r.doc_id
        assert r.doc_id < 200 or len(r.spans) >= 32_000


def test_empty_table(spark):
    assert protect(spark.createDataFrame([], "doc_id long, text string")).count() == 0
