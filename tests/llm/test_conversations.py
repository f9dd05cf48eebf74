"""Repaired conversations against a search through all repairs; all turns are made up for the test."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from heapq import heappop, heappush

from closingbell.llm import conversations
from closingbell.llm.conversations import conversation_faults, repair_conversations

SOUND = re.compile("(s?(ua)+)?")
PREFIX = re.compile("(s?(ua)*u?)?")


def plain_repair(rows):
    """Cheapest repair, then the least audit, by trying edits in order of cost."""
    rows = sorted(((turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, out = heappop(queue)
        if at == len(rows) and SOUND.fullmatch(roles):
            break
        if (at, roles[-1:], audit) in done:
            continue
        done.add((at, roles[-1:], audit))
        options = [(5, "I", at, who, "") for who in ("user", "assistant")]
        if at < len(rows):
            _, role, text = rows[at]
            options.append((2, "D", at + 1, None, None))
            if faults[at] in ("", "truncated"):
                extra = 5 * (faults[at] == "truncated")
                options += [(extra, "K", at + 1, role, text)] + [(extra + 1, "R", at + 1, who, text) for who in ("user", "assistant")]
        for price, edit, then, role, text in options:
            new = roles if role is None else roles + (role[:1] or "?")
            if PREFIX.fullmatch(new):
                heappush(queue, (cost + price, audit + edit, then, new, out if role is None else (*out, f"{role}:{text}")))
    turns = {t for t, *_ in rows if t is not None}
    initials = [role[:1] for _, role, _ in rows]
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, sha256("\n".join(out).encode()).hexdigest(),
    )


def sample():
    rng = random.Random(2)
    roles = ["user", "assistant"] * 5 + ["system", "system", "tool", None, "", "ugh"]
    texts = ["Yes.", "No!", "Why?", "and then", " ", "", None, "Été. \n", "…", "Hm. x"]
    talks = {None: [(1, "user", "Hi."), (2, "assistant", "Hello.")]}
    for conv in range(250):
        talks[conv] = [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"Number {rng.random()}.") for _ in range(rng.randrange(1, 7))]
    return talks


def frame(spark, talks):
    rows = [(conv, *row, "x") for conv, rows in talks.items() for row in rows]
    random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")


def test_cheapest_repairs(spark):
    talks = sample()
    got = {r.conv_id: tuple(r[1:]) for r in conversation_faults(frame(spark, talks)).collect()}
    assert got == {conv: plain_repair(rows) for conv, rows in talks.items()}


def test_repaired_turns_are_sound_and_in_order(spark):
    talks = sample()
    rows = sorted(repair_conversations(frame(spark, talks)).collect(), key=lambda r: (r.conv_id is not None, r.conv_id, r.position))
    for conv in talks:
        turns = [r for r in rows if r.conv_id == conv]
        assert [r.position for r in turns] == list(range(len(turns)))
        assert SOUND.fullmatch("".join(r.role[0] for r in turns if r.edit != "delete"))
        assert len([r for r in turns if r.edit != "insert"]) == len(talks[conv])


def test_long_conversation_waits_in_a_file(monkeypatch):
    monkeypatch.setattr(conversations, "HELD", 5000)
    talk = [conversations.Turn(1, i, "user" if i % 2 else "assistant", f"Text {i}.", None) for i in range(1, 20_001)]
    got = list(conversations.repaired(reversed(talk)))
    assert [(t.turn, t.edit) for t in got] == [(i, "keep") for i in range(1, 20_001)]


def test_no_turns(spark):
    assert conversation_faults(frame(spark, {})).count() == 0
