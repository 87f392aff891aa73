"""Repairs against an exhaustive search over all edits."""

from __future__ import annotations

import random
import re
from functools import cache
from hashlib import sha256

from adcredit.llm import conversation_repair


def _cheapest(turns: list[tuple]) -> tuple[int, str, str]:
    """Cost, audit and digest of the best repair, by trying every edit; `turns` holds role, text and fault."""

    @cache
    def best(i: int, roles: str, inserted: int) -> tuple:
        """`roles`: what the repaired turns end with."""
        found = []
        if i == len(turns) and roles in ("", "a"):
            found.append((0, "", ()))
        steps = {"": "u", "s": "u", "u": "a", "a": "u"}[roles]
        name = {"u": "user", "a": "assistant"}[steps]
        if inserted < 3:
            cost, audit, lines = best(i, steps, inserted + 1)
            found.append((cost + 2, "I" + audit, (f"{name}:", *lines)))
        if i < len(turns):
            role, text, fault = turns[i]
            cost, audit, lines = best(i + 1, roles, 0)
            found.append((cost + 3, "D" + audit, lines))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                cost, audit, lines = best(i + 1, steps, 0)
                found.append((cost + 2 + more, "R" + audit, (f"{name}:{text}", *lines)))
                if role[:1] == steps or (role[:1] == "s" and roles == ""):
                    cost, audit, lines = best(i + 1, role[:1], 0)
                    found.append((cost + more, "K" + audit, (f"{role}:{text}", *lines)))
        return min(found) if found else (10**6, "", ())

    cost, audit, lines = best(0, "", 0)
    return cost, audit, sha256("\n".join(lines).encode()).hexdigest()


def _expected(rows: list[tuple]) -> tuple:
    """The report of one conversation's (turn, role, text) rows, which are in order."""
    seen, turns, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}
    for _, role, text in rows:
        role, text = (" " if v is None else v for v in (role, text))
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None
        seen.add((role, text))
        counts[fault] += 1
        turns.append((role, text, fault))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [r[:1] for r, _, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit, digest = _cheapest(turns)
    return gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, audit, digest


def _conversations(count: int, length: int) -> dict[int, list[tuple]]:
    """Made-up conversations with faults of every kind."""
    random.seed(length)
    texts = ["Yes.", "No!\n", "why", "", " \t", "Tell me more?", None, "a b. c", "x\x0b", "Fine. "]
    found = {}
    for i in range(count):
        numbers = sorted(random.sample(range(-2, 2 * length), random.randrange(1, length)))
        rows = [(n, random.choice(["system", "user", "assistant", "user", "assistant", "tool", None, ""]), random.choice([*texts, f"t{n}.", f"u{n}"])) for n in numbers]
        if i % 5 == 0:
            rows.insert(0, (None, "user", "Hello."))
        at = random.randrange(len(rows))
        found[i] = rows[:at] + [rows[at]] * random.choice([1, 1, 2, 3]) + rows[at + 1 :]
    return found


def _found(repaired) -> dict[int, tuple]:
    rows = repaired.reports.join(repaired.digests(), "conv_id", "left").collect()
    nothing = sha256(b"").hexdigest()
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return {r["conv_id"]: (*(r[n] for n in names), r["repaired_sha256"] or nothing) for r in rows}


def _table(spark, conversations: dict[int, list[tuple]]):
    rows = [(i, *turn, "made up") for i, turns in conversations.items() for turn in turns]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segment string").repartition(3)


def test_repairs_equal_exhaustive_search(spark):
    conversations = _conversations(300, 9)
    assert _found(conversation_repair.repair(_table(spark, conversations))) == {i: _expected(t) for i, t in conversations.items()}


def test_long_conversations_in_segments(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "SEGMENT_TURNS", 7)
    conversations = _conversations(12, 60)
    assert _found(conversation_repair.repair(_table(spark, conversations))) == {i: _expected(t) for i, t in conversations.items()}


def test_repaired_turns_and_empty_table(spark):
    rows = {1: [(0, "user", "Hi."), (1, "user", "And?")], 2: [(4, "system", "")]}
    repaired = conversation_repair.repair(_table(spark, rows))
    assert sorted(tuple(r) for r in repaired.turns().collect()) == [(1, 0, "user", "Hi."), (1, 1, "assistant", "And?")]
    empty = conversation_repair.repair(_table(spark, rows).limit(0))
    assert not empty.reports.count() and not empty.turns().count()
