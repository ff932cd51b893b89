"""Conversation repair against a search that keeps whole edit strings. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from tablestats.llm import dialogue
from tests.conftest import spark

__all__ = ["spark"]
FULL = {"u": "user", "a": "assistant"}


def cheapest(turns: list[tuple[str, str, str | None]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost, edits and outcome for turns of (role, text, fault), comparing edits as strings."""
    best = {"": (0, "", ())}

    def offer(to, state, entry):
        if state not in to or entry[:2] < to[state][:2]:
            to[state] = entry

    def inserted():
        for _ in range(2):
            for state, (cost, edits, out) in list(best.items()):
                role = "a" if state == "u" else "u"
                offer(best, role, (cost + 5, edits + "I", out + ((FULL[role], ""),)))

    for role, text, fault in turns:
        inserted()
        after = {}
        for state, (cost, edits, out) in best.items():
            offer(after, state, (cost + 2, edits + "D", out))
            if fault not in ("blank", "duplicate"):
                cost += 5 * (fault == "truncated")
                expected = "a" if state == "u" else "u"
                if role[:1] == expected or role[:1] == "s" and not state:
                    offer(after, role[:1], (cost, edits + "K", out + ((role, text),)))
                offer(after, expected, (cost + 1, edits + "R", out + ((FULL[expected], text),)))
        best = after
    inserted()
    return min(best[s] for s in ("", "a") if s in best)


def faults(turns: list[tuple[str, str]]) -> list[str | None]:
    seen, out = set(), []
    for turn in turns:
        body = turn[1].strip(" \t\n\v\f\r")
        out.append("blank" if not body else "duplicate" if turn in seen else None if body[-1] in ".!?" else "truncated")
        seen.add(turn)
    return out


@pytest.mark.parametrize("window", [1, 3, 512])
def test_edits_equal_those_of_whole_strings(window, monkeypatch):
    monkeypatch.setattr(dialogue, "WINDOW", window)
    rng = random.Random(window)
    for case in range(400):
        roles = rng.choice(["ua", "u", "sua", "ssuua?", "aaau"])
        turns = [(rng.choice(roles), str(i), rng.choice([None, None, None, "truncated", "blank"])) for i in range(rng.randint(0, 40))]
        conversation = dialogue._Conversation(1)
        rows = [row for role, text, fault in turns for row in conversation.add(0, role, text, fault)]
        rows += conversation.finish()
        cost, edits, out = cheapest(turns)
        assert "".join(r[2] for r in rows) == edits
        assert tuple((r[5], r[6]) for r in rows if r[2] != "D") == out
        assert not rows or rows[-1][-1] == cost
        assert [r[1] for r in rows] == list(range(len(rows)))


def test_settled_edits_are_forgotten():
    conversation = dialogue._Conversation(1)
    held = 0
    for i in range(20_000):
        list(conversation.add(i, "ua"[i % 2] if i % 50 else "a", str(i), None))
        held = max(held, len(conversation.waiting))
    assert held <= 2 * dialogue.WINDOW


def test_equal_hashes_of_different_edits_do_not_mislead(monkeypatch):
    monkeypatch.setattr(dialogue, "_PRIME", 3)
    rng = random.Random(8)
    for _ in range(300):
        a, b = ("".join(rng.choice("DIK") for _ in range(rng.randint(0, 9))) for _ in range(2))
        nodes = []
        for kinds in (a, b):
            node = dialogue.Edit("", None)
            for kind in kinds:
                node = dialogue.Edit(kind, node)
            nodes.append(node)
        assert dialogue.precedes(*nodes) == (a < b)


def test_conversations_with_odd_rows(spark):
    conversations = {
        1: [(0, "system", "Be brief."), (1, "user", "Hello?"), (2, "assistant", "Hello.")],
        2: [(None, "user", "Early."), (5, "user", "Cut off"), (5, "user", "Cut off"), (9, None, None), (10, "other", "Yes! \n")],
        None: [(3, "assistant", "No id."), (4, "user", "")],
        4: [(i, "user" if i % 2 == 0 else "assistant", "long " * 300 + f"{i}.") for i in range(1500)],
        5: [(0, "user", None)],
    }
    rows = [(c, t, r, x, "k", 1) for c, turns in conversations.items() for t, r, x in turns]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string, place int").repartition(4)
    got = {r.conv_id: r for r in dialogue.audit(dialogue.repair(frame)).collect()}
    assert set(got) == set(conversations)
    for conv_id, turns in conversations.items():
        filled = [(r or " ", x if x is not None else " ") for _, r, x in turns]
        marks = faults(filled)
        cost, edits, out = cheapest([(*t, f) for t, f in zip(filled, marks)])
        numbers = [t for t, _, _ in turns if t is not None]
        row = got[conv_id]
        assert (row.cost, row.audit) == (cost, edits)
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest()
        assert (row.blank, row.duplicate, row.truncated) == tuple(marks.count(f) for f in ("blank", "duplicate", "truncated"))
        assert row.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(filled, filled[1:]))
        assert row.gaps == max(numbers) - min(numbers) + 1 - len(set(numbers))


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert dialogue.audit(dialogue.repair(none)).collect() == []
