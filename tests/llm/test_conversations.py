"""The conversations in this file are made up for the tests."""

import hashlib
import random
import re
from itertools import product

import pytest

from idlefunds.llm import conversations as C

PATTERN = re.compile("(s?(ua)+)?")


def plain_faults(rows):
    faults = []
    for i, (_, role, text) in enumerate(rows):
        said = re.findall(r"[^\x20\x09-\x0D]", text)
        earlier = any((role, text) == r[1:] for r in rows[:i])
        faults.append("blank" if not said else "duplicate" if earlier else None if said[-1] in ".!?" else "truncated")
    return faults


def cheapest(rows, max_inserts=2):
    """(cost, audit, repaired turns) by trying all edits, with up to ``max_inserts`` inserts at each place."""
    options = []
    for (_, role, text), fault in zip(rows, plain_faults(rows), strict=True):
        own = [(2, "D", None)]
        if fault not in ("blank", "duplicate"):
            extra = 5 * (fault == "truncated")
            own += [(extra, "K", (role, text)), *((extra + 1, "R", (r, text)) for r in ("user", "assistant"))]
        options.append(own)
    inserts = [[(5, "I", (r, "")) for r in rs] for n in range(max_inserts + 1) for rs in product(("user", "assistant"), repeat=n)]
    best = None
    # Turn by turn; of equal role initials only the cheapest and smallest audit can win.
    states = {"": (0, "", ())}
    for place in range(2 * len(rows) + 1):
        following = {}
        for cost, audit, kept in states.values():
            for edits in inserts if place % 2 == 0 else [[o] for o in options[place // 2]]:
                new = (cost + sum(e[0] for e in edits), audit + "".join(e[1] for e in edits), kept + tuple(e[2] for e in edits if e[2]))
                initials = "".join(r[:1] or "-" for r, _ in new[2])
                if re.fullmatch("s?(ua)*u?", initials) and (initials not in following or new < following[initials]):
                    following[initials] = new
        states = following
    for initials, way in states.items():
        if PATTERN.fullmatch(initials) and (best is None or way[:2] < best[:2]):
            best = way
    return best


def made_up(rng, n):
    roles, texts = ["user", "assistant", "system", "tool", " "], ["Hi.", "Well?", "and then", " ", "", "Yes!\n", "No ", "So."]
    return [(rng.randrange(9) if rng.random() < 0.9 else None, rng.choice(roles[: rng.choice((2, 3, 5))]), rng.choice(texts) + rng.choice(("", str(i) + "."))) for i in range(n)]


@pytest.mark.parametrize("modulus", [(1 << 61) - 1, 1, 3])
def test_repairs_are_the_cheapest_and_smallest(monkeypatch, modulus):
    monkeypatch.setattr(C, "MODULUS", modulus)  # small ones make hashes of different audits equal
    monkeypatch.setattr(C, "SETTLE_TURNS", 3)
    rng = random.Random(modulus)
    for _ in range(250):
        rows = made_up(rng, rng.randrange(8))
        edits = list(C.repair(C.find_faults(iter(rows))))
        cost, audit, kept = cheapest(rows)
        assert "".join(e[0] for e in edits) == audit
        assert tuple((role, turn.text if turn else "") for _, turn, role in edits if role is not None) == kept


def test_long_conversations_are_handed_on_in_parts(monkeypatch):
    rng = random.Random(5)
    rows = [(i, role, f"{i}.") for i, role in enumerate(rng.choices(("user", "assistant", "system"), (6, 6, 1), k=20_000))]
    parts = "".join(e[0] for e in C.repair(C.find_faults(iter(rows))))
    monkeypatch.setattr(C, "SETTLE_TURNS", 1 << 30)
    assert parts == "".join(e[0] for e in C.repair(C.find_faults(iter(rows))))


def test_audit_of_a_table(spark):
    rng = random.Random(2)
    talks = {conv_id: made_up(rng, rng.randrange(1, 7)) for conv_id in [None, *range(60)]}
    rows = [(conv_id, t, None if r == " " and rng.random() < 0.5 else r, None if x == " " else x, "x") for conv_id, own in talks.items() for t, r, x in own]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string").repartition(4)
    asked = spark.createDataFrame([(c,) for c in [*talks, *talks, 900]], "conv_id long")
    result = {r.conv_id: r for r in C.audit_conversations(table, asked).collect()}
    assert result.keys() == {*talks, 900}
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(result[900])[1:] == (0, 0, 0, 0, 0, 0, "", empty)
    for conv_id, own in talks.items():
        own.sort(key=lambda row: (row[0] is not None, row[0], row[1], row[2]))
        faults = plain_faults(own)
        turns = {t for t, _, _ in own if t is not None}
        initials = [r[:1] for _, r, _ in own]
        cost, audit, kept = cheapest(own)
        assert tuple(result[conv_id])[1:] == (
            max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
            cost,
            audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest(),
        )
    assert C.audit_conversations(table.limit(0)).count() == 0
