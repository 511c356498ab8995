"""Repairs the structure of conversations with the cheapest edits and keeps an audit of them.

A conversation should hold an optional system turn, then pairs of a user's and
an assistant's turn, each with its own whole text. A dynamic programme goes
through the turns and keeps the cheapest audit for every place in that pattern.
Audits share their beginnings: each is the last of a chain of linked edits.
Where two cost the same, the alphabetically smaller one stays. Every edit knows
a rolling hash of its audit and its ancestors 1, 2, 4, ... edits back, so the
first difference of two long audits is found in a few steps.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
SPACES = " \t\n\v\f\r"

#: Places in the pattern: nothing said yet, after the system's, a user's or an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: From any place, the rest costs at most this much more than from any other (two inserts).
MOST_AHEAD = 2 * INSERT_COST
#: Turns after which edits that all audits share are handed on.
SETTLE_TURNS = 1024
#: Modulus and radix of the audits' rolling hash.
MODULUS, RADIX = (1 << 61) - 1, 0x9E3779B97F4A7C15


class Edit:
    """The last edit of an audit."""

    __slots__ = ("depth", "digest", "letter", "up")

    def __init__(self, before: Edit | None, letter: str):
        self.letter = letter
        self.up: list[Edit] = []
        if before is None:
            self.depth = self.digest = 0
            return
        self.depth = before.depth + 1
        self.digest = (before.digest * RADIX + ord(letter)) % MODULUS
        ancestor, k = before, 0
        while True:
            self.up.append(ancestor)
            if k >= len(ancestor.up):
                break
            ancestor, k = ancestor.up[k], k + 1


def spell(edit: Edit, top: Edit | None = None) -> str:
    """The audit from after ``top`` (or its beginning) up to ``edit``."""
    letters = []
    while edit.up and edit is not top:
        letters.append(edit.letter)
        edit = edit.up[0]
    return "".join(reversed(letters))


def same_audit(a: Edit, b: Edit) -> bool:
    """Whether two audits of one length are equal, letter by letter down to the edit that they share."""
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.up[0], b.up[0]
    return True


def ancestor_at(edit: Edit, depth: int) -> Edit:
    while edit.depth > depth:
        edit = edit.up[min(len(edit.up), (edit.depth - depth).bit_length()) - 1]
    return edit


def comes_before(a: Edit, b: Edit) -> bool:
    """Whether the audit of ``a`` is alphabetically smaller than that of ``b``."""
    depth = min(a.depth, b.depth)
    x, y = ancestor_at(a, depth), ancestor_at(b, depth)
    if x.digest == y.digest:
        return a.depth < b.depth if same_audit(x, y) else spell(a) < spell(b)
    for k in reversed(range(len(x.up))):
        if k < len(x.up) and x.up[k].digest != y.up[k].digest:
            x, y = x.up[k], y.up[k]
    # Equal hashes of unequal audits are found out here.
    return x.letter < y.letter if x.letter != y.letter and same_audit(x.up[0], y.up[0]) else spell(a) < spell(b)


class Way(NamedTuple):
    cost: int
    edit: Edit


def cheaper(ways: list[Way | None]) -> Way | None:
    best = None
    for way in ways:
        if way and (best is None or way.cost < best.cost or (way.cost == best.cost and comes_before(way.edit, best.edit))):
            best = way
    return best


def after(way: Way | None, letter: str, cost: int) -> Way | None:
    return way and Way(way.cost + cost, Edit(way.edit, letter))


def with_inserts(ways: list[Way | None]) -> list[Way | None]:
    """``ways`` with those that inserted turns lead to, where they are cheaper."""
    start, system, user, assistant = ways
    before_user = [w for w in (start, system, assistant) if w and not (user and user.cost < w.cost + INSERT_COST)]
    user = cheaper([user, *(after(w, INSERT, INSERT_COST) for w in before_user)])
    if user and not (assistant and assistant.cost < user.cost + INSERT_COST):
        assistant = cheaper([assistant, after(user, INSERT, INSERT_COST)])
    return [start, system, user, assistant]


def next_ways(ways: list[Way | None], initial: str, fault: str | None) -> list[Way | None]:
    """The cheapest audits for each place after one more turn, whose role starts with ``initial``."""
    start, system, user, assistant = ways
    kept: list[Way | None] = [None] * 4
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault == "truncated" else 0
        edit, cost = (KEEP, extra) if initial == "u" else (REROLE, extra + REROLE_COST)
        kept[USER] = after(cheaper([start, system, assistant]), edit, cost)
        edit, cost = (KEEP, extra) if initial == "a" else (REROLE, extra + REROLE_COST)
        kept[ASSISTANT] = after(user, edit, cost)
        kept[SYSTEM] = after(start, KEEP, extra) if initial == "s" else None
    ways = with_inserts([cheaper([after(way, DELETE, DELETE_COST), k]) for way, k in zip(ways, kept, strict=True)])
    limit = min(way.cost for way in ways if way) + MOST_AHEAD
    return [way if way and way.cost <= limit else None for way in ways]


def settled(ways: list[Way | None]) -> tuple[str, list[Way | None]]:
    """The edits that all audits start with, and the audits without them, so that memory is freed."""
    edits = [way.edit for way in ways if way]
    shared = edits[0]
    for edit in edits[1:]:
        depth = min(shared.depth, edit.depth)
        shared, edit = ancestor_at(shared, depth), ancestor_at(edit, depth)
        while shared is not edit:
            k = max((k for k in range(len(shared.up)) if shared.up[k] is not edit.up[k]), default=0)
            shared, edit = shared.up[k], edit.up[k]
    moved = {id(shared): Edit(None, "")}

    def move(edit: Edit) -> Edit:
        chain = []
        while id(edit) not in moved:
            chain.append(edit)
            edit = edit.up[0]
        new = moved[id(edit)]
        for old in reversed(chain):
            new = moved[id(old)] = Edit(new, old.letter)
        return new

    return spell(shared), [way and Way(way.cost, move(way.edit)) for way in ways]


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


def find_faults(rows: Iterator[tuple]) -> Iterator[Turn]:
    """Each turn with its first fault: blank, duplicate (of any earlier turn) or truncated (no end mark)."""
    seen = set()
    for turn, role, text in rows:
        said = text.rstrip(SPACES)
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        fault = "blank" if not said else "duplicate" if key in seen else None if said[-1] in ".!?" else "truncated"
        seen.add(key)
        yield Turn(turn, role, text, fault)


def repair(turns: Iterator[Turn]) -> Iterator[tuple[str, Turn | None, str | None]]:
    """The cheapest edits of one conversation: letter, the turn edited (none for an insert) and its new role (none if deleted)."""
    waiting: deque[Turn] = deque()
    role = "assistant"

    def hand_on(letters: str) -> Iterator[tuple[str, Turn | None, str | None]]:
        nonlocal role
        for letter in letters:
            turn = None if letter == INSERT else waiting.popleft()
            if letter == DELETE:
                yield letter, turn, None
                continue
            following = "assistant" if role[:1] == "u" else "user"
            role = turn.role if letter == KEEP else following
            yield letter, turn, role

    ways = with_inserts([Way(0, Edit(None, "")), None, None, None])
    for n, turn in enumerate(turns, 1):
        waiting.append(turn)
        ways = next_ways(ways, turn.role[:1], turn.fault)
        if n % SETTLE_TURNS == 0:
            letters, ways = settled(ways)
            yield from hand_on(letters)
    yield from hand_on(spell(cheaper([ways[START], ways[ASSISTANT]]).edit))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, n: int = 4096) -> Iterator[pa.RecordBatch]:
    """Record batches of up to ``n`` rows and about 8 MB of text."""
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if len(waiting) == n or size > 8 << 20:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*waiting, strict=True), schema, strict=True)], schema=schema)
            waiting, size = [], 0
    if waiting:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*waiting, strict=True), schema, strict=True)], schema=schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that turn each conversation into an optional system turn and pairs of user and assistant.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns are taken by ``turn`` (NULL first), then role and text;
    repeated rows are duplicates. A NULL role or text counts as one space, rows
    without ``conv_id`` form one conversation, and an empty table has no edits.

    Returns one row per edit, in order within ``conv_id`` by ``step``: ``edit``
    (K keep, R rerole, D delete, I insert), the ``turn``, its ``fault`` (blank,
    duplicate, truncated or NULL) and ``old_role`` as they were, and ``role`` and
    ``text`` as they are now (NULL once deleted). Blank and duplicate turns
    always go.

    A conversation is read once, in order, by one task, which holds the turns
    of which edits are still open and 16 bytes for each different turn.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = f"conv_id {types['conv_id']}, step bigint, edit string, turn {types['turn']}, fault string, old_role string, role string, text string"

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        string = pa.string()
        fields = [("conv_id", first.schema.field(0).type), ("step", pa.int64()), ("edit", string), ("turn", first.schema.field(1).type)]
        fields += [(name, string) for name in ("fault", "old_role", "role", "text")]

        def edits() -> Iterator[tuple]:
            rest = _rows(batch for part in ([first], batches) for batch in part)
            for conv_id, own in groupby(rest, key=lambda row: row[0]):
                for step, (letter, turn, role) in enumerate(repair(find_faults(row[1:] for row in own))):
                    text = None if role is None else turn.text if turn else ""
                    yield conv_id, step, letter, turn and turn.turn, turn and turn.fault, turn and turn.role, role, text

        yield from _in_batches(edits(), pa.schema(fields))

    return rows.mapInArrow(work, schema)


REPORT = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"


def _report(edits: Iterator[tuple]) -> tuple:
    """Figures of one conversation from its edits."""
    turns, faults, illegal, cost, audit, digest, before = [], {"blank": 0, "duplicate": 0, "truncated": 0}, 0, 0, [], hashlib.sha256(), None
    n_turns = n_repaired = 0
    for _, _, letter, turn, fault, old_role, role, text in edits:
        audit.append(letter)
        cost += {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}[letter]
        cost += TRUNCATED_COST if fault == "truncated" and letter != DELETE else 0
        if letter != INSERT:
            faults[fault] = faults.get(fault, 0) + 1
            illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
            before = old_role[:1]
            if turn is not None and turn not in turns[-1:]:
                n_turns += 1
                turns = [turns[0] if turns else turn, turn]
        if role is not None:
            digest.update(f"{chr(10) * (n_repaired > 0)}{role}:{text}".encode())
            n_repaired += 1
    gaps = turns[-1] - turns[0] + 1 - n_turns if turns else 0
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, "".join(audit), digest.hexdigest()


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its gaps and faults, what its repair costs, and the repair's audit.

    ``gaps`` counts the turn numbers missing between the first and the last,
    ``blank``, ``duplicate`` and ``truncated`` the turns by their first fault,
    ``illegal`` the neighbouring turns whose roles can't follow each other.
    ``audit`` lists the edits of :func:`repair_conversations`, and
    ``repaired_sha256`` is a digest of the repaired conversation, one
    ``role:text`` after another with a newline between. Ids of ``conversations``
    without any turn have zeros, an empty audit and the digest of nothing.
    """
    edits = repair_conversations(turns)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
        schema = pa.schema([first.schema.field(0), *((n, pa.int64()) for n in numbers), ("audit", pa.string()), ("repaired_sha256", pa.string())])
        rows = _rows(batch for part in ([first], batches) for batch in part)
        yield from _in_batches(((conv_id, *_report(own)) for conv_id, own in groupby(rows, key=lambda row: row[0])), schema)

    # The edits come conversation by conversation, in order, so nothing needs to move.
    report = edits.mapInArrow(work, f"conv_id {edits.schema['conv_id'].dataType.simpleString()}, {REPORT}")
    if conversations is None:
        return report
    ids = conversations.select(F.col("conv_id").alias("asked")).distinct()
    found = ids.join(report, F.col("asked").eqNullSafe(F.col("conv_id")), "left")
    nothing = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    filled = [F.coalesce(c, nothing.get(c, F.lit(0).cast("bigint"))).alias(c) for c in report.columns[1:]]
    return found.select(F.col("asked").alias("conv_id"), *filled)
