"""Repairs the structure of conversations with the fewest changes, and says what was changed.

A sound conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Blank and repeated turns have to go. A program over the turns
finds the cheapest edits: for each of the four states that a sound conversation can be
in, it keeps the best edits so far.

These edits are linked nodes that share their beginnings. Every node knows its
ancestors 1, 2, 4, ... steps back and a hash of all edits up to it, so that two equally
cheap alternatives are ordered by a search for their longest common beginning, however
long they are. As soon as all states agree on a beginning it is final: its turns are
written out and forgotten, so a conversation may be longer than a task's memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Cost of a turn that stays although its end is missing.
TRUNCATED_COST = 5
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
ROLE_OF = {USER: "user", ASSISTANT: "assistant"}
LAWFUL = ("su", "ua", "au")
#: Turns after which a search for a shared beginning is worth its time.
WINDOW = 512
OUT_ROWS = 4096
_BASE, _PRIME = 1_000_003, (1 << 61) - 1
_NOT_SPACE = r"[^\x20\x09-\x0D]"


class Edit:
    """The last edit of a sequence, linked to the sequence before it."""

    __slots__ = ("kind", "before", "length", "hash", "lifts")

    def __init__(self, kind: str, before: Edit | None):
        self.kind, self.before = kind, before
        if before is None:
            self.length, self.hash, self.lifts = 0, 0, ()
            return
        self.length = before.length + 1
        self.hash = (before.hash * _BASE + ord(kind)) % _PRIME
        lifts, ancestor = [], before
        while ancestor is not None:
            lifts.append(ancestor)
            k = len(lifts) - 1
            ancestor = ancestor.lifts[k] if k < len(ancestor.lifts) else None
        self.lifts = lifts

    def at(self, length: int) -> Edit:
        """The sequence's first `length` edits."""
        node = self
        while node.length > length:
            node = node.lifts[(node.length - length).bit_length() - 1]
        return node

    def kinds(self, after: int = 0) -> list[str]:
        """The edits after the first `after` ones, in order."""
        out, node = [], self
        while node.length > after:
            out.append(node.kind)
            node = node.before
        return out[::-1]


def _same(a: Edit, b: Edit) -> bool:
    """Whether two sequences of equal length and hash really are equal."""
    while a is not b and a.kind == b.kind and a.length:
        a, b = a.before, b.before
    return a is b or not a.length


def precedes(a: Edit, b: Edit) -> bool:
    """Whether the edits of `a`, written as text, come before those of `b`."""
    if a is b:
        return False
    short = min(a.length, b.length)
    x, y = a.at(short), b.at(short)
    if x.hash == y.hash:
        return a.length < b.length if _same(x, y) else a.kinds() < b.kinds()
    for k in range(len(x.lifts) - 1, -1, -1):
        if k < len(x.lifts) and x.lifts[k].hash != y.lifts[k].hash:
            x, y = x.lifts[k], y.lifts[k]
    # What lies before x and y has equal hashes; x and y are the first to differ.
    return x.kind < y.kind if _same(x.before, y.before) else a.kinds() < b.kinds()


class Repair:
    """The cheapest edits of one conversation, fed turn by turn."""

    def __init__(self):
        self.best: list[tuple[int, Edit] | None] = [(0, Edit("", None)), None, None, None]

    @staticmethod
    def _offer(best: list, state: int, cost: int, kind: str, before: Edit) -> None:
        old = best[state]
        if old is None or cost < old[0]:
            best[state] = (cost, Edit(kind, before))
        elif cost == old[0]:
            new = Edit(kind, before)
            if precedes(new, old[1]):
                best[state] = (cost, new)

    def _insert(self) -> None:
        """Take missing turns as inserted: at most a user and an assistant turn in a row are worth it."""
        for to, sources in ((USER, (EMPTY, SYSTEM, ASSISTANT)), (ASSISTANT, (USER,))):
            for state in sources:
                if self.best[state]:
                    cost, edits = self.best[state]
                    self._offer(self.best, to, cost + COSTS[INSERT], INSERT, edits)

    def add(self, initial: str, removed: bool, truncated: bool) -> None:
        """One more turn: the first letter of its role, whether it has to go, whether its end is missing."""
        self._insert()
        extra = TRUNCATED_COST if truncated else 0
        after: list = [None] * 4
        for state, entry in enumerate(self.best):
            if entry is None:
                continue
            cost, edits = entry
            self._offer(after, state, cost + COSTS[DELETE], DELETE, edits)
            if removed:
                continue
            if state == EMPTY and initial == "s":
                self._offer(after, SYSTEM, cost + extra, KEEP, edits)
            to = ASSISTANT if state == USER else USER
            kind = KEEP if initial == ROLE_OF[to][0] else REROLE
            self._offer(after, to, cost + COSTS[kind] + extra, kind, edits)
        self.best = after
        self._drop_hopeless()

    def _drop_hopeless(self) -> None:
        """Forget states from which every ending costs more than the same ending from another state."""
        empty, system, user, assistant = (e[0] if e else float("inf") for e in self.best)
        ready = min(assistant, user + COSTS[INSERT])
        if empty > ready + COSTS[DELETE]:
            self.best[EMPTY] = None
        if system > min(ready, empty):
            self.best[SYSTEM] = None
        if user > assistant + COSTS[INSERT]:
            self.best[USER] = None
        if assistant > user + COSTS[INSERT]:
            self.best[ASSISTANT] = None

    def settled(self) -> list[str]:
        """The beginning on which all states agree; the program goes on after it."""
        nodes = [entry[1] for entry in self.best if entry]
        short = min(n.length for n in nodes)
        nodes = [n.at(short) for n in nodes]
        while any(n is not nodes[0] for n in nodes):
            # Go back as far as the nodes still differ, then one step more.
            k = next((k for k in range(len(nodes[0].lifts) - 1, -1, -1) if any(n.lifts[k] is not nodes[0].lifts[k] for n in nodes)), None)
            nodes = [n.before if k is None else n.lifts[k] for n in nodes]
        shared = nodes[0]
        kinds = shared.kinds()
        if kinds:
            # New nodes, since the old ones hold on to everything before them.
            fresh = {id(shared): Edit("", None)}
            for state, entry in enumerate(self.best):
                if entry:
                    path, node = [], entry[1]
                    while id(node) not in fresh:
                        path.append(node)
                        node = node.before
                    copy = fresh[id(node)]
                    for node in reversed(path):
                        copy = fresh[id(node)] = Edit(node.kind, copy)
                    self.best[state] = (entry[0], copy)
        return kinds

    def finish(self) -> tuple[int, list[str]]:
        """Cost of the whole repair and the edits that `settled` hasn't given yet."""
        self._insert()
        ends = [entry for entry in (self.best[EMPTY], self.best[ASSISTANT]) if entry]
        cost, edits = ends[0]
        for other_cost, other in ends[1:]:
            if other_cost < cost or other_cost == cost and precedes(other, edits):
                cost, edits = other_cost, other
        return cost, edits.kinds()


_REPAIRED = "conv_id long, place long, edit string, fault string, turn long, role string, text string, given_role string, cost long"
_TYPES = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64())
_NAMES = tuple(field.split()[0] for field in _REPAIRED.split(", "))


def _pack(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], _NAMES)


class _Conversation:
    """Turns of one conversation that wait for their edits to be settled."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.repair, self.waiting = conv_id, Repair(), []
        self.place, self.state, self.next_look, self.taken = 0, EMPTY, WINDOW, 0

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> Iterator[tuple]:
        self.waiting.append((turn, role, text, fault))
        self.repair.add(role[:1], fault in ("blank", "duplicate"), fault == "truncated")
        if len(self.waiting) >= self.next_look:
            yield from self._write(self.repair.settled(), None)
            self.next_look = WINDOW + 2 * len(self.waiting)

    def finish(self) -> Iterator[tuple]:
        cost, edits = self.repair.finish()
        yield from self._write(edits, cost)

    def _write(self, edits: list[str], cost: int | None) -> Iterator[tuple]:
        used = 0
        for i, kind in enumerate(edits):
            turn = given = fault = None
            text = ""
            if kind != INSERT:
                turn, given, text, fault = self.waiting[used]
                used += 1
            role = given
            if kind in (REROLE, INSERT):
                role = ROLE_OF[ASSISTANT if self.state == USER else USER]
            if kind != DELETE:
                self.state = {"s": SYSTEM, "u": USER}.get(role[:1], ASSISTANT)
            yield self.conv_id, self.place, kind, fault, turn, role, text, given, cost if i == len(edits) - 1 else None
            self.place += 1
        del self.waiting[:used]


def faults(turns: DataFrame) -> DataFrame:
    """`conv_id, turn, role, text, fault` in order within each conversation, which one partition holds.

    `fault` is the first that applies: `blank`, `duplicate` (role and text came
    earlier in the conversation), `truncated` (no `.`, `!` or `?` at the end), or null.
    """
    filled = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), filled("role"), filled("text"))
    earlier = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy(F.col("turn").asc_nulls_first())
    fault = (F.when(~F.col("text").rlike(_NOT_SPACE), "blank").when(F.col("nth") > 1, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return (rows.repartition("conv_id").withColumn("nth", F.row_number().over(earlier))
            .select("conv_id", "turn", "role", "text", fault.alias("fault"), "nth")
            .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "nth").drop("nth"))


def repair(turns: DataFrame) -> DataFrame:
    """Every turn with its edit, and inserted turns: `conv_id, place, edit, fault, turn, role, text, given_role, cost`.

    Turns `(conv_id, turn, role, text)` are taken in order of `turn`, nulls first, ties by role and text.
    `edit` is K (keep), R (give the role `user` or `assistant`), D (delete) or I (insert a turn
    without text); `place` counts the edits from 0. Rows that are not deleted make up the
    repaired conversation. Of equally cheap repairs the one whose edits come first as
    text is taken. `cost` stands in a conversation's last row only.

    A null role or text counts as one space; rows without `conv_id` are one conversation.
    Rows come out in order, each conversation within one partition.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, out = None, []
        for batch in batches:
            for conv_id, turn, role, text, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault"))):
                if current is None or current.conv_id != conv_id:
                    if current:
                        out += current.finish()
                    current = _Conversation(conv_id)
                out += current.add(turn, role, text, fault)
                if len(out) >= OUT_ROWS:
                    yield _pack(out)
                    out = []
        if current:
            out += current.finish()
        if out:
            yield _pack(out)

    return faults(turns).mapInArrow(run, _REPAIRED)


def audit(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of `repair`'s result, read as a stream in the order in which it comes.

    `gaps` counts the turn numbers missing between the first and the last; `blank`, `duplicate` and `truncated`
    the turns with that fault; `illegal` the neighbours whose roles can't follow each other;
    `cost` and `audit` are the cost and the edits' letters; `repaired_sha256` is the
    checksum of the repaired turns as lines of `role:text`.
    """
    names = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
    kinds = (*[pa.int64()] * 7, pa.string(), pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, first, last, distinct, before, letters, digest, lines = {}, None, None, 0, None, [], hashlib.sha256(), 0
        for batch in batches:
            out = []
            for conv_id, edit, fault, turn, role, text, given, cost in zip(*(batch.column(c).to_pylist() for c in (
                    "conv_id", "edit", "fault", "turn", "role", "text", "given_role", "cost"))):
                letters.append(edit)
                if edit != INSERT:
                    counts[fault] = counts.get(fault, 0) + 1
                    if turn is not None:
                        first = turn if first is None else first
                        distinct += turn != last
                        last = turn
                    if before is not None and before + given[:1] not in LAWFUL:
                        counts["illegal"] = counts.get("illegal", 0) + 1
                    before = given[:1]
                if edit != DELETE:
                    digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                    lines += 1
                if cost is not None:
                    gaps = 0 if last is None else last - first + 1 - distinct
                    out.append((conv_id, gaps, *(counts.get(c, 0) for c in ("blank", "duplicate", "truncated", "illegal")), cost, "".join(letters), digest.hexdigest()))
                    counts, first, last, distinct, before, letters, digest, lines = {}, None, None, 0, None, [], hashlib.sha256(), 0
            if out:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)

    return repaired.mapInArrow(run, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
