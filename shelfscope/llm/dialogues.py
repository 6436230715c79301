"""Repair of broken conversations by the cheapest list of edits.

Chat logs lose turns, repeat them, cut them short or name the wrong speaker. A
conversation is sound if an optional system message is followed by user and
assistant in turn, ending with the assistant. `repair` finds the cheapest edits
that get there and keeps them as an audit: K keeps a row, R gives it another
role, D deletes it, I inserts an empty message.

The search goes through a conversation's rows once and keeps, for each role a
repaired conversation could have reached, its cheapest edits. Edit strings share
their beginnings as linked nodes, so a row adds a few nodes, never a copy.
Equally cheap strings are told apart by their first difference, found by
comparing hashes of ever shorter beginnings over ancestors at power-of-two
distances; equal hashes are confirmed by both beginnings being the same node.
"""

from __future__ import annotations

import hashlib
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.common import small_side
from shelfscope.session import materialize

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3       # what the edits cost, and what keeping a cut-off text adds
START, SYSTEM, USER, ASSISTANT = range(4)            # what a repaired conversation may have reached
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
BEFORE = {SYSTEM: (START,), USER: (START, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
ENDED = re.compile(r"[.!?][\x20\x09-\x0D]*\Z")
PRIME, BASE = (1 << 61) - 1, 1_000_003


class EditStrings:
    """Strings that grow at the end and share their beginnings; node 0 is the empty string."""

    def __init__(self):
        self.letters, self.depths, self.hashes, self.ancestors = [""], [0], [0], [()]

    def add(self, node: int, letter: str) -> int:
        ups = [node]
        while len(self.ancestors[ups[-1]]) >= len(ups):          # twice as far: from the last one, as far again
            ups.append(self.ancestors[ups[-1]][len(ups) - 1])
        self.letters.append(letter)
        self.depths.append(self.depths[node] + 1)
        self.hashes.append((self.hashes[node] * BASE + ord(letter)) % PRIME)
        self.ancestors.append(tuple(ups))
        return len(self.letters) - 1

    def beginning(self, node: int, depth: int) -> int:
        while self.depths[node] > depth:
            node = self.ancestors[node][(self.depths[node] - depth).bit_length() - 1]
        return node

    def less(self, a: int, b: int) -> bool:
        """Whether string ``a`` sorts before ``b``."""
        depth = min(self.depths[a], self.depths[b])
        x, y = self.beginning(a, depth), self.beginning(b, depth)
        if x == y:
            return self.depths[a] < self.depths[b]
        by_hash = self.differ(x, y, self.hashes)
        if self.ancestors[by_hash[0]][0] != self.ancestors[by_hash[1]][0]:       # two beginnings with one hash
            by_hash = self.differ(x, y, range(len(self.letters)))
        return self.letters[by_hash[0]] < self.letters[by_hash[1]]

    def differ(self, x: int, y: int, marks) -> tuple[int, int]:
        """The shortest beginnings of two equally long strings whose ``marks`` differ."""
        for k in reversed(range(len(self.ancestors[x]))):
            if k < len(self.ancestors[x]):
                up, other = self.ancestors[x][k], self.ancestors[y][k]
                if marks[up] != marks[other]:
                    x, y = up, other
        return x, y

    def text(self, node: int) -> str:
        found = []
        while node:
            found.append(self.letters[node])
            node = self.ancestors[node][0]
        return "".join(reversed(found))


class Reached(NamedTuple):
    cost: int
    edits: int
    repaired: object                                 # running SHA-256 of the repaired text so far
    line: str | None = None                          # what the last edit adds to that text


class Conversation:
    """The rows of one conversation in order: its faults and its cheapest repair."""

    def __init__(self):
        self.strings = EditStrings()
        self.reached = {START: Reached(0, 0, hashlib.sha256())}
        self.turns = self.first = self.last = None
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.previous, self.role = 0, None, None
        self.insert()

    def offer(self, found: dict, state: int, before: Reached, cost: int, letter: str, line: str | None) -> None:
        held, cost = found.get(state), before.cost + cost
        if held and held.cost < cost:
            return
        edits = self.strings.add(before.edits, letter)
        if held is None or cost < held.cost or self.strings.less(edits, held.edits):
            found[state] = Reached(cost, edits, before.repaired, line)

    def settle(self, found: dict) -> None:
        """Add the lines of the chosen edits to their repaired texts."""
        for state, r in found.items():
            if r.line is not None:
                repaired = r.repaired.copy()
                repaired.update(r.line.encode("utf-8", "replace"))
                found[state] = r._replace(repaired=repaired, line=None)

    def add(self, turn: int | None, role: str, text: str, seen: bool) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.turns, self.last = (self.turns or 0) + 1, turn
        if self.role is not None:
            self.illegal += self.role[:1] + role[:1] not in ("su", "ua", "au")
        self.role = role
        seen, self.previous = seen or self.previous == (turn, role, text), (turn, role, text)
        fault = "blank" if not text.strip("\x20\t\n\x0b\x0c\r") else "duplicate" if seen else None if ENDED.search(text) else "truncated"
        if fault:
            self.faults[fault] += 1
        found = {}
        for state, before in self.reached.items():
            self.offer(found, state, before, DELETE, "D", None)
        if fault not in ("blank", "duplicate"):
            cut = TRUNCATED if fault else 0
            for state, earlier in BEFORE.items():
                for old in earlier:
                    if old in self.reached:
                        start = "\n" if old != START else ""
                        if role[:1] == ROLES[state][0]:
                            self.offer(found, state, self.reached[old], cut, "K", f"{start}{role}:{text}")
                        if state != SYSTEM:
                            self.offer(found, state, self.reached[old], cut + REROLE, "R", f"{start}{ROLES[state]}:{text}")
        self.settle(found)
        self.reached = found
        self.insert()

    def insert(self) -> None:
        """Reach further roles by empty messages: a user's first, as an assistant's may follow it."""
        for state in (USER, ASSISTANT):
            found = {state: self.reached[state]} if state in self.reached else {}
            for old in BEFORE[state]:
                if old in self.reached:
                    start = "\n" if old != START else ""
                    self.offer(found, state, self.reached[old], INSERT, "I", f"{start}{ROLES[state]}:")
            self.settle(found)
            self.reached |= found

    def finish(self) -> tuple:
        ends = [self.reached[s] for s in (START, ASSISTANT) if s in self.reached]
        best = ends[0]
        for other in ends[1:]:
            if other.cost < best.cost or other.cost == best.cost and self.strings.less(other.edits, best.edits):
                best = other
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (gaps, *self.faults.values(), self.illegal, best.cost, self.strings.text(best.edits), best.repaired.hexdigest())


REPAIRED = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
            "audit string, repaired_sha256 string")


def repair(turns: DataFrame) -> DataFrame:
    """The faults of every conversation and its cheapest repair, one row each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; rows of a turn
    are taken by role, then text. Returns ``conv_id`` and

    - ``gaps``: turn numbers missing between the first and the last,
    - ``blank``, ``duplicate``, ``truncated``: rows without a word, equal to an earlier row in role
      and text, or not ending with a full stop, exclamation or question mark (first that fits),
    - ``illegal``: neighbouring rows whose speakers can't follow each other,
    - ``cost`` and ``audit`` of the cheapest edits (the first in ASCII order on ties),
    - ``repaired_sha256`` of the repaired conversation, a ``role:text`` line per message.

    Blank and repeated rows are always deleted; a text that is cut short may stay, at a
    cost. A role counts by its first letter. A NULL role or text counts as one space, and a NULL turn comes
    first and leaves no gap. Rows with a NULL ``conv_id`` form one conversation. Extra columns
    are ignored and an empty table gives no rows.

    Rows pass a task one by one, so a text is never held beyond its turn. A hash of a
    conversation has to see its rows in order: one conversation, however long, is read by one
    task, which keeps some hundred bytes of edits per row.
    """
    space = lambda name: F.coalesce(name, F.lit(" ")).alias(name)
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), space("role"), space("text"))
    rows = rows.withColumn("said", F.md5(F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.length("role"), "role", "text")))
    at = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    again = small_side(materialize(rows.groupBy("said").agg(F.min(at).alias("first"), F.max(at).alias("last"))
                                   .where("first != last").select("said", F.col("first.turn").alias("first_turn"))))
    met = rows.join(again.withColumn("repeats", F.lit(True)), "said", "left").select(
        "conv_id", "turn", "role", "text", F.coalesce(F.col("repeats") & ~F.col("turn").eqNullSafe(F.col("first_turn")), F.lit(False)).alias("seen"))

    def run(batches):
        key, now, done = None, None, []
        for batch in batches:
            for conv_id, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or conv_id != key:
                    if now:
                        done.append((key, *now.finish()))
                    key, now = conv_id, Conversation()
                now.add(*row)
            if done:
                yield rows_of(done)
                done = []
        if now:
            yield rows_of([(key, *now.finish())])

    def rows_of(done):
        names = [field.split()[0] for field in REPAIRED.split(", ")]
        kinds = [pa.string() if field.endswith("string") else pa.int64() for field in REPAIRED.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names=names)

    return (met.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, REPAIRED))
