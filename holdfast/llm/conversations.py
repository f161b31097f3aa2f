"""Repair of damaged conversations: the cheapest edits that give a well-formed one.

A well-formed conversation is empty, or a system turn if any and then pairs of a
user and an assistant turn. Turns may be kept, deleted or given the other role,
and empty turns may be inserted. Blank turns and repeats must go; a truncated one
may stay at a price. The costs of finishing a conversation from each state (what
the last kept turn was) form a vector that has few values once its least cost is
taken off. So all transitions over blocks of ``BLOCK`` turns are worked out
beforehand (the Four-Russians method), and a conversation is read backward by
table look-ups. Each block is then expanded backward once more, and the edits are
traced forward through it: of equally cheap edits, the first in the alphabet.

Turns are numbered and marked in distributed sorts over short rows, without the
texts. A conversation of any length passes through tasks as a stream of its turns
and of strings with the marks of ``CHUNK`` turns, so no task ever holds one whole.
"""

from __future__ import annotations

import collections
import functools
import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.ranking import row_numbers

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
ROLES = "sua"                    # initials that count; any other role must change
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
DUE = (USER, USER, ASSISTANT, USER)  # the state after an inserted turn or a changed role
NAMES = {USER: "user", ASSISTANT: "assistant"}
FAULTS = (None, "truncated", "blank", "duplicate")
KINDS = 9                        # 4 roles, whole or truncated, and turns that must go
BLOCK, CHUNK = 4, 4096           # turns in a table look-up, and in one row of marks
VISIBLE = r"[^\x20\x09-\x0D]"


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in range(2):  # at most a user and an assistant turn are missing in a row
        costs = [min(c, INSERT + costs[DUE[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


def _choices(state: int, kind: int, after: tuple[int, ...]) -> Iterator[tuple[str, int, int]]:
    """``edit, cost to the end, state`` of each way to treat a turn, in the order of the letters."""
    yield "D", DELETE + after[state], state
    if kind < 8:
        extra = TRUNCATED * (kind >= 4)
        kept = FOLLOWS.get((state, f"{ROLES}?"[kind % 4]))
        if kept is not None:
            yield "K", extra + after[kept], kept
        yield "R", extra + REROLE + after[DUE[state]], DUE[state]


class BlockTables:
    """All cost vectors, and which one comes before a turn or a block of turns for each one after it."""

    def __init__(self) -> None:
        self.vectors = [_with_inserts([0, 2 * INSERT, INSERT, 0])]  # at the end of a conversation
        number = {self.vectors[0]: 0}
        steps: list[list[int]] = []
        for after in self.vectors:  # grows while it is read
            steps.append([])
            for kind in range(KINDS):
                before = _with_inserts([min(c for _, c, _ in _choices(s, kind, after)) for s in range(4)])
                before = tuple(c - min(before) for c in before)
                if before not in number:
                    number[before] = len(self.vectors)
                    self.vectors.append(before)
                steps[-1].append(number[before])
        self.step = np.array(steps)
        kinds = np.array(list(itertools.product(range(KINDS), repeat=BLOCK)), np.uint8)
        self.place = {row.tobytes(): n for n, row in enumerate(kinds)}
        self.block = np.repeat(np.arange(len(self.vectors))[:, None], len(kinds), axis=1)
        for column in reversed(kinds.T):
            self.block = self.step[self.block, column]

    def before(self, kinds: bytes, after: int) -> int:
        """The vector before a piece of turns."""
        if len(kinds) == BLOCK:
            return int(self.block[after, self.place[kinds]])
        for kind in reversed(kinds):
            after = int(self.step[after, kind])
        return after


@functools.cache
def tables() -> BlockTables:
    return BlockTables()


def pieces(kinds: bytes) -> list[bytes]:
    """``kinds`` in blocks, with a shorter piece in front if they don't fill blocks."""
    head = len(kinds) % BLOCK
    return [kinds[:head]] * (head > 0) + [kinds[n:n + BLOCK] for n in range(head, len(kinds), BLOCK)]


@functools.cache
def traced(state: int, kinds: bytes, after: int) -> tuple[str, int]:
    """The best edits of a piece of turns from ``state`` on, and the state they lead to."""
    known, costs = tables(), []
    for kind in reversed(kinds):
        costs.append((kind, known.vectors[after]))
        after = int(known.step[after, kind])
    edits = ""
    for kind, later in reversed(costs):
        best = min(_through(state, kind, later, inserts) for inserts in range(3))
        edits, state = edits + best[1], best[2]
    return edits, state


def _through(state: int, kind: int, after: tuple[int, ...], inserts: int) -> tuple[int, str, int]:
    """Least cost, first letters and next state of a turn that comes after ``inserts`` new ones."""
    for _ in range(inserts):
        state = DUE[state]
    edit, cost, state = min(_choices(state, kind, after), key=lambda c: (c[1], c[0]))
    return cost + INSERT * inserts, "I" * inserts + edit, state


def ending(state: int) -> str:
    """New turns that a conversation still needs after its last one."""
    return "I" * {NOTHING: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}[state]


def marked_turns(turns: DataFrame) -> DataFrame:
    """``conv, turn, role, digest, place, mark`` of each turn: its place in the order of all turns, its fault and role."""
    text = F.col("text")
    fault = (F.when(~text.rlike(VISIBLE), FAULTS.index("blank"))
             .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), FAULTS.index("truncated")).otherwise(0))
    placed = row_numbers(turns.select("conv", "turn", "role", "digest", fault.alias("fault")),
                         [F.col(c) for c in ("conv", "turn", "role", "digest")], name="place")
    first = (placed.groupBy("conv", "role", "digest").agg(F.min("place").alias("place"))
             .select("place", F.lit(True).alias("first")))
    repeated = F.col("first").isNull() & (F.col("fault") != FAULTS.index("blank"))
    role = F.instr(F.lit(ROLES), F.substring("role", 1, 1))
    role = F.when(role.between(1, len(ROLES)) & (F.col("role") != ""), role - 1).otherwise(len(ROLES))
    fault = F.when(repeated, FAULTS.index("duplicate")).otherwise(F.col("fault"))
    return placed.join(first, "place", "left").select(
        "conv", "turn", "role", "digest", "place", (fault * 4 + role).cast("int").alias("mark"))


def _kinds(marks: str) -> bytes:
    return bytes(min(ord(m) - 65, KINDS - 1) for m in marks)


def _look_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add ``after``, the cost vector behind each row of marks; rows come by conversation, last one first."""
    known, conv, vector = tables(), object(), 0
    for batch in batches:
        after = []
        for name, marks in zip(batch["conv"], batch["marks"]):
            if name != conv:
                conv, vector = name, 0
            after.append(vector)
            for piece in reversed(pieces(_kinds(marks))):
                vector = known.before(piece, vector)
        yield batch.assign(after=after)


def _edit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The edits of each conversation; rows come in order, marks before the turns that they belong to."""
    conv, state, traced_to = object(), NOTHING, NOTHING
    edits: collections.deque[str] = collections.deque()
    marks: collections.deque[str] = collections.deque()
    out: list[tuple] = []

    def insert() -> None:
        nonlocal state
        state = DUE[state]
        out.append((conv, None, "I", NAMES[state], "", None, None))

    def finish() -> None:
        for _ in ending(state):
            insert()

    for batch in batches:
        for name, turn, role, text, some_marks, after in zip(*(batch[c] for c in ("conv", "turn", "role", "text", "marks", "after"))):
            if name != conv:
                finish()
                conv, state, traced_to = name, NOTHING, NOTHING
            if some_marks:
                kinds, behind = pieces(_kinds(some_marks)), [int(after)]
                for piece in reversed(kinds[1:]):
                    behind.append(tables().before(piece, behind[-1]))
                for piece, vector in zip(kinds, reversed(behind)):
                    letters, traced_to = traced(traced_to, piece, vector)
                    edits.extend(letters)
                marks.extend(some_marks)
                continue
            while edits[0] == "I":
                edits.popleft()
                insert()
            edit, fault = edits.popleft(), FAULTS[(ord(marks.popleft()) - 65) // 4]
            if edit == "D":
                out.append((conv, turn, edit, None, None, role, fault))
            else:
                state = FOLLOWS[state, role[0]] if edit == "K" else DUE[state]
                out.append((conv, turn, edit, role if edit == "K" else NAMES[state], text, role, fault))
        yield _edits_frame(out)
        out.clear()
    finish()
    yield _edits_frame(out)


EDITS = "conv string, turn long, edit string, role string, text string, old_role string, fault string"


def _edits_frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in EDITS.split(", ")])
    return frame.assign(turn=frame["turn"].astype("Int64"))


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """The cheapest edits of each conversation, one row each: ``conv, turn, edit, role, text, old_role, fault``.

    ``edit`` is K (kept), R (kept with another role), D (deleted) or I (inserted,
    with an empty text); ``role`` and ``text`` are those after the repair, NULL for
    deleted turns. ``fault`` is ``blank``, ``duplicate`` (role and text seen
    earlier), ``truncated`` (no end of a sentence) or NULL. The rows of a
    conversation lie in one partition in their order.

    Turns are read in the order of ``turn_col`` with NULL first, then by role and a
    hash of the text. A NULL role or text counts as one space. Turns with a NULL
    conversation belong together. Other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(" "))
    turns = turns.select(F.col(conv_col).cast("string").alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                         F.coalesce(F.col(role_col), F.lit(" ")).alias("role"), text.alias("text"),
                         F.md5(text.cast("binary")).alias("digest"))
    chunks = marked_turns(turns).groupBy("conv", F.floor(F.col("place") / CHUNK).alias("chunk")).agg(
        F.min(F.struct("place", "turn", "role", "digest")).alias("first"),
        F.array_sort(F.collect_list(F.struct("place", "mark"))).alias("marks"))
    marks = F.array_join(F.transform("marks", lambda m: F.char(m["mark"] + 65)), "")
    backward = (chunks.select("conv", "chunk", "first.turn", "first.role", "first.digest", marks.alias("marks"))
                .repartition("conv").sortWithinPartitions("conv", F.desc("chunk"))
                .mapInPandas(_look_back, "conv string, chunk long, turn long, role string, digest string, marks string, after int"))
    both = (backward.withColumn("text", F.lit(None).cast("string"))
            .unionByName(turns, allowMissingColumns=True)
            .repartition("conv").sortWithinPartitions("conv", "turn", "role", "digest", F.asc_nulls_last("chunk")))
    return both.select("conv", "turn", "role", "text", "marks", "after").mapInPandas(_edit, EDITS)


class _Report:
    """Running figures of one conversation."""

    def __init__(self, conv: str | None) -> None:
        self.conv, self.audit, self.text, self.cost, self.illegal = conv, [], hashlib.sha256(), 0, 0
        self.faults = dict.fromkeys(FAULTS[1:], 0)
        self.turns, self.first_turn, self.last_turn, self.last_role, self.kept = 0, None, None, None, 0

    def add(self, turn: int | None, edit: str, role: str, text: str, old_role: str, fault: str | None) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + TRUNCATED * (edit in "KR" and fault == "truncated")
        if edit != "D":
            self.text.update(("\n" * (self.kept > 0) + f"{role}:{text}").encode())
            self.kept += 1
        if edit != "I":
            self.illegal += self.last_role is not None and f"{self.last_role[:1]}{old_role[:1]}" not in ("su", "ua", "au")
            self.last_role = old_role
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.last_turn:
                self.first_turn = turn if self.turns == 0 else self.first_turn
                self.turns, self.last_turn = self.turns + 1, turn

    def row(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (self.conv, gaps, self.faults["blank"], self.faults["duplicate"], self.faults["truncated"], self.illegal,
                self.cost, "".join(self.audit), self.text.hexdigest())


REPORT = ("conv string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``edits``, which is what ``repair_conversations`` returns.

    ``gaps`` counts missing turn numbers, the next three columns turns by fault,
    ``illegal`` neighbouring roles that may not follow each other; ``cost`` and
    ``audit`` are the price and the letters of the edits, ``repaired_sha256`` the
    digest of the repaired turns as lines ``role:text``.
    """
    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, columns = None, [c.split()[0] for c in REPORT.split(", ")]
        for batch in batches:
            rows = []
            turns = [None if pd.isna(t) else int(t) for t in batch["turn"]]
            for conv, turn, *rest in zip(batch["conv"], turns, *(batch[c] for c in ("edit", "role", "text", "old_role", "fault"))):
                if now is None or conv != now.conv:
                    rows += [now.row()] if now else []
                    now = _Report(conv)
                now.add(turn, *rest)
            yield pd.DataFrame(rows, columns=columns)
        if now:
            yield pd.DataFrame([now.row()], columns=columns)

    return edits.mapInPandas(report, REPORT)
