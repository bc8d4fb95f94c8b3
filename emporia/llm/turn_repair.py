"""Cheapest repair of conversations whose turns are damaged.

A sound conversation is an optional system turn and then user and assistant
turns in alternation, each user turn answered.  A Viterbi search over the turns
finds the cheapest edits that make a conversation sound.  Its surviving paths
share most of their past: the backpointer tree counts references, and as soon
as all survivors have an ancestor in common, the edits up to it are final and
leave the tree.  Only texts of undecided turns wait, on disk if they are many.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Callable, Iterator
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5  # of a truncated turn that stays
WAITING_BYTES = 16 << 20
OUTPUT_BYTES = 8 << 20
WHITE_SPACE = " \t\n\u000b\f\r"

# What a repaired conversation ends with so far, and the role that may follow.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {NOTHING: ("user", USER), SYSTEM: ("user", USER), ASSISTANT: ("user", USER), USER: ("assistant", ASSISTANT)}


class Edit:
    """A node of the backpointer tree: an edit, the one before it, and how many paths go on from it."""

    __slots__ = ("kind", "role", "before", "after", "survivors")

    def __init__(self, kind: str = "", role: str | None = None, before: Edit | None = None):
        self.kind, self.role, self.before, self.after, self.survivors = kind, role, before, [], 0
        if before:
            before.after.append(self)


class Search:
    """Viterbi search over one conversation; ``emit`` gets each edit as soon as it is certain.

    Of equally cheap repairs the one whose edits, as a string, come first wins.
    Equally cheap survivors differ before the inserts at their ends, so their
    rank and those inserts order their whole undecided strings.
    """

    def __init__(self, emit: Callable[[Edit], None]):
        self.emit, self.root = emit, Edit()
        self.paths = {NOTHING: (0, (0, ""), self.root)}  # cost, (rank, inserts since), last edit
        self.root.survivors = 1
        self._insert()

    def _offer(self, paths: dict, state: int, cost: int, order: tuple, kind: str, role: str | None, before: Edit) -> None:
        if state not in paths or (cost, order) < paths[state][:2]:
            edit = Edit(kind, role, before)
            edit.survivors = 1
            if state in paths:
                self._drop(paths[state][2])
            paths[state] = cost, order, edit

    def _drop(self, edit: Edit) -> None:
        edit.survivors -= 1
        while not edit.survivors and not edit.after and edit.before:
            edit.before.after.remove(edit)
            edit = edit.before

    def _insert(self) -> None:
        for state in (NOTHING, SYSTEM, ASSISTANT, USER):
            if state in self.paths:
                cost, (rank, inserts), edit = self.paths[state]
                role, to = NEXT[state]
                self._offer(self.paths, to, cost + COST[INSERT], (rank, inserts + INSERT), INSERT, role, edit)

    def turn(self, role: str, fault: str) -> None:
        """Reads one turn; ``fault`` is blank, duplicate, truncated or empty."""
        paths: dict = {}
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for state, (cost, (rank, inserts), edit) in self.paths.items():
            self._offer(paths, state, cost + COST[DELETE], (rank, inserts + DELETE), DELETE, None, edit)
            if fault in ("blank", "duplicate"):
                continue
            wanted, to = NEXT[state]
            if role[:1] == wanted[0]:
                self._offer(paths, to, cost + extra, (rank, inserts + KEEP), KEEP, role, edit)
            else:
                self._offer(paths, to, cost + COST[REROLE] + extra, (rank, inserts + REROLE), REROLE, wanted, edit)
            if state == NOTHING and role[:1] == "s":
                self._offer(paths, SYSTEM, cost + extra, (rank, inserts + KEEP), KEEP, role, edit)
        for _, _, edit in self.paths.values():
            self._drop(edit)
        ranks = {order: i for i, order in enumerate(sorted({order for _, order, _ in paths.values()}))}
        self.paths = {state: (cost, (ranks[order], ""), edit) for state, (cost, order, edit) in paths.items()}
        self._insert()
        self._forget_hopeless()
        self._settle()

    def _forget_hopeless(self) -> None:
        """After an answer all can follow that can follow a system turn, or nothing but for a system turn, which may then be deleted."""
        if ASSISTANT in self.paths:
            answered = self.paths[ASSISTANT][0]
            for state, lead in ((NOTHING, COST[DELETE]), (SYSTEM, 0)):
                if state in self.paths and self.paths[state][0] > answered + lead:
                    self._drop(self.paths.pop(state)[2])

    def _settle(self) -> None:
        while len(self.root.after) == 1 and not self.root.survivors:
            self.root = self.root.after[0]
            self.root.before = None
            self.emit(self.root)

    def end(self) -> None:
        best = min((self.paths[s] for s in (NOTHING, ASSISTANT) if s in self.paths), key=lambda path: path[:2])[2]
        best.survivors += 1
        for _, _, edit in self.paths.values():
            self._drop(edit)
        self._settle()


class Waiting:
    """Turns whose edit is not certain yet, first in, first out; many of them wait on disk."""

    def __init__(self):
        self.file, self.read, self.written = SpooledTemporaryFile(WAITING_BYTES), 0, 0

    def put(self, turn: tuple) -> None:
        self.file.seek(self.written)
        pickle.dump(turn, self.file)
        self.written = self.file.tell()

    def take(self) -> tuple:
        self.file.seek(self.read)
        turn = pickle.load(self.file)
        self.read = self.file.tell()
        if self.read == self.written:
            self.read = self.written = 0
        return turn


EDITS = "conv_id long, turn string, old_role string, fault string, edit string, role string, text string"


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    out, waiting, current, search, size = [], Waiting(), None, None, 0

    def emit(edit: Edit) -> None:
        nonlocal size
        turn, role, text, fault = (None, None, "", "") if edit.kind == INSERT else waiting.take()
        out.append((current, turn, role, fault, edit.kind, edit.role, None if edit.kind == DELETE else text))
        size += 100 + len(text)

    def rows() -> pd.DataFrame:
        nonlocal out, size
        made, out, size = out, [], 0
        return pd.DataFrame(made, columns=[c.split()[0] for c in EDITS.split(", ")], dtype=object)

    for batch in batches:
        for conv_id, turn, role, text, fault in zip(*(batch[c].tolist() for c in batch)):
            if conv_id != current:
                if search:
                    search.end()
                current, search = conv_id, Search(emit)
            waiting.put((turn, role, text, fault))
            search.turn(role, fault)
            if size > OUTPUT_BYTES:
                yield rows()
    if search:
        search.end()
    yield rows()


def repair_turns(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation, in order.

    ``turns`` has conv_id, turn (a whole number), role and text; other columns
    are ignored.  Turns are ordered by turn (null first), then role and text;
    null roles and texts count as empty, rows without a conv_id are left out.
    Roles count by their first letter.  Keeping a turn is free, a new role costs
    1, deletion 2, an inserted empty turn 5, and a truncated turn that stays 5
    more; blank turns and repetitions must go.  Returns one row per edit: conv_id, turn (as text)
    and old_role (null for inserts), fault (blank, duplicate, truncated or
    empty), edit (K, R, D or I), role and text (null for deletions).  A
    conversation's rows are in one partition, in order.
    """
    text = F.coalesce("text", F.lit(""))
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    same = Window.partitionBy("conv_id", F.sha2(F.to_json(F.struct("role", "text")), 256)).orderBy(F.asc_nulls_first("turn"))
    said = F.btrim("text", F.lit(WHITE_SPACE))
    turns = turns.withColumn("copy", F.row_number().over(same))
    fault = F.when(said == "", "blank").when(F.col("copy") > 1, "duplicate").when(
        ~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    ordered = turns.withColumn("fault", fault).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "role", "text", "copy")
    return ordered.select("conv_id", F.col("turn").cast("string"), "role", "text", "fault").mapInPandas(_repair, EDITS)


REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,"
          " repaired_sha256 string")


def _summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current = first = last = before = None

    def row() -> tuple:
        gaps = int(last) - int(first) + 1 - distinct if distinct else 0
        return (current, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest())

    for batch in batches:
        out = []
        for conv_id, turn, old_role, fault, edit, role, text in zip(*(batch[c].tolist() for c in batch)):
            if conv_id != current:
                if current is not None:
                    out.append(row())
                current, first, last, before, distinct, illegal, cost = conv_id, None, None, None, 0, 0, 0
                faults, audit, digest, empty = dict.fromkeys(("blank", "duplicate", "truncated"), 0), [], hashlib.sha256(), True
            audit.append(edit)
            cost += COST[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
            if edit != INSERT:
                if turn is not None and turn != last:
                    first, last, distinct = first or turn, turn, distinct + 1
                if fault:
                    faults[fault] += 1
                illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
                before = old_role[:1]
            if edit != DELETE:
                digest.update(("" if empty else "\n").encode() + f"{role}:{text}".encode())
                empty = False
        yield pd.DataFrame(out, columns=[c.split()[0] for c in REPORT.split(", ")])
    if current is not None:
        yield pd.DataFrame([row()], columns=[c.split()[0] for c in REPORT.split(", ")])


def repair_report(edits: DataFrame) -> DataFrame:
    """What was wrong with each conversation and what its repair does.

    ``edits`` is a result of :func:`repair_turns`.  Returns one row per
    conversation: gaps (turn numbers missing between the first and the last),
    blank, duplicate, truncated (turns with that fault), illegal (neighbours
    whose roles may not follow each other), cost, audit (the edits' letters) and
    repaired_sha256 (of the repaired turns as ``role:text``, one a line).
    """
    return edits.mapInPandas(_summarise, REPORT)
