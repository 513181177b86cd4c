"""Repair the structure of conversations by the cheapest edits, found by a Viterbi search with bounded memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Where a conversation stands: nothing kept so far, or the role of the last turn kept.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# The turn that may follow each by its role's initial; a changed or new turn is the user's or the assistant's.
KEPT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ENDS = (NOTHING, ASSISTANT)

KEEP, REROLE, DELETE, INSERT = "KRDI"
NAMES = {KEEP: "keep", REROLE: "rerole", DELETE: "delete", INSERT: "insert"}
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3  # on top, for a truncated turn that stays

WHITE = " \t\n\v\f\r"


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class Node:
    """A turn's edits in the tree of all ways that may still turn out the cheapest."""

    __slots__ = ("parent", "edits", "turn", "children", "held")

    def __init__(self, parent: Node | None, edits: str, turn: Turn | None):
        self.parent, self.edits, self.turn = parent, edits, turn
        self.children: set[Node] = set()
        self.held = 0  # by survivors
        if parent:
            parent.children.add(self)


class Survivor(NamedTuple):
    """The best way to a state: ``rank`` orders the survivors' whole edit texts up to the last turn, and
    ``inserts`` new turns follow that turn."""

    cost: int
    rank: int
    inserts: int
    node: Node


class Search:
    """Turns of one conversation go in one by one; edits come out once no later turn can change them.

    For each state the cheapest way to it survives; of equally cheap ways, the
    one whose edits' initials come first in ASCII order, compared from the point
    where the two part.  That comparison isn't made anew each time: the
    survivors are ranked after each turn, and a longer way inherits the rank.
    As soon as all survivors descend from one node, the edits up to it are
    settled and their turns are let go.
    """

    def __init__(self) -> None:
        self.root = Node(None, "", None)
        self.state = NOTHING  # after the edits given out so far
        self.ways: dict[int, Survivor] = {}
        self._hold(_with_inserts({NOTHING: Survivor(0, 0, 0, self.root)}))

    def add(self, turn: Turn) -> Iterator[tuple]:
        """Take in a turn; yields the edits that are settled now."""
        best: dict[int, tuple] = {}
        for state, way in self.ways.items():
            for edit, to in _choices(state, turn):
                cost = way.cost + COSTS[edit] + (TRUNCATED_COST if turn.fault == "truncated" and edit != DELETE else 0)
                new = (cost, way.rank, INSERT * way.inserts + edit, way.node)
                if to not in best or new[:3] < best[to][:3]:
                    best[to] = new
        ranks = {key: rank for rank, key in enumerate(sorted(way[1:3] for way in best.values()))}
        ways = _useful(_with_inserts({
            to: Survivor(cost, ranks[rank, edits], 0, (node, edits)) for to, (cost, rank, edits, node) in best.items()}))
        nodes = {origin: Node(*origin, turn) for origin in {way.node for way in ways.values()}}
        self._hold({state: way._replace(node=nodes[way.node]) for state, way in ways.items()})
        while not self.root.held and len(self.root.children) == 1:
            self.root = self.root.children.pop()
            self.root.parent = None
            yield from self._given_out(self.root.edits, self.root.turn)

    def finish(self) -> Iterator[tuple]:
        """The edits that are still open, when no turn is left."""
        way = min(self.ways[state] for state in ENDS if state in self.ways)
        path, node = [], way.node
        while node is not self.root:
            path.append(node)
            node = node.parent
        for node in reversed(path):
            yield from self._given_out(node.edits, node.turn)
        yield from self._given_out(INSERT * way.inserts, None)

    def _hold(self, ways: dict[int, Survivor]) -> None:
        for way in ways.values():
            way.node.held += 1
        old, self.ways = self.ways, ways
        for way in old.values():
            node = way.node
            node.held -= 1
            while not node.held and not node.children and node.parent:
                node.parent.children.discard(node)
                node = node.parent

    def _given_out(self, edits: str, turn: Turn | None) -> Iterator[tuple]:
        for edit in edits:
            own = turn if edit != INSERT else Turn(None, "", "", None)
            if edit == KEEP:
                self.state = KEPT[self.state, own.role[:1]]
            elif edit != DELETE:
                self.state = NEXT[self.state]
            cost = COSTS[edit] + (TRUNCATED_COST if own.fault == "truncated" and edit != DELETE else 0)
            role = None if edit == DELETE else own.role if edit == KEEP else ROLES[self.state]
            yield NAMES[edit], cost, own.turn, None if edit == INSERT else own.role, own.fault, role, own.text


def _choices(state: int, turn: Turn) -> Iterator[tuple[str, int]]:
    yield DELETE, state
    if turn.fault not in ("blank", "duplicate"):
        yield REROLE, NEXT[state]
        if (state, turn.role[:1]) in KEPT:
            yield KEEP, KEPT[state, turn.role[:1]]


def _with_inserts(ways: dict[int, Survivor]) -> dict[int, Survivor]:
    """``ways`` and those that go on with one or two new turns, where these are better."""
    best = dict(ways)
    for _ in range(2):
        for state, way in list(best.items()):
            to, new = NEXT[state], way._replace(cost=way.cost + COSTS[INSERT], inserts=way.inserts + 1)
            if to not in best or new[:3] < best[to][:3]:
                best[to] = new
    return best


def _useful(ways: dict[int, Survivor]) -> dict[int, Survivor]:
    """Without ways that can't win any more: after an assistant's turn, whatever may follow a system turn may
    follow too, and so may anything else once a further system turn is deleted."""
    done = ways[ASSISTANT].cost
    slack = {NOTHING: COSTS[DELETE], SYSTEM: 0}
    return {state: way for state, way in ways.items() if state not in slack or way.cost <= done + slack[state]}


EDITS = {"step": "long", "edit": "string", "cost": "long", "turn": "long", "old_role": "string", "fault": "string",
         "role": "string", "text": "string"}
ARROW = {"long": pa.int64(), "string": pa.string()}


def _ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


def _batch(rows: list[tuple], conv_type: pa.DataType, columns: dict[str, str]) -> pa.RecordBatch:
    """``rows`` of a conv_id and ``columns``, which are then forgotten."""
    types = [conv_type, *[ARROW[kind] for kind in columns.values()]]
    values = list(zip(*rows)) or [()] * len(types)
    rows.clear()
    return pa.record_batch([pa.array(v, t) for v, t in zip(values, types, strict=True)], names=["conv_id", *columns])


def repair_edits(conversations: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation an optional system turn and then pairs of user and assistant.

    ``conversations`` has conv_id, turn, role and text.  Turns are taken in
    order, null first, and equal turns by role and text.  A turn's ``fault`` is
    "blank" (no text), "duplicate" (role and text seen earlier in the
    conversation) or "truncated" (no full stop, exclamation or question mark at
    the end), whichever comes first.  Blank and duplicate turns are deleted.

    Returns a row per edit, in ``step`` order within a conversation and its
    partition: "keep", "rerole", "delete" or "insert", with its cost, the turn
    it deals with, the old role and fault, and the role and text after it
    (null role: the turn is gone).  Null roles and texts count as empty; a null
    conv_id is a conversation too; an empty table gives no rows.

    One shuffle brings each conversation together, sorted; a task reads it as
    a stream and holds only turns whose edits are not settled.
    """
    conv_type = conversations.schema["conv_id"].dataType.simpleString()
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    ordered = rows.withColumn("repeated", F.row_number().over(same) > 1).sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "text", "repeated")
    return ordered.mapInArrow(_repair, f"conv_id {conv_type}, {_ddl(EDITS)}")


def _fault(text: str, repeated: bool) -> str | None:
    text = text.rstrip(WHITE)
    if not text:
        return "blank"
    return "duplicate" if repeated else None if text[-1] in ".!?" else "truncated"


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    search, own, step, rows, conv_type = None, None, 0, [], None

    def note(edits: Iterator[tuple]) -> None:
        nonlocal step
        for edit in edits:
            rows.append((own, step, *edit))
            step += 1

    for batch in batches:
        conv_type = batch.schema.field(0).type
        for conv_id, turn, role, text, repeated in zip(*[column.to_pylist() for column in batch.columns]):
            if search is None or conv_id != own:
                if search:
                    note(search.finish())
                search, own, step = Search(), conv_id, 0
            note(search.add(Turn(turn, role, text, _fault(text, repeated))))
        yield _batch(rows, conv_type, EDITS)
    if search:
        note(search.finish())
        yield _batch(rows, conv_type, EDITS)


DIGEST = {"gaps": "long", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long", "cost": "long",
          "audit": "string", "repaired_sha256": "string"}
LEGAL = {"su", "ua", "au"}  # initials of neighbouring roles


def repair_digests(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_edits``, whose order within partitions it relies on.

    gaps (turn numbers left out), blank, duplicate, truncated (turns with that
    fault), illegal (neighbouring turns whose roles don't go together), cost,
    audit (the edits' initials) and the SHA-256 of the repaired turns.
    """
    conv_type = edits.schema["conv_id"].dataType.simpleString()
    return edits.mapInArrow(_digest, f"conv_id {conv_type}, {_ddl(DIGEST)}")


class _Digest:
    """What ``repair_digests`` tells of one conversation, gathered edit by edit."""

    def __init__(self) -> None:
        self.counts = dict.fromkeys(["blank", "duplicate", "truncated", "illegal", "cost"], 0)
        self.audit: list[str] = []
        self.repaired, self.between = hashlib.sha256(), ""
        self.first = self.last = self.before = None
        self.turns = 0

    def add(self, edit: str, cost: int, turn: int | None, old_role: str | None, fault: str | None,
            role: str | None, text: str) -> None:
        self.counts["cost"] += cost
        self.audit.append(edit[0].upper())
        if fault:
            self.counts[fault] += 1
        if old_role is not None:  # not a new turn
            self.counts["illegal"] += self.before is not None and self.before + old_role[:1] not in LEGAL
            self.before = old_role[:1]
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        if role is not None:
            self.repaired.update(f"{self.between}{role}:{text}".encode("utf-8", "replace"))
            self.between = "\n"

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.counts.values(), "".join(self.audit), self.repaired.hexdigest()


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    own, digest, conv_type = None, None, None
    for batch in batches:
        rows, conv_type = [], batch.schema.field(0).type
        for conv_id, step, *edit in zip(*[column.to_pylist() for column in batch.columns]):
            if step == 0:
                if digest:
                    rows.append((own, *digest.row()))
                own, digest = conv_id, _Digest()
            digest.add(*edit)
        yield _batch(rows, conv_type, DIGEST)
    if digest:
        yield _batch([(own, *digest.row())], conv_type, DIGEST)


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """conv_id, turn, role and text of the repaired conversations, with turns numbered from 0."""
    kept = repair_edits(conversations).where(F.col("role").isNotNull())
    order = Window.partitionBy("conv_id").orderBy("step")
    return kept.select("conv_id", (F.row_number().over(order) - 1).cast("long").alias("turn"), "role", "text")


def conversation_audit(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """``repair_digests`` for all of ``conv_ids`` (one column, repeats allowed); those without turns have nothing to repair."""
    ids = conv_ids.toDF("own_id").distinct()
    found = repair_digests(repair_edits(conversations))
    nothing = {"audit": F.lit(""), "repaired_sha256": F.lit(hashlib.sha256().hexdigest())}
    return ids.join(found, F.col("own_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("own_id").alias("conv_id"), *[F.coalesce(name, nothing.get(name, F.lit(0).cast(kind))).alias(name)
                                            for name, kind in DIGEST.items()])
