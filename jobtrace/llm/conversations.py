"""Repairs conversations whose turns were lost, emptied, cut off or doubled.

A repaired conversation is a system turn or none, then a user's and an
assistant's turns by turns. The cheapest edits that lead there are found by
divide and conquer: four costs, one for each state a conversation can be in,
run forward from its start and backward from its end, meet in the middle, and
tell the state there; then both halves are solved the same way. This takes a
few numbers per conversation besides one byte per turn. All conversations of a
batch advance together, and a long one is cut into pieces that are solved apart
once the states at its cuts are known.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtrace.session import materialize

#: Edits and their costs; a cut-off turn that stays costs its own sum.
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
CUT_OFF = 3
#: Turns of one conversation that are solved in one piece.
PIECE = 2048
#: States: nothing yet, after the system's, a user's, an assistant's turn. For each, the role that can follow besides the system.
_STATES = range(4)
_FOLLOWS = "uuau"
_AFTER = {"s": 1, "u": 2, "a": 3}
_KINDS = "sua"
_FAR = 1 << 40
#: How a conversation may end: the cost of inserted turns that complete it, and these.
_ENDING = ["", "II", "I", ""]
_ENDING_COSTS = np.array([len(x) * COSTS[INSERT] for x in _ENDING])


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every code of a turn and states before and after it: the cost of the
    cheapest edits, their rank among all edits in text order, and the edits
    themselves, insertions before the turn first. Code 0 is a turn that must
    go; others are ``1 + 2 * kind + cut_off``."""
    best: dict[tuple[int, int, int], tuple[int, str]] = {}
    for code in range(9):
        kind, late = divmod(code - 1, 2)
        for start in _STATES:
            state, inserted = start, ""
            for _ in range(3):
                options = [(DELETE, state)]
                if code:
                    role, needed = "suax"[kind], _FOLLOWS[state]
                    if role == needed or (role == "s" and state == 0):
                        options.append((KEEP, _AFTER[role]))
                    if role != needed:
                        options.append((REROLE, _AFTER[needed]))
                for edit, after in options:
                    cost = len(inserted) * COSTS[INSERT] + COSTS[edit] + (CUT_OFF * late if edit != DELETE else 0)
                    found = (cost, inserted + edit)
                    best[code, start, after] = min(best.get((code, start, after), found), found)
                state, inserted = _AFTER[_FOLLOWS[state]], inserted + INSERT
    ranks = {edits: k for k, edits in enumerate(sorted({edits for _, edits in best.values()}))}
    cost, rank, words = np.full((9, 4, 4), _FAR), np.zeros((9, 4, 4), int), np.full((9, 4, 4), "", object)
    for at, (c, edits) in best.items():
        cost[at], rank[at], words[at] = c, ranks[edits], edits
    return cost, rank, words


_COST, _RANK, _EDITS = _tables()


def _forward(codes: np.ndarray, low: np.ndarray, high: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Costs of reaching each state at ``high`` from ``start`` at ``low``, and how
    the cheapest edits that lead to the four states rank in text order. No such
    text begins another, so later edits never change their order."""
    cost = np.where(np.arange(4) == start[:, None], 0, _FAR)
    rank = np.tile(np.arange(4), (len(low), 1))
    for k in range(int((high - low).max(initial=0))):
        on = np.flatnonzero(low + k < high)
        code, each = codes[low[on] + k], np.arange(len(on))[:, None]
        total = cost[on][:, :, None] + _COST[code]
        origin = (total * 4 + rank[on][:, :, None]).argmin(1)
        text = rank[on][each, origin] * 1000 + _RANK[code[:, None], origin, np.arange(4)]
        rank[on] = text.argsort(1).argsort(1)
        cost[on] = np.minimum(total[each, origin, np.arange(4)], _FAR)
    return cost, rank


def _end_costs(end: np.ndarray) -> np.ndarray:
    """What each state costs at a piece's end: nothing for the state ``end``, or
    completing the conversation where that is -1."""
    return np.where(end[:, None] < 0, _ENDING_COSTS, np.where(np.arange(4) == end[:, None], 0, _FAR))


def _backward(codes: np.ndarray, low: np.ndarray, high: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Costs of getting from each state at ``low`` to ``end`` at ``high``."""
    cost = _end_costs(end)
    for k in range(1, int((high - low).max(initial=0)) + 1):
        on = np.flatnonzero(high - k >= low)
        cost[on] = np.minimum((_COST[codes[high[on] - k]] + cost[on][:, None, :]).min(2), _FAR)
    return cost


def cheapest_edits(codes: np.ndarray, low: np.ndarray, high: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cheapest edits of every turn and their costs; of equally cheap ones
    those whose text comes first. Piece ``i`` is ``codes[low[i]:high[i]]`` and
    leads from state ``start[i]`` to ``end[i]``, or to a complete conversation
    where that is -1. Pieces cover all turns and none is empty."""
    edits, costs = np.full(len(codes), "", object), np.zeros(len(codes), np.int64)
    while len(low):
        last = high - low == 1
        code, state = codes[low[last]], start[last]
        total = _COST[code, state] + _end_costs(end[last])
        after = (total * 1000 + _RANK[code, state]).argmin(1)
        ending = np.where(end[last] < 0, np.array(_ENDING, object)[after], "")
        edits[low[last]], costs[low[last]] = _EDITS[code, state, after] + ending, total[np.arange(len(after)), after]
        low, high, start, end = (x[~last] for x in (low, high, start, end))
        middle = (low + high) // 2
        cost, rank = _forward(codes, low, middle, start)
        crossing = ((cost + _backward(codes, middle, high, end)) * 4 + rank).argmin(1)
        low, high = np.concatenate([low, middle]), np.concatenate([middle, high])
        start, end = np.concatenate([start, crossing]), np.concatenate([crossing, end])
    return edits, costs


def _states_at_cuts(pieces: list) -> list[tuple[int, int, int]]:
    """``(piece, start, end)`` of a conversation's pieces in order, from how each
    leads from state to state (:func:`_forward` from all four)."""
    cost, rank = [0, _FAR, _FAR, _FAR], [0, 1, 2, 3]
    back: list[list[int]] = []
    for piece in pieces:
        origin = [min(_STATES, key=lambda p: (cost[p] + piece.costs[4 * p + q], rank[p])) for q in _STATES]
        text = [(rank[p], piece.ranks[4 * p + q]) for q, p in enumerate(origin)]
        cost = [min(cost[p] + piece.costs[4 * p + q], _FAR) for q, p in enumerate(origin)]
        order = sorted(_STATES, key=lambda q: text[q])
        rank = [order.index(q) for q in _STATES]
        back.append(origin)
    state = min(_STATES, key=lambda q: (cost[q] + int(_ENDING_COSTS[q]), rank[q]))
    found, end = [], -1
    for piece, origin in zip(reversed(pieces), reversed(back)):
        found.append((piece.piece, origin[state], end))
        state = end = origin[state]
    return found[::-1]


def _blank(text: Column) -> Column:
    return ~F.coalesce(text, F.lit("")).rlike("[^ \\t-\\r]")


def _numbers(column: pa.Array) -> np.ndarray:
    """Equal numbers for equal values, also for missing ones."""
    return column.dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)


_PIECES = "piece long, codes binary, first int, last int, illegal long, costs array<long>, ranks array<long>"


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted lines of conversations as pieces of at most :data:`PIECE` turns.
    Pieces at the edge of a batch, and those of a conversation with several,
    also tell how they lead from state to state."""
    piece = TaskContext.get().partitionId() << 33
    for batch in batches:
        if not len(batch):
            continue
        conversation, blank, cut_off, again, kind, copies = (
            _numbers(batch["conversation"]), *(batch[n].to_numpy(zero_copy_only=False) for n in ("blank", "cut_off", "again", "kind", "copies"))
        )
        line = np.repeat(np.arange(len(batch)), copies)
        repeat = np.concatenate([[False], line[1:] == line[:-1]])
        kinds = kind[line]
        codes = np.where(blank[line] | again[line] | repeat, 0, 1 + 2 * kinds + cut_off[line]).astype(np.uint8)
        new = np.flatnonzero(np.concatenate([[True], conversation[line][1:] != conversation[line][:-1]]))
        sizes = np.diff(np.append(new, len(line)))
        parts = -(-sizes // PIECE)
        owner = np.repeat(np.arange(len(new)), parts)
        low = new[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)) * PIECE
        high = np.append(low[1:], len(line))
        wrong = np.zeros(len(line), np.int64)
        # Right neighbours: system and user, user and assistant, assistant and user.
        wrong[1:] = ~np.isin(kinds[:-1] * 4 + kinds[1:], [1, 6, 9])
        wrong[low] = 0
        open_ = (parts[owner] > 1) | (owner == 0) | (owner == len(new) - 1)
        at = np.flatnonzero(open_)
        cost, rank = _forward(codes, np.repeat(low[at], 4), np.repeat(high[at], 4), np.tile(np.arange(4), len(at)))
        costs, ranks = [None] * len(low), [None] * len(low)
        for k, c, r in zip(at, cost.reshape(-1, 16).tolist(), rank.reshape(-1, 16).tolist()):
            costs[k], ranks[k] = c, r
        yield pa.RecordBatch.from_arrays([
            batch["conversation"].take(pa.array(line[low])), pa.array(piece + np.arange(len(low))),
            pa.array([codes[a:b].tobytes() for a, b in zip(low, high)], pa.binary()),
            pa.array(kinds[low], pa.int32()), pa.array(kinds[high - 1], pa.int32()), pa.array(np.add.reduceat(wrong, low)),
            pa.array(costs, pa.list_(pa.int64())), pa.array(ranks, pa.list_(pa.int64())),
        ], names=["conversation", *(x.split()[0] for x in _PIECES.split(", "))])
        piece += len(low)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        parts = [np.frombuffer(x.as_buffer(), np.uint8) for x in batch["codes"]]
        high = np.cumsum([len(x) for x in parts])
        low = np.concatenate([[0], high[:-1]])
        edits, costs = cheapest_edits(np.concatenate(parts), low, high, *(batch[n].to_numpy() for n in ("start", "end")))
        audit = ["".join(edits[a:b]) for a, b in zip(low, high)]
        yield pa.RecordBatch.from_arrays([*(batch[n] for n in ("conversation", "piece", "first", "last", "illegal")), pa.array(np.add.reduceat(costs, low)), pa.array(audit)],
                                         names=["conversation", "piece", "first", "last", "illegal", "cost", "edits"])


def _sorted_turns(turns: DataFrame) -> DataFrame:
    """``conversation``, ``turn``, ``role`` and ``text`` with a ``digest`` of the text."""
    return turns.select("conversation", "turn", "role", F.coalesce(F.col("text"), F.lit("")).alias("text")).withColumn("digest", F.unhex(F.md5(F.col("text").cast("binary"))))


ORDER = ("conversation", "turn", "role", "digest")


class Repair:
    """The cheapest repair of every conversation of a table.

    Turns count in the order of ``turn``, those without a number first; equal
    numbers are ordered by role, then by a digest of the text. A turn's first
    fault counts: it is blank (a null text too), repeats role and text of an
    earlier turn, or does not end in a full stop, question or exclamation mark.
    The first letter tells a role; a missing or other one has to change.
    Nothing here gathers the turns of a conversation, however many it has.
    """

    def __init__(self, rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"):
        self.turns = rows.select(*(F.col(c).alias(n) for c, n in ((conversation, "conversation"), (turn, "turn"), (role, "role"), (text, "text"))))
        self.kind = self.turns.schema["conversation"].dataType.simpleString()
        kind = F.position(F.substring("role", 1, 1), F.lit(_KINDS)) - 1
        known = F.col("role").isNotNull() & (F.col("role") != "") & (kind >= 0)
        lines = _sorted_turns(self.turns).groupBy(*ORDER, _blank(F.col("text")).alias("blank"), (~F.col("text").rlike("[.!?][ \\t-\\r]*\\z")).alias("cut_off")).agg(F.count("*").alias("copies"))
        lines = materialize(lines.withColumn("kind", F.when(known, kind).otherwise(3)))
        # The first turn with a role and text stands for them; all its keys are unique, so no large group forms.
        first = lines.groupBy("conversation", "role", "digest").agg(F.min(F.struct("turn")).alias("first"))
        first = first.select(F.lit(True).alias("new"), F.col("first.turn").alias("_turn"), *(F.col(c).alias(f"_{c}") for c in ("conversation", "role", "digest")))
        found = lines.join(first, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ORDER], "left").select(*lines.columns, F.col("new").isNull().alias("again"))
        self.lines = materialize(found)

        ordered = self.lines.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
        pieces = materialize(ordered.select("conversation", "kind", "blank", "cut_off", "again", "copies").mapInArrow(_cut, f"conversation {self.kind}, {_PIECES}"))
        links = pieces.filter("costs is not null").groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("piece", "costs", "ranks"))).alias("pieces"))
        states = F.udf(lambda found: _states_at_cuts(found), "array<struct<piece:long,start:long,end:long>>")
        cuts = links.filter(F.size("pieces") > 1).select(F.explode(states("pieces")).alias("cut")).select("cut.*")
        whole = pieces.join(cuts, "piece", "left").select("conversation", "piece", "first", "last", "illegal", "codes", F.coalesce("start", F.lit(0)).alias("start"), F.coalesce("end", F.lit(-1)).alias("end"))
        self.pieces = materialize(whole.mapInArrow(_solve, f"conversation {self.kind}, piece long, first int, last int, illegal long, cost long, edits string"))

    def summary(self) -> DataFrame:
        """Per conversation its faults, the repair's ``cost`` and its ``audit``, the
        edits' letters in order. ``gaps`` counts the numbers missing among its turns."""
        n = F.col("copies")
        fresh = F.when(F.col("blank"), 0).when(F.col("again"), 0)
        faults = self.lines.groupBy("conversation").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("long").alias("gaps"),
            F.sum(F.when(F.col("blank"), n).otherwise(0)).alias("blank"),
            F.sum(F.when(F.col("blank"), 0).when(F.col("again"), n).otherwise(n - 1)).alias("duplicate"),
            F.sum(fresh.when(F.col("cut_off"), 1).otherwise(0)).cast("long").alias("truncated"),
        )
        before = F.lag("last").over(Window.partitionBy("conversation").orderBy("piece"))
        wrong = F.when(before.isNotNull() & ~(before * 4 + F.col("first")).isin(1, 6, 9), 1).otherwise(0)
        repairs = self.pieces.withColumn("illegal", F.col("illegal") + wrong).groupBy("conversation").agg(
            F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
            F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("piece", "edits"))), lambda x: x["edits"]), "").alias("audit"),
        )
        return faults.join(repairs, faults["conversation"].eqNullSafe(repairs["conversation"])).drop(repairs["conversation"])

    def repaired(self) -> DataFrame:
        """The repaired turns: ``conversation``, ``position`` (from 0), ``role``,
        ``text`` and ``edit``. A conversation leaves one task in order; its texts
        pass through and are not gathered."""
        texts = _sorted_turns(self.turns).select(*ORDER, "text", F.lit(None).cast("long").alias("piece"), F.lit(None).cast("string").alias("edits"))
        # A conversation's edits come before its turns.
        rows = texts.select(F.lit(1).alias("part"), "*").unionByName(self.pieces.select(F.lit(0).alias("part"), "conversation", "piece", "edits"), allowMissingColumns=True)
        rows = rows.repartition("conversation").sortWithinPartitions("conversation", "part", "piece", "turn", "role", "digest")
        return rows.select("conversation", "role", "text", "edits").mapInArrow(_apply, f"conversation {self.kind}, position long, role string, text string, edit string")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits turns that come after all edits of their conversation."""
    current, edits, at, position, last = None, "", 0, 0, ""
    out: list[tuple] = []

    def put(edit: str, role: str, text: str) -> None:
        nonlocal position, last
        if edit != KEEP:
            role = "assistant" if last == "u" else "user"
        out.append((current, position, role, text, edit))
        position, last = position + 1, role[0]

    def insert() -> None:
        nonlocal at
        while at < len(edits) and edits[at] == INSERT:
            put(INSERT, "", "")
            at += 1

    def rows(kind: pa.DataType) -> pa.RecordBatch:
        columns = [pa.array([r[k] for r in out], t) for k, t in enumerate((kind, pa.int64(), pa.string(), pa.string(), pa.string()))]
        out.clear()
        return pa.RecordBatch.from_arrays(columns, names=["conversation", "position", "role", "text", "edit"])

    kind = None
    for batch in batches:
        kind = batch.schema.field(0).type
        for conversation, role, text, found in zip(*(c.to_pylist() for c in batch.columns)):
            if found is not None:
                if at:  # the turns before were another conversation's
                    insert()
                    edits, at, position, last = "", 0, 0, ""
                current, edits = conversation, edits + found
                continue
            insert()
            edit, at = edits[at], at + 1
            if edit != DELETE:
                put(edit, role, text)
        yield rows(kind)
    if kind is not None:
        insert()
        yield rows(kind)


def text_hashes(repaired: DataFrame) -> DataFrame:
    """``conversation`` and ``sha256``, in lower-case hexadecimal, of its lines
    ``role:text`` joined by line feeds. Takes the rows of :meth:`Repair.repaired` as they come."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running, kind = None, None, None
        for batch in batches:
            done: list[tuple] = []
            kind = batch.schema.field(0).type
            for conversation, position, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 0:
                    if running:
                        done.append((current, running.hexdigest()))
                    current, running = conversation, hashlib.sha256()
                running.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([h for _, h in done], pa.string())], names=["conversation", "sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([running.hexdigest()])], names=["conversation", "sha256"])

    kind = repaired.schema["conversation"].dataType.simpleString()
    return repaired.select("conversation", "position", "role", "text").mapInArrow(run, f"conversation {kind}, sha256 string")
