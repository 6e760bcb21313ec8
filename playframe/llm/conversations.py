"""Repairing the turn structure of conversations at the least cost.

A repaired conversation is empty, or has an optional system turn and then pairs
of a user turn and an assistant turn.  Each turn is kept, given the other role
or deleted, and empty turns can be inserted.  Among the cheapest ways the one
whose audit (the initials of its edits: Delete, Insert, Keep, Rerole) comes
first in the alphabet is taken.

Costs come from a dynamic programme over turns and four states: nothing yet,
after the system turn, after a user turn, after an assistant turn.  All edits
on some cheapest way are then ranked by the 1, 2, 4, 8, ... edits that follow,
each round from the ranks of the round before, and the same doubled pointers
read the best way out.

Turns are sorted over the whole table and cut into pieces of bounded size.
Nearly all conversations are one piece and end there.  Of the others, a piece
sends on a small table of costs between its states, from which its neighbours'
costs follow, so no task holds or solves a whole long conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playframe.llm.buffers import blocks
from playframe.session import work_path

PIECE_TURNS = 4096
PIECE_BYTES = 1 << 20
BLOCK_TURNS = 50_000

DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
EDITS = "DIKR"
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
SPACES = " \t\n\v\f\r"

_NEVER = 1 << 40
_NEXT = np.array([USER, USER, ASSISTANT, USER])
_KEPT = np.full((4, 4), -1)  # by initial (other, s, u, a) and state
_KEPT[SYSTEM, NOTHING] = SYSTEM
_KEPT[USER, [NOTHING, SYSTEM, ASSISTANT]] = USER
_KEPT[ASSISTANT, USER] = ASSISTANT
_INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_LAST = np.array([0, 2 * INSERT, INSERT, 0])  # what is left to pay after the last turn

PIECES = ("piece long, whole boolean, first_turn long, last_turn long, n_turns long, roles array<string>, "
          "texts array<string>, prints array<binary>")
AUDITED = ("piece long, whole boolean, first_turn long, last_turn long, n_turns long, first_role string, last_role string, "
           "blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "new_roles array<string>, new_texts array<string>")
REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


class Solved:
    """The cheapest edits of a block of pieces, `sizes` turns each, from any state at a piece's first turn.

    `initial`, `bad` (the turn must go) and `cut` (it costs more to leave it)
    describe the turns of all pieces in a row; `after` holds for each piece what
    is left to pay from each state at its end, `final` whether nothing follows.
    """

    def __init__(self, sizes: np.ndarray, initial: np.ndarray, bad: np.ndarray, cut: np.ndarray, after: np.ndarray,
                 final: np.ndarray):
        self.sizes, count = sizes, len(sizes)
        self.start = np.cumsum(sizes + 1) - sizes - 1
        self.end = self.start + sizes
        turn_at = np.arange(len(initial)) + np.repeat(np.arange(count), sizes)
        left = np.full((len(initial) + count, 4), _NEVER)
        left[self.end] = after
        stay = np.where(bad, _NEVER, TRUNCATED * cut)
        kept = _KEPT[initial]
        self.costs = left
        for back in range(1, int(sizes.max(initial=0)) + 1):
            own = np.flatnonzero(sizes >= back)
            at = self.end[own] - back
            turn = at - own
            left[at] = self._open(*self._options(left[at + 1], stay[turn], kept[turn]))
        delete, keep, rerole = self._options(left[turn_at + 1], stay, kept)
        ways = np.zeros((len(left), 4, 4), dtype=bool)
        ways[turn_at, :, 0] = delete == left[turn_at]
        ways[turn_at, :, 2] = keep == left[turn_at]
        ways[turn_at, :, 3] = rerole == left[turn_at]
        ways[..., 1] = INSERT + left[:, _NEXT] == left
        ways[self.end[~final], :, 1] = False
        ways &= (left < _NEVER)[..., None]
        self._rank(ways, turn_at, kept)

    @staticmethod
    def _options(then: np.ndarray, stay: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keep = np.where(kept < 0, _NEVER, np.take_along_axis(then, np.maximum(kept, 0), axis=1)) + stay[:, None]
        return then + DELETE, keep, then[:, _NEXT] + REROLE + stay[:, None]

    @staticmethod
    def _open(delete: np.ndarray, keep: np.ndarray, rerole: np.ndarray) -> np.ndarray:
        """Costs with insertions before the turn; more than two in a row are never cheapest."""
        best = np.minimum(np.minimum(delete, keep), rerole)
        for _ in range(2):
            best = np.minimum(best, best[:, _NEXT] + INSERT)
        return np.minimum(best, _NEVER)

    def _rank(self, ways: np.ndarray, turn_at: np.ndarray, kept: np.ndarray) -> None:
        """Rank all cheapest edits by the audits that begin with them."""
        place, state, edit = np.nonzero(ways)
        turn = np.zeros(len(ways), dtype=np.int64)
        turn[turn_at] = np.arange(len(turn_at))
        to = np.select([edit == 0, edit == 2], [state, kept[turn[place], state] if len(kept) else state], _NEXT[state])
        target = (place + (edit != 1)) * 4 + to
        here = place * 4 + state
        stops = np.setdiff1d(target, here)  # states where a piece ends
        stops = np.union1d(stops, np.setdiff1d((self.start[:, None] * 4 + np.arange(4)).ravel(), here))
        count = len(edit)
        self.edit = np.append(edit, np.full(len(stops), -1))
        self.state = np.append(state, stops % 4)
        self._first = np.full(len(ways) * 4, -1)
        self._first[here[::-1]] = np.arange(count)[::-1]
        self._first[stops] = count + np.arange(len(stops))
        pointer = np.append(self._first[target], count + np.arange(len(stops)))
        rank, steps = self.edit + 1, (self.edit >= 0).astype(np.int64)
        self._pointers = [pointer]
        while (self.edit[pointer] >= 0).any():
            _, rank = np.unique(rank * (int(rank.max()) + 1) + rank[pointer], return_inverse=True)
            steps = steps + steps[pointer]
            pointer = pointer[pointer]
            self._pointers.append(pointer)
        self._steps, self._stop = steps + steps[pointer], pointer
        order = np.lexsort((rank[:count], here))
        least = order[np.diff(here[order], prepend=-1) != 0]
        self._first[here[least]] = least

    def follow(self, entry: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """For each piece, entered in state `entry`: its least audit as indices into EDITS, and the state it ends in."""
        begin = self._first[self.start * 4 + entry]
        sizes = self._steps[begin]
        nth = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        node = np.repeat(begin, sizes)
        for k, pointer in enumerate(self._pointers):
            node = np.where(nth >> k & 1, pointer[node], node)
        return np.split(self.edit[node], np.cumsum(sizes)[:-1]), self.state[self._stop[begin]]


def _pieces(turns: DataFrame, most_turns: int) -> DataFrame:
    """Sorted turns as pieces of one conversation each; `whole` pieces surely are all of theirs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above, made = TaskContext.get().partitionId() << 40, 0
        held: list | None = None  # [key, first of its conversation, turns, roles, texts, bytes]
        ready: list[tuple] = []

        def close(ends: bool) -> None:
            nonlocal made
            key, begins, numbers, roles, texts, _ = held
            known = [n for n in numbers if n is not None]
            whole, seen, prints = begins and ends, set(), []
            if not whole:
                for role, text in zip(roles, texts):
                    mark = hashlib.md5(f"{len(role)}:{role}{text}".encode()).digest()
                    prints.append(None if mark in seen else mark)
                    seen.add(mark)
            ready.append((key, above + made, whole, known[0] if known else None, known[-1] if known else None,
                          len(set(known)), roles, texts, prints))
            made += 1

        def batch_of(schema: pa.Schema) -> pa.RecordBatch:
            columns = [pa.array(column, kind) for column, kind in zip(zip(*ready), schema.types)]
            ready.clear()
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        schema = None
        for batch in batches:
            schema = schema or pa.schema([
                ("key", batch.schema.field("key").type), ("piece", pa.int64()), ("whole", pa.bool_()), ("first_turn", pa.int64()),
                ("last_turn", pa.int64()), ("n_turns", pa.int64()), ("roles", pa.list_(pa.string())),
                ("texts", pa.list_(pa.string())), ("prints", pa.list_(pa.binary()))])
            for key, turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("key", "turn", "role", "text"))):
                if held is None or key != held[0] or len(held[2]) >= most_turns or held[5] >= PIECE_BYTES:
                    if held is not None:
                        close(key != held[0])
                    held = [key, held is not None and key != held[0], [], [], [], 0]
                held[2].append(turn)
                held[3].append(role)
                held[4].append(text)
                held[5] += len(text)
            if ready:
                yield batch_of(schema)
        if held is not None:
            close(False)
            yield batch_of(schema)

    order = [F.col("key"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text"), F.col("row")]
    return (turns.withColumn("row", F.monotonically_increasing_id()).orderBy(*order).drop("row")
            .mapInArrow(run, f"key {turns.schema['key'].dataType.simpleString()}, {PIECES}"))


def _faults(roles: list[str], texts: list[str], again: list[int]) -> np.ndarray:
    """First fault of each turn: 1 blank, 2 duplicate, 3 truncated, 0 none."""
    out, seen, repeats = np.zeros(len(texts), dtype=np.int64), set(), set(again)
    for k, (role, text) in enumerate(zip(roles, texts)):
        end = text.rstrip(SPACES)[-1:]
        if not end:
            out[k] = 1
        elif k in repeats or (role, text) in seen:
            out[k] = 2
        elif end not in ".!?":
            out[k] = 3
        seen.add((role, text))
    return out


def _solved(batch: pa.RecordBatch, ends: np.ndarray | None = None) -> Iterator[tuple[slice, list, Solved]]:
    """Blocks of pieces: which, what is known of each (roles, texts, faults, initials), and their cheapest edits.

    `ends` replaces what is left to pay at the end of every piece.
    """
    bounds = np.cumsum([0, *(batch.column("roles").value_lengths().to_pylist())])
    for first, last in blocks(bounds, BLOCK_TURNS):
        part = batch.slice(first, last - first)
        known = []
        for roles, texts, again in zip(*(part.column(c).to_pylist() for c in ("roles", "texts", "again"))):
            known.append((roles, texts, _faults(roles, texts, again or ()),
                          np.array([_INITIALS.get(r[:1], 0) for r in roles], dtype=np.int64)))
        after = part.column("after").to_pylist()
        final = np.array([ends is None and a is None for a in after])
        faults = np.concatenate([k[2] for k in known])
        yield slice(first, last), known, Solved(
            np.diff(bounds[first:last + 1]), np.concatenate([k[3] for k in known]), (faults == 1) | (faults == 2), faults == 3,
            np.array([_LAST if a is None else a for a in after]) if ends is None else np.tile(ends, (len(known), 1)), final)


def _between_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a piece costs from each state before it to each state after it, row by row."""
    for batch in batches:
        costs = np.zeros((len(batch), 4, 4), dtype=np.int64)
        for to in range(4):
            ends = np.full(4, _NEVER)
            ends[to] = 0
            for which, _, solved in _solved(batch, ends):
                costs[which, :, to] = solved.costs[solved.start]
        yield pa.RecordBatch.from_pydict({"key": batch.column("key"), "piece": batch.column("piece"),
                                          "costs": pa.array(list(costs.reshape(-1, 16)), pa.list_(pa.int64()))})


def _exits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state in which a piece ends for each state before it."""
    for batch in batches:
        exits = np.zeros((len(batch), 4), dtype=np.int64)
        for which, known, solved in _solved(batch):
            for entry in range(4):
                exits[which, entry] = solved.follow(np.full(len(known), entry))[1]
        yield pa.RecordBatch.from_pydict({"key": batch.column("key"), "piece": batch.column("piece"),
                                          "exits": pa.array(list(exits), pa.list_(pa.int64()))})


def _left_to_pay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From pieces of each conversation, last one first: what is left to pay after each; null for the last."""
    now, left = object(), None
    for batch in batches:
        out = []
        for key, costs in zip(batch.column("key").to_pylist(), batch.column("costs").to_pylist()):
            if key != now:
                now, left = key, None
            out.append(left)
            left = (np.array(costs).reshape(4, 4) + (_LAST if left is None else left)).min(axis=1)
        yield pa.RecordBatch.from_pydict({"piece": batch.column("piece"), "after": pa.array(out, pa.list_(pa.int64()))})


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From pieces of each conversation in order: the state before each."""
    now, entry = object(), NOTHING
    for batch in batches:
        out = []
        for key, exits in zip(batch.column("key").to_pylist(), batch.column("exits").to_pylist()):
            if key != now:
                now, entry = key, NOTHING
            out.append(entry)
            entry = exits[entry]
        yield pa.RecordBatch.from_pydict({"piece": batch.column("piece"), "entry": pa.array(out, pa.int64())})


def _repair(audit: np.ndarray, entry: int, roles: list[str], texts: list[str]) -> tuple[list[str], list[str]]:
    new_roles, new_texts, turn, state = [], [], 0, entry
    for edit in audit:
        if edit == 2:
            new_roles.append(roles[turn])
            new_texts.append(texts[turn])
            state = _INITIALS[roles[turn][:1]]
        elif edit:
            state = _NEXT[state]
            new_roles.append("user" if state == USER else "assistant")
            new_texts.append("" if edit == 1 else texts[turn])
        turn += edit != 1
    return new_roles, new_texts


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces with the edits that repair them."""
    for batch in batches:
        for which, known, solved in _solved(batch):
            part = batch.slice(which.start, which.stop - which.start)
            entry = np.array(part.column("entry").to_pylist())
            audits, _ = solved.follow(entry)
            rows = []
            for (roles, texts, faults, initials), audit, state in zip(known, audits, entry):
                pair = initials[:-1] * 4 + initials[1:]
                legal = np.isin(pair, [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER])
                rows.append((roles[0], roles[-1], *(int((faults == k).sum()) for k in (1, 2, 3)), int((~legal).sum()),
                             "".join(map(EDITS.__getitem__, audit)), *_repair(audit, state, roles, texts)))
            first_role, last_role, blank, duplicate, truncated, illegal, letters, new_roles, new_texts = zip(*rows)
            yield pa.RecordBatch.from_pydict({
                **{c: part.column(c) for c in ("key", "piece", "whole", "first_turn", "last_turn", "n_turns")},
                "first_role": pa.array(first_role, pa.string()), "last_role": pa.array(last_role, pa.string()),
                "blank": pa.array(blank), "duplicate": pa.array(duplicate), "truncated": pa.array(truncated),
                "illegal": pa.array(illegal), "cost": pa.array(solved.costs[solved.start, entry]),
                "audit": pa.array(letters, pa.string()), "new_roles": pa.array(new_roles, pa.list_(pa.string())),
                "new_texts": pa.array(new_texts, pa.list_(pa.string()))})


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From audited pieces in order: one row for each conversation."""
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    keys = None

    def pieces() -> Iterator[dict]:
        nonlocal keys
        for batch in batches:
            keys = batch.schema.field("key").type
            for first in range(0, len(batch), 256):
                yield from batch.slice(first, 256).to_pylist()

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        key, *columns = zip(*rows)
        kinds = [pa.int64()] * 6 + [pa.string()] * 2
        return pa.RecordBatch.from_pydict({"key": pa.array(key, keys), **{
            n: pa.array(c, kind) for n, c, kind in zip(names, columns, kinds)}})

    ready = []
    for key, own in groupby(pieces(), key=lambda p: p["key"]):
        digest, begun, audits = hashlib.sha256(), False, []
        counts, cost, distinct, low, high, role = np.zeros(4, dtype=np.int64), None, 0, None, None, None
        for p in own:
            counts += [p["blank"], p["duplicate"], p["truncated"], p["illegal"]]
            counts[3] += role is not None and role[:1] + p["first_role"][:1] not in ("su", "ua", "au")
            role, cost = p["last_role"], p["cost"] if cost is None else cost
            distinct += p["n_turns"] - (high is not None and high == p["first_turn"])
            low = p["first_turn"] if low is None else low
            high = high if p["last_turn"] is None else p["last_turn"]
            audits.append(p["audit"])
            if p["new_roles"]:
                lines = "\n".join(f"{r}:{t}" for r, t in zip(p["new_roles"], p["new_texts"]))
                digest.update(("\n" * begun + lines).encode())
                begun = True
        gaps = 0 if low is None else high - low + 1 - distinct
        ready.append((key, gaps, *counts.tolist(), cost, "".join(audits), digest.hexdigest()))
        if len(ready) == 4096:
            yield batch_of(ready)
            ready = []
    if ready:
        yield batch_of(ready)


def _audited(turns: DataFrame, key: str, turn: str, role: str, text: str, most_turns: int) -> DataFrame:
    """All pieces with their edits (columns key and AUDITED)."""
    spark = turns.sparkSession

    def written(frame: DataFrame, name: str) -> DataFrame:
        table = work_path(spark, name)
        frame.write.parquet(table)
        return spark.read.parquet(table)

    plain = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    kind = turns.schema[key].dataType.simpleString()
    pieces = written(_pieces(turns.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"),
                                          plain(role).alias("role"), plain(text).alias("text")), most_turns), "turn-pieces")
    places = Window.partitionBy("key", "mark")
    again = (pieces.where("NOT whole").select("key", "piece", F.posexplode("prints").alias("turn", "mark")).where("mark IS NOT NULL")
             .withColumn("first", F.min("piece").over(places)).where("piece > first")
             .groupBy("piece").agg(F.collect_list("turn").alias("again")))
    opened = written(pieces.where("NOT whole").drop("prints").join(again, "piece", "left"), "open-pieces")
    nothing = F.lit(None).cast("array<bigint>").alias("after")
    after = (opened.select("key", "piece", "roles", "texts", "again", nothing)
             .mapInArrow(_between_states, f"key {kind}, piece long, costs array<long>")
             .repartition("key").sortWithinPartitions("key", F.desc("piece"))
             .mapInArrow(_left_to_pay, "piece long, after array<long>"))
    priced = written(opened.join(after, "piece"), "priced-pieces")
    entries = (priced.select("key", "piece", "roles", "texts", "again", "after")
               .mapInArrow(_exits, f"key {kind}, piece long, exits array<long>")
               .repartition("key").sortWithinPartitions("key", "piece").mapInArrow(_entries, "piece long, entry long"))
    ready = pieces.where("whole").drop("prints").withColumns(
        {"again": F.lit(None).cast("array<int>"), "after": nothing, "entry": F.lit(NOTHING).cast("long")})
    return ready.unionByName(priced.join(entries, "piece")).mapInArrow(_audit, f"key {kind}, {AUDITED}")


def repair_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                         most_turns: int = PIECE_TURNS) -> DataFrame:
    """The turns of the repaired conversations: key, `piece` and `place` (their order), role and text.

    Turns are taken in the order of their numbers, nulls first, equal numbers by
    role and text.  Blank turns and repeated ones (same role and text earlier in
    the conversation) always go.  A null role or text counts as one space; turns
    without a key form one conversation.  Conversations of which nothing is left
    have no rows.  Other columns are left out.
    """
    audited = _audited(turns, key, turn, role, text, most_turns)
    rows = F.posexplode(F.arrays_zip("new_roles", "new_texts")).alias("place", "new")
    return audited.select("key", "piece", rows).select(
        F.col("key").alias(key), "piece", "place", F.col("new.new_roles").alias(role), F.col("new.new_texts").alias(text))


def conversation_reports(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                         most_turns: int = PIECE_TURNS) -> DataFrame:
    """One row for each conversation: what is wrong with it and how it is repaired.

    Columns: key, `gaps` (turn numbers missing between the least and the
    greatest), `blank`, `duplicate` and `truncated` (turns by their first fault),
    `illegal` (neighbours whose roles may not follow each other), `cost` and
    `audit` of the cheapest repair, and `repaired_sha256`, a digest of the
    repaired turns as lines `role:text`.  Odd rows are treated as in
    `repair_conversations`.
    """
    audited = _audited(turns, key, turn, role, text, most_turns)
    table = work_path(turns.sparkSession, "audited-pieces")
    audited.write.parquet(table)
    audited = turns.sparkSession.read.parquet(table)
    schema = f"key {turns.schema[key].dataType.simpleString()}, {REPORT}"
    parts = audited.where("NOT whole").repartition("key").sortWithinPartitions("key", "piece")
    return (audited.where("whole").mapInArrow(_report, schema).union(parts.mapInArrow(_report, schema))
            .withColumnRenamed("key", key))
