"""Repair the turns of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn and then user and
assistant turns in alternation.  The edits are written down as an audit, a letter
each: K keeps a turn (free), R gives it the role user or assistant (1), D deletes it
(2) and I inserts an empty turn (5).  A turn that stays although it breaks off costs
5 more; blank and repeated turns can't stay.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shoal.llm.common import keep
from shoal.session import ship_package

REROLE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
_BLANK = "\x20\x09\x0a\x0b\x0c\x0d"

# States of a repaired conversation by its last turn: none yet, s, u, a.  For each, the
# states that a kept turn of some initial leads to, and the one after a user or
# assistant turn, whichever is due.
_KEPT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_DUE = (2, 2, 3, 2)
_ENDS = (0, 3)

AUDIT_SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, "
                "illegal long, cost long, audit string")
REPAIRED_SCHEMA = "conv_id long, place long, role string, text string"


def _moves(turns: str, at: int, state: int) -> Iterator[tuple[str, int, tuple[int, int]]]:
    """(letter, cost, where it leads) for every edit after the first ``at`` turns."""
    if at < len(turns):
        yield "D", DELETE, (at + 1, state)
        turn = turns[at]
        if turn != "-":
            more = BROKEN_OFF if turn.isupper() else 0
            if turn.lower() in _KEPT[state]:
                yield "K", more, (at + 1, _KEPT[state][turn.lower()])
            yield "R", REROLE + more, (at + 1, _DUE[state])
    yield "I", INSERT, (at, _DUE[state])


def _arrivals(turns: str, at: int, state: int) -> Iterator[tuple[int, tuple[int, int]]]:
    """(cost, where from) for every edit that leads to a point."""
    for before in range(max(0, at - 1), at + 1):
        for earlier in range(len(_KEPT)):
            for _, cost, to in _moves(turns, before, earlier):
                if to == (at, state):
                    yield cost, (before, earlier)


@lru_cache(4096)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair; of equally cheap ones, the least audit.

    ``turns`` has a letter per turn: the initial of its role (x: neither s, u nor a), as
    a capital if the text breaks off, or - if the turn can't stay.

    Points of the lattice are (turns read, state).  One search starts at the beginning,
    one at the ends, and the cheaper one goes on until no undiscovered way can be as
    cheap as the best.  Every point of every cheapest way is then settled by one of them,
    so the least audit can be read off by walking along those points.  Memory grows with
    the number of turns, as no audits are kept at the points.
    """
    best, settled = float("inf"), ({}, {})
    reached = ({(0, 0): 0}, {(len(turns), s): 0 for s in _ENDS})
    # Equal costs settle in order of position, so that free moves are always followed.
    heaps = ([(0, 0, (0, 0))], [(0, -len(turns), p) for p in reached[1]])
    while all(heaps) and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, _, point = heapq.heappop(heaps[side])
        if point in settled[side]:
            continue
        settled[side][point] = cost
        if point in reached[1 - side]:
            best = min(best, cost + reached[1 - side][point])
        steps = _arrivals(turns, *point) if side else (m[1:] for m in _moves(turns, *point))
        for step, to in steps:
            if cost + step < reached[side].get(to, float("inf")):
                reached[side][to] = cost + step
                heapq.heappush(heaps[side], (cost + step, -to[0] if side else to[0], to))

    ahead, back = settled[0], settled[1] | {(len(turns), s): 0 for s in _ENDS}
    leads: set[tuple[int, int]] = set()  # settled from the beginning, on a cheapest way

    def cheapest(point: tuple[int, int], cost: int) -> bool:
        return cost + back.get(point, float("inf")) == best or (
            point in leads and ahead[point] == cost)

    for point in reversed(ahead):
        if cheapest(point, ahead[point]) or any(
                cheapest(to, ahead[point] + step) for _, step, to in _moves(turns, *point)):
            leads.add(point)
    audit, point, cost = [], (0, 0), 0
    while cost < best or point[0] < len(turns):
        letter, step, point = min(m for m in _moves(turns, *point) if cheapest(m[2], cost + m[1]))
        audit.append(letter)
        cost += step
    return cost, "".join(audit)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType],
             size: int) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, t) for column, t in zip(zip(*part), types)], names)


def _audit(conv_id: int | None, turns: Iterator[tuple]) -> tuple:
    """The row of ``AUDIT_SCHEMA`` for the turns of a conversation, in order."""
    seen, letters, numbers = set(), bytearray(), [None, None, 0]
    counts, illegal, last = {"blank": 0, "duplicate": 0, "truncated": 0}, 0, None
    for _, turn, role, text, _ in turns:
        if turn is not None and turn != numbers[1]:
            numbers = [turn if numbers[0] is None else numbers[0], turn, numbers[2] + 1]
        initial = role[:1]
        illegal += last is not None and last + initial not in ("su", "ua", "au")
        last = initial
        raw = text.encode("utf-8", "surrogatepass")
        key = xxh3_128_digest(b"%d:%b%b" % (len(role), role.encode("utf-8", "surrogatepass"), raw))
        end = text.rstrip(_BLANK)[-1:]
        fault = "blank" if not end else "duplicate" if key in seen else \
            "truncated" if end not in ".!?" else None
        seen.add(key)
        letter = initial if initial in ("s", "u", "a") else "x"
        if fault:
            counts[fault] += 1
            letter = letter.upper() if fault == "truncated" else "-"
        letters += letter.encode()
    gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers[2] else 0
    return conv_id, gaps, *counts.values(), illegal, *cheapest_edits(letters.decode())


def _edited(conv_id: int | None, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Apply an audit, which is the first row, to the turns after it."""
    place, last = 0, ""
    for letter in next(rows)[4]:
        role, text = (None, "") if letter == "I" else next(rows)[2:4]
        if letter != "D":
            if letter != "K":
                role = "assistant" if last == "u" else "user"
            yield conv_id, place, role, text
            place, last = place + 1, role[:1]


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the faults of conversations and repair them.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  The turns of
    a conversation are taken by number, those without one first, then by role and text.
    Nulls in role and text count as empty; turns without a conv_id are a conversation.

    Returns two tables.  One has a row per conversation: missing turn numbers (gaps),
    turns whose first fault is to be blank, a duplicate of an earlier one or truncated,
    illegal neighbours, and the cost and audit of the cheapest repair.  The other has the
    repaired turns (conv_id, place, role, text), those of a conversation together and in
    order; a conversation of which nothing stays has none.  No turns, no rows.

    A conversation's turns pass through one task, since its repair depends on all of
    them.  The task reads them as a stream and holds a letter and a digest of each, never
    the texts.
    """
    def stream(function, schema: str, size: int):
        names, kinds = zip(*(c.split() for c in schema.split(", ")))
        types = [{"long": pa.int64(), "string": pa.string()}[k] for k in kinds]

        def run(batches):
            rows = (r for key, group in groupby(_rows(batches), itemgetter(0))
                    for r in function(key, group))
            return _batches(rows, names, types, size)
        return run

    def ordered(rows: DataFrame) -> DataFrame:
        order = ["conv_id", F.col("audit").desc_nulls_last(), F.col("turn").asc_nulls_first(), "role", "text"]
        return rows.repartition("conv_id").sortWithinPartitions(*order)

    ship_package(turns.sparkSession)
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                         F.lit(None).cast("string").alias("audit"))
    audits = keep(ordered(turns).mapInArrow(
        stream(lambda *group: [_audit(*group)], AUDIT_SCHEMA, 1000), AUDIT_SCHEMA), "audits")
    nothing = F.lit(None)
    first = audits.select("conv_id", nothing.cast("long").alias("turn"), nothing.cast("string").alias("role"),
                          nothing.cast("string").alias("text"), "audit")
    repaired = ordered(first.union(turns)).mapInArrow(
        stream(_edited, REPAIRED_SCHEMA, 100), REPAIRED_SCHEMA)
    return audits, repaired
