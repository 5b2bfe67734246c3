"""Repair of conversations whose turns are lost, doubled, cut short or given to the wrong speaker.

A sound conversation is an optional system turn followed by pairs of a user and an assistant
turn.  Repair aligns the turns with this alternating string at every feasible length, as
Wagner and Fischer align two strings: a turn is kept, given to the other speaker or deleted,
and missing turns are inserted.  Each shorter string is the end of every longer one, so one
table of costs serves all lengths.  A quick repair gives a first cost; only cells that could
still cost as little are filled (Ukkonen's band).  Of the cheapest repairs, the one whose
audit - the initials of its edits - comes first in ASCII order is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
_BLANKS = " \t\n\v\f\r"
_FAR = 1 << 29
_ROLES = ("user", "assistant")  # by the parity of the turns still to come
_LEGAL = {"su", "ua", "au"}
_COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")
_TURN = T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
_REPAIR = T.StructType([*(T.StructField(name, T.LongType()) for name in _COUNTS),
                        T.StructField("audit", T.StringType()), T.StructField("repaired", T.ArrayType(_TURN))])


def faults(turns: list[tuple[str, str]]) -> str:
    """The first fault of each turn: blank, duplicate or truncated (b, d, t), else a dash."""
    seen, found = set(), []
    for turn in turns:
        said = turn[1].strip(_BLANKS)
        found.append("b" if not said else "d" if turn in seen else "-" if said[-1] in ".!?" else "t")
        seen.add(turn)
    return "".join(found)


def _quick_cost(initials: str, faulty: str) -> int:
    """Cost of a simple repair: insert what is missing before each turn, change unknown speakers."""
    cost, expected = 0, "u"
    for initial, fault in zip(initials, faulty):
        if fault in "bd":
            cost += DELETE
            continue
        cost += TRUNCATED * (fault == "t")
        if initial not in "ua":
            cost, initial = cost + REROLE, expected
        cost += INSERT * (initial != expected)
        expected = "a" if initial == "u" else "u"
    return cost + INSERT * (expected == "a")


@lru_cache(maxsize=1 << 16)
def cheapest_audit(initials: str, faulty: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of turns with these role initials and faults.

    The audit holds K (keep), R (change the speaker), D (delete) and I (insert) in order.
    """
    number = len(initials)
    lost = np.array([fault in "bd" for fault in faulty], dtype=bool)
    cut = np.array([fault == "t" for fault in faulty], dtype=bool)
    # Whatever the repair, lost turns cost a deletion and truncated ones at least their mark; each
    # turn that the string has more or less than the others costs 2 on top.  A system turn that is
    # kept has no place in the string, which may then be one turn shorter.
    spare = _quick_cost(initials, faulty) - DELETE * int(lost.sum()) - TRUNCATED * int(cut.sum())
    band = spare // 2
    left = np.append(np.cumsum(~lost[::-1])[::-1], 0)  # turns that may stay, from each turn on
    first = np.maximum(left - band - 1, 0)
    width = left + band + 1 - first

    def row(costs: np.ndarray, start: int, k: int) -> np.ndarray:
        """Part of a row of costs that starts at ``start``, in the band of turn ``k``."""
        aligned = np.full(width[k], _FAR, dtype=np.int64)
        low, high = max(start, first[k]), min(start + len(costs), first[k] + width[k])
        if low < high:
            aligned[low - first[k]:high - first[k]] = costs[low - start:high - start]
        return aligned

    # plain[k][c - first[k]]: least cost of turning the turns from k on into the last c of the string;
    # opened: the same with a system turn before them.
    plain = [INSERT * np.arange(first[number], first[number] + width[number])]
    opened = [np.full(width[number], _FAR, dtype=np.int64)]
    for k in range(number - 1, -1, -1):
        length = np.arange(first[k], first[k] + width[k])
        least = row(plain[-1], first[k + 1], k) + DELETE
        with_system = row(opened[-1], first[k + 1], k) + DELETE
        if not lost[k]:
            mark = TRUNCATED * int(cut[k])
            change = np.where(length % 2 == 0, REROLE * (initials[k] != "u"), REROLE * (initials[k] != "a"))
            least = np.minimum(least, row(plain[-1], first[k + 1] + 1, k) + change + mark)
            if initials[k] == "s":
                with_system = np.minimum(with_system, row(plain[-1], first[k + 1], k) + mark)
        plain.append(np.minimum.accumulate(least - INSERT * length) + INSERT * length)
        opened.append(with_system)
    plain.reverse()
    opened.reverse()

    lengths = np.arange(first[0], first[0] + width[0])
    ends = [(int(costs[c - first[0]]), int(c), system) for system, costs in ((False, plain[0]), (True, opened[0]))
            for c in lengths[lengths % 2 == 0] if c or not system]
    best = min(cost for cost, _, _ in ends)

    def at(table: list[np.ndarray], k: int, c: int) -> int:
        return int(table[k][c - first[k]]) if 0 <= c - first[k] < width[k] else _FAR

    def audit(c: int, system: bool) -> str:
        """The cheapest edits to one length, each the least letter that keeps the cost."""
        edits, k = [], 0
        while k < number or c:
            table = opened if system else plain
            cost = at(table, k, c)
            if k < number and at(table, k + 1, c) + DELETE == cost:
                edits.append("D")
                k += 1
            elif system:
                edits.append("K")
                k, system = k + 1, False
            elif c and at(plain, k, c - 1) + INSERT == cost:
                edits.append("I")
                c -= 1
            else:
                edits.append("K" if initials[k] == _ROLES[c % 2][0] else "R")
                k, c = k + 1, c - 1
        return "".join(edits)

    return best, min(audit(c, system) for cost, c, system in ends if cost == best)


def repaired_turns(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits of an audit."""
    rows, given = [], iter(turns)
    length = sum(edit != "D" for edit in audit)
    for edit in audit:
        turn = None if edit == "I" else next(given)
        if edit == "D":
            continue
        role = _ROLES[(length - len(rows)) % 2]
        rows.append(turn if edit == "K" else (role, turn[1] if turn else ""))
    return rows


def repair(turns: list[tuple[str, str]]) -> dict:
    """Counts of faults, the cheapest repair with its audit, and the repaired turns."""
    faulty = faults(turns)
    initials = "".join(role[:1] or " " for role, _ in turns)
    cost, audit = cheapest_audit(initials, faulty)
    return {"blank": faulty.count("b"), "duplicate": faulty.count("d"), "truncated": faulty.count("t"),
            "illegal": sum(a + b not in _LEGAL for a, b in zip(initials, initials[1:])), "cost": cost, "audit": audit,
            "repaired": [{"role": role, "text": text} for role, text in repaired_turns(turns, audit)]}


@F.arrow_udf(_REPAIR)
def _repairs(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for roles, texts in batches:
        yield pa.array([repair(list(zip(role.as_py(), text.as_py()))) for role, text in zip(roles, texts)],
                       to_arrow_type(_REPAIR))


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Check and repair every conversation of a table with conv_id, turn, role and text.

    Returns one row per conv_id: gaps (turn numbers missing between the first and the last),
    the counts blank, duplicate, truncated and illegal (neighbours that may not follow each
    other), the cost and audit of the cheapest repair, and the array ``repaired`` of role and
    text.  A null role or text counts as one space.  Turns without a number come first; turns
    with the same number are ordered by role and text.  Null conv_ids form one conversation.
    Other columns are not read.  A conversation is repaired as a whole, as one text would be.
    """
    turn = F.struct("turn", *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    numbers = F.array_distinct(F.array_compact(F.col("turns.turn")))
    gaps = F.array_max(numbers) - F.array_min(numbers) + F.lit(1) - F.size(numbers)
    return whole.select("conv_id", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
                        _repairs(F.col("turns.role"), F.col("turns.text")).alias("of")).select(
        "conv_id", "gaps", "of.*")
