import heapq
import random
import re
from itertools import product

import pytest

from plaguecast.llm.conversations import cheapest_audit, repair, repaired_conversations


def _by_search(initials: str, faulty: str) -> tuple[int, str]:
    """Cheapest (cost, audit) by trying edits in order of cost, then of the audit so far."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, k, made = heapq.heappop(heap)
        if k == len(initials) and re.fullmatch("(s?(ua)+)?", made):
            return cost, audit
        state = k, made
        if state in done or len(made) > len(initials) + 3 or not re.fullmatch("(s?(ua)*u?)?", made):
            continue
        done.add(state)
        for role in "ua":
            heapq.heappush(heap, (cost + 2, audit + "I", k, made + role))
        if k < len(initials):
            heapq.heappush(heap, (cost + 3, audit + "D", k + 1, made))
            if faulty[k] not in "bd":
                mark = faulty[k] == "t"
                heapq.heappush(heap, (cost + mark, audit + "K", k + 1, made + initials[k]))
                for role in "ua":
                    heapq.heappush(heap, (cost + 2 + mark, audit + "R", k + 1, made + role))
    raise AssertionError("no repair")


def test_cheapest_repairs_against_a_search_of_all_edits():
    draw = random.Random(11)
    for _ in range(1500):
        size = draw.randint(0, 7)
        initials = "".join(draw.choices("uuaas x", k=size))
        faulty = "".join(draw.choices("-----ttbd", k=size))
        assert cheapest_audit(initials, faulty) == _by_search(initials, faulty), (initials, faulty)


def test_every_short_repair_around_a_system_turn():
    for size in range(5):
        for initials, faulty in product(product("uas", repeat=size), product("-t", repeat=size)):
            turns = "".join(initials), "".join(faulty)
            assert cheapest_audit(*turns) == _by_search(*turns), turns


def test_a_very_long_conversation():
    # Made-up turns: thousands of pairs with one lost answer.
    turns = [(("user", "assistant")[k % 2], f"Turn {k}.") for k in range(6000)]
    found = repair(turns[:3001] + turns[3002:])
    assert (found["cost"], len(found["audit"]), found["illegal"]) == (2, 6000, 1)
    assert [row["role"] for row in found["repaired"]] == [role for role, _ in turns]


# Made-up chat turns with nulls, equal numbers, repeated rows and an extra column.
_TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
    (2, 5, "assistant", "Fine."), (2, 2, "user", "How are you?"), (2, None, None, None), (2, 5, "assistant", "Fine."),
    (3, 0, "user", "No end"), (4, 7, "tool", ""), (None, 1, "user", "Whose is this?"), (5, None, "user", "\t"),
]
_FOUND = {
    1: (0, 0, 0, 0, 0, 0, "KKK", ["Be brief.", "Hello?", "Hi!"]),
    2: (2, 1, 1, 0, 2, 6, "DKKD", ["How are you?", "Fine."]),
    3: (0, 0, 0, 1, 0, 3, "D", []), 4: (0, 1, 0, 0, 0, 3, "D", []), 5: (0, 1, 0, 0, 0, 3, "D", []),
    None: (0, 0, 0, 0, 0, 2, "KI", ["Whose is this?", ""]),
}


@pytest.mark.parametrize("rows", [_TURNS, []])
def test_repair_of_a_table(spark, rows):
    frame = spark.createDataFrame([(*row, "clash") for row in rows],
                                  "conv_id long, turn int, role string, text string, audit string")
    found = {row.conv_id: (*row[1:8], [turn.text for turn in row.repaired])
             for row in repaired_conversations(frame).collect()}
    assert found == {key: _FOUND[key] for key in {row[0] for row in rows}}
