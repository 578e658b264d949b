"""Conversation repair against a best-first search and plain Python, on made-up turns."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from tablebridge.llm import conversations, turn_edits

WHITE = " \t\n\x0b\x0c\r"
AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(turns):
    """Cost and letters by taking the least (cost, letters) first; turns are (initial, fault)."""
    waiting, seen = [(0, "", 0, "")], set()
    while True:
        cost, letters, i, last = heapq.heappop(waiting)
        if i == len(turns) and last in ("", "a"):
            return cost, letters
        if (i, last) in seen:
            continue
        seen.add((i, last))
        steps = [("I", 5, i, r) for r in "ua"]
        if i < len(turns):
            role, fault = turns[i]
            waiting_cost = 5 * (fault == "truncated")
            heapq.heappush(waiting, (cost + 2, letters + "D", i + 1, last))
            if fault not in ("blank", "duplicate"):
                steps += [("K", waiting_cost, i + 1, role)] + [("R", waiting_cost + 1, i + 1, r) for r in "ua"]
        for letter, price, at, role in steps:
            if (last, role) in AFTER:
                heapq.heappush(waiting, (cost + price, letters + letter, at, role))


def expected(rows):
    groups, out = defaultdict(list), {}
    for conv, turn, role, text, *_ in rows:
        groups[conv].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    for conv, turns in groups.items():
        turns.sort(key=lambda t: (*t[:3], hashlib.sha256(t[3].encode()).hexdigest()))
        seen, faults = set(), []
        for _, _, role, text in turns:
            end = text.strip(WHITE)[-1:]
            faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
            seen.add((role, text))
        cost, audit = cheapest([(t[2][:1], f) for t, f in zip(turns, faults)])
        numbers, lines, i, last = {t[1] for t in turns if t[0]}, [], 0, ""
        for letter in audit:
            role, text = ("", "") if letter == "I" else turns[i][2:]
            i += letter != "I"
            if letter in "IR":
                role = "assistant" if last == "u" else "user"
            if letter != "D":
                lines.append(f"{role}:{text}")
                last = role[0]
        roles = [t[2][:1] for t in turns]
        out[conv] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                     *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
                     sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit,
                     hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return out


@pytest.fixture(scope="module")
def turns():
    rnd = random.Random(6)
    texts = ["Yes.", "No!", "Why?", "It breaks off", "", " \n", None, "é. ", "中文", "A\nlonger one.\t"]
    rows = [(None, None, None, None, 1, "x"), (-5, 3, "assistant", "Yes.", 1, "x")]
    for conv in range(150):
        for turn in range(rnd.choice([1, 3, 8, 8, 40])):
            role = rnd.choice([("user", "assistant")[turn % 2]] * 6 + ["system", "user", "", None, "tool"])
            row = (conv, rnd.choice([turn] * 9 + [None, turn + 2]), role, rnd.choice(texts) if rnd.random() < 0.4 else f"Turn {rnd.random()}.", 1, "x")
            rows += [row] * rnd.choice([1] * 9 + [2])
    # One conversation holds most turns.
    return rows + [(500, t, ("user", "assistant")[rnd.random() < 0.5], f"{t % 900}.", 1, "x") for t in range(3000)]


def test_report_and_turns(spark, turns):
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, run int, position string")
    want = expected(turns)
    got = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(table).collect()}
    assert got == want
    lines = defaultdict(list)
    for r in conversations.repair(table).orderBy("place").collect():
        assert r.place == len(lines[r.conv_id])
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    for conv, row in want.items():
        assert hashlib.sha256("\n".join(lines[conv]).encode()).hexdigest() == row[-1]
        assert re.fullmatch("(s?(ua)+)?", "".join(x[0] for x in lines[conv]))
    assert conversations.repair_report(table.limit(0)).count() == 0


def test_runs_of_any_length_give_the_same_edits():
    rnd = random.Random(7)
    for _ in range(1500):
        turns = "".join(rnd.choice(rnd.choice(["suaSUA-_x", "ua", "uax"])) for _ in range(rnd.randrange(14)))
        faults = [(t.lower(), "truncated" if t in "SUA_" else "blank" if t == "x" else None) for t in turns]
        size = rnd.choice([1, 3, 5, 20])
        assert turn_edits.joined([turn_edits.runs(turns[i:i + size], i == 0) for i in range(0, len(turns), size)]) == cheapest(faults)
