"""Mended conversations against a search over all edits; all turns are made up for the test."""

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from seqlake.llm import turn_repair

FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def mended_by_force(rows):
    """The cheapest edits, ties by their letters, found by trying all in order of cost and letters."""
    seen, faults = set(), []
    for role, text in rows:
        if not re.search(r"[^ \t-\r]", text):
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append(None if re.search(r"[.!?][ \t-\r]*\Z", text) else "truncated")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, lines = heapq.heappop(queue)
        if at == len(rows) and last in ("", "a"):
            break
        if (at, last) in done:
            continue
        done.add((at, last))
        then = FOLLOWS[last]
        heapq.heappush(queue, (cost + 3, audit + "I", at, then, (*lines, NAMES[then] + ":")))
        if at < len(rows):
            (role, text), fault = rows[at], faults[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, last, lines))
            if fault not in ("blank", "duplicate"):
                more = 3 if fault else 0
                heapq.heappush(queue, (cost + 3 + more, audit + "R", at + 1, then, (*lines, f"{NAMES[then]}:{text}")))
                if role[:1] == then or (role[:1], last) == ("s", ""):
                    heapq.heappush(queue, (cost + more, audit + "K", at + 1, role[:1], (*lines, f"{role}:{text}")))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = [faults.count(name) for name in ("blank", "duplicate", "truncated")]
    return (*counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def found(report):
    return {row.conv_id: (row.blank, row.duplicate, row.truncated, row.illegal, row.cost, row.audit, row.repaired_sha256) for row in report.collect()}


@pytest.mark.parametrize("bits", [12, 2])
def test_equal_to_trying_all_edits(spark, monkeypatch, bits):
    monkeypatch.setattr(turn_repair, "SEGMENT_BITS", bits)  # 2: segments of at most four turns
    rng = random.Random(bits)
    texts = ["One.", "Two!", "Three", "", " \t", "Vier?  ", "no end\n", "é."]
    talks = {i: [(rng.choice(["system", "user", "assistant", "user", "assistant", "tool", "", "u"]), rng.choice(texts) + rng.choice(["", "", str(k), f"{k}."])) for k in range(rng.randint(1, 14))] for i in range(150)}
    talks[200] = [(("user", "assistant")[k % 2], f"{k}.") for k in range(70)]
    rows = [(i, k, role, text) for i, talk in talks.items() for k, (role, text) in enumerate(talk)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert found(turn_repair.report(table)) == {i: mended_by_force(talk) for i, talk in talks.items()}


def test_odd_rows(spark):
    rows = [(1, None, "user", "A."), (1, 1, None, None), (1, 5, "assistant", "B."), (2, None, None, None), (None, 3, "user", "C."), (None, 3, "user", "C."), (3, 0, "user", "long " * 100_000 + ".")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns({"place": F.lit("p"), "code": F.lit(1)})
    report = turn_repair.report(table)
    assert {row.conv_id: (row.gaps, row.audit) for row in report.collect()} == {1: (3, "KDK"), 2: (0, "D"), None: (0, "KDI"), 3: (0, "KI")}
    assert turn_repair.report(table.limit(0)).count() == 0


def test_mended_turns_follow_each_other(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "assistant", "Hello."), (1, 2, "assistant", "Again."), (1, 3, "user", "")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    kept = turn_repair.mended(turn_repair.edit_turns(table)).where("edit != 'D'").orderBy("place", "step").collect()
    assert [(row.edit, row.role, row.text) for row in kept] == [("K", "system", "Be brief."), ("R", "user", "Hello."), ("K", "assistant", "Again.")]
