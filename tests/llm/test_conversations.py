"""Cheapest repairs of short conversations against all sequences of edits."""

from __future__ import annotations

import re
from itertools import product

from corvid.llm import conversations


def all_edits(kinds, inserts):
    """``(cost, audit, roles)`` of every way to edit the rows with at most ``inserts`` insertions."""
    if inserts:
        for cost, audit, roles in all_edits(kinds, inserts - 1):
            for role in "ua":
                yield cost + 2, "I" + audit, role + roles
    if not kinds:
        yield 0, "", ""
        return
    kind, rest = kinds[0], [*all_edits(kinds[1:], inserts)]
    for cost, audit, roles in rest:
        yield cost + 3, "D" + audit, roles
        if kind not in "bd":
            yield cost + kind.isupper(), "K" + audit, kind.lower() + roles
            for role in "ua":
                yield cost + 2 + kind.isupper(), "R" + audit, role + roles


def test_repairs_are_the_cheapest_of_all():
    for size in range(4):
        for kinds in map("".join, product("bsuaoSA", repeat=size)):
            wanted = min((c, e) for c, e, roles in all_edits(kinds, 2) if re.fullmatch("(s?(ua)+)?", roles))
            cost, edits = conversations.cheapest([conversations.parse(kinds)]) if kinds else (0, "")
            assert (cost, edits.translate(str.maketrans("JS", "IR"))) == wanted, kinds


def test_repaired_turns(spark):
    # Made-up turns: a repeated question, an answer without a role, and nulls.
    rows = [
        (1, 0, "user", "Why?"), (1, 1, "user", "Why?"), (1, 2, None, "Because"), (1, 5, "user", None),
        (None, None, "user", "Hello."), (None, None, "assistant", "Yes."), (2, 0, None, None),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS part", "'x' AS same")
    found = conversations.repair(table)
    report = {r.conv_id: r[1:] for r in found.report.collect()}
    assert report[1][:4] == (2, 1, 1, 1) and report[1][5:] == (9, "KDRD") and report[2] == (0, 1, 0, 0, 0, 3, "D")
    turns = {(r.conv_id, r.position): (r.role, r.text) for r in found.turns().collect()}
    assert turns[1, 0] == ("user", "Why?") and turns[1, 1] == ("assistant", "Because")
    assert conversations.repair(table.where("false")).report.count() == 0
