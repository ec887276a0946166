"""Repairs cost the least, and their letters come first among the cheapest. All turns are made up."""

from __future__ import annotations

import hashlib
import random
from math import inf

import pytest

from gridlens.llm import turn_repair
from gridlens.llm.turn_repair import GOAL, EditLattice, repair_turns, report_repairs

TURNS = "conv_id long, turn long, role string, text string"
FOLLOWS = {"-": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(marks: list[str]) -> tuple[int, str]:
    """The least (cost, letters) over all edits, from the last turn back. Two inserts in a row are enough anywhere."""
    best = {"-": (0, ""), "s": (10, "II"), "u": (5, "I"), "a": (0, "")}
    for mark in reversed(marks):
        fault, initial = mark[0], mark[1:]
        edited = {}
        for state in "-sua":
            options = [(best[state][0] + 2, "D" + best[state][1])]
            for side in FOLLOWS[state] if fault in " t" else "":
                cost, letters = best[side]
                cost += 5 * (fault == "t")
                options += [(cost, "K" + letters)] if initial == side else [(cost + 1, "R" + letters)] if side != "s" else []
            edited[state] = min(options)
        for _ in range(2):
            edited = {q: min([edited[q], *((edited[r][0] + 5, "I" + edited[r][1]) for r in FOLLOWS[q] if r != "s")]) for q in "-sua"}
        best = edited
    return best["-"]


def expected(rows: list[tuple]) -> tuple:
    rows = sorted((r[0] is not None, r[0] or 0, *(" " if x is None else x for x in r[1:])) for r in rows)
    seen, marks = set(), []
    for _, _, role, text in rows:
        ending = text.strip(" \t\n\v\f\r")[-1:]
        marks.append(("b" if not ending else "d" if (role, text) in seen else "t" if ending not in ".!?" else " ") + role[:1])
        seen.add((role, text))
    turns = {turn for known, turn, _, _ in rows if known}
    cost, audit = cheapest(marks)
    state, said, given = "-", [], iter(rows)
    for letter in audit:
        _, _, role, text = (None,) * 4 if letter == "I" else next(given)
        if letter != "D":
            state = role[:1] if letter == "K" else "a" if state == "u" else "u"
            said.append(f"{role if letter == 'K' else {'u': 'user', 'a': 'assistant'}[state]}:{text or ''}")
    pairs = [a[1:] + b[1:] for a, b in zip(marks, marks[1:])]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(sum(m[0] == f for m in marks) for f in "bdt"),
            sum(pair not in ("su", "ua", "au") for pair in pairs), cost, audit, hashlib.sha256("\n".join(said).encode()).hexdigest())


def made_up(rng: random.Random, n: int) -> list[tuple]:
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", None, "Fine. ", *(f"Point {i}." for i in range(n))]
    return [(rng.choice([None, i, i, i, i + 1]), rng.choice(["user", "assistant"] * 4 + ["system", None, "tool", ""]), rng.choice(texts)) for i in range(n)]


def test_lattice_against_all_edits():
    rng = random.Random(5)
    for _ in range(1500):
        marks = [rng.choice("    tbd") + rng.choice(["u", "a", "u", "a", "s", "t", ""]) for _ in range(rng.randint(1, 12))]
        lattice = EditLattice(marks, GOAL)
        letters, state = lattice.trace("-")
        assert (lattice.cost("-"), letters + "I" * turn_repair.MISSING[state]) == cheapest(marks)


def test_states_that_cannot_be_left():
    assert EditLattice([" u", " a"], {"-": inf, "s": 0, "u": inf, "a": inf}).cost("-") == inf


@pytest.mark.parametrize("bits", [1, 6])
def test_reports(spark, monkeypatch, bits):
    monkeypatch.setattr(turn_repair, "BLOCK_BITS", bits)
    rng = random.Random(bits)
    talks = {i: made_up(rng, rng.choice([1, 2, 3, 8, 8, 8, 20])) for i in range(80)} | {100: made_up(rng, 700)}
    rows = [(talk, *row) for talk, turns in talks.items() for row in turns]
    rng.shuffle(rows)
    found = report_repairs(repair_turns(spark.createDataFrame(rows, TURNS).repartition(7)))
    assert {r.conv_id: tuple(r)[1:] for r in found.collect()} == {talk: expected(turns) for talk, turns in talks.items()}


def test_empty_table(spark):
    assert report_repairs(repair_turns(spark.createDataFrame([], TURNS))).count() == 0
