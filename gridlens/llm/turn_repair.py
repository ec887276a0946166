"""Repair of conversations whose turns are blank, repeated, cut off or spoken by the wrong side, at the least cost.

Every turn is kept, given to the other side or deleted, and turns may be inserted, so that an optional system turn
and pairs of user and assistant remain. The edits of a block of turns are the arcs of a lattice. The auction algorithm finds
shortest paths through it: a path grows along the arc that its last node's price allows, or that price rises and the
path shrinks by a node. All arcs on shortest paths are then tight under the final prices, and the first letters in order give the path.

Long conversations are solved in blocks: the costs between the states at both ends of each block are found apart, added up
from the last block back, and serve as prices at the end of each block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import inf

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored

STATES = "-sua"  # the side of the last turn kept: none yet, system, user or assistant
FOLLOWS = {"-": "su", "s": "u", "u": "a", "a": "u"}
REACHES = {"-": "-sua", "s": "sua", "u": "ua", "a": "ua"}
SIDES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5  # costs
MISSING = {"-": 0, "s": 2, "u": 1, "a": 0}  # turns to insert after the last one
BLOCK_BITS = 6
WHITE_SPACE = " \t\n\v\f\r"
END = (-1, "")


class EditLattice:
    """Edits of the turns in ``marks`` (fault, then the role's initial), given what each state costs after them."""

    def __init__(self, marks: list[str], exits: dict[str, float]):
        self.marks, self.exits = marks, exits
        self.open = {q for q in STATES if any(exits[r] < inf for r in REACHES[q])}
        faults = [DELETE if mark[0] != " " else 0 for mark in marks]
        # Every faulty turn still to come costs a deletion at least, so prices may start there.
        self.prices: dict[tuple[int, str], float] = {END: 0}
        least = min(exits.values())
        for i in range(len(marks), -1, -1):
            self.prices.update(((i, q), least) for q in STATES)
            least += faults[i - 1]

    def arcs(self, node: tuple[int, str]) -> Iterator[tuple[str, float, tuple[int, str]]]:
        """Edits that may follow: letter, cost, next node."""
        i, state = node
        if i == len(self.marks):
            if self.exits[state] < inf:
                yield "", self.exits[state], END
            return
        fault, initial = self.marks[i][0], self.marks[i][1:]
        yield "D", DELETE, (i + 1, state)
        for side in FOLLOWS[state]:
            if side not in self.open:
                continue
            if side in SIDES:
                yield "I", INSERT, (i, side)
            if fault in " t":
                extra = CUT_OFF if fault == "t" else 0
                if initial == side:
                    yield "K", extra, (i + 1, side)
                elif side in SIDES:
                    yield "R", extra + REROLE, (i + 1, side)

    def cost(self, state: str) -> float:
        """The least cost from the first turn on, by auction; prices stay for later calls."""
        if state not in self.open:
            return inf
        path, prices = [(0, state)], self.prices
        while path[-1] != END:
            node = path[-1]
            price, following = min(((cost + prices[target], target) for _, cost, target in self.arcs(node)), default=(inf, END))
            if prices[node] < price:
                prices[node] = price
                if len(path) > 1:
                    path.pop()
            elif price == inf:
                break
            else:
                path.append(following)
        return prices[0, state]

    def trace(self, state: str) -> tuple[str, str]:
        """The first of the cheapest edits in order of their letters, and the state after them."""
        self.cost(state)
        leads: dict[tuple[int, str], bool] = {END: True}

        def tight(node: tuple[int, str]) -> list[tuple[str, tuple[int, str]]]:
            return [(letter, target) for letter, cost, target in self.arcs(node) if self.prices[node] == cost + self.prices[target] and reaches_end(target)]

        def reaches_end(node: tuple[int, str]) -> bool:
            if node not in leads:
                leads[node] = bool(tight(node))
            return leads[node]

        node, letters = (0, state), []
        while True:
            letter, target = min(tight(node))
            if target == END:
                return "".join(letters), node[1]
            letters.append(letter)
            node = target


GOAL = {state: INSERT * missing for state, missing in MISSING.items()}


def block_costs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cost between all states at both ends of each block, infinite where there is no way."""
    for rows in batches:
        costs = []
        for marks in rows["marks"]:
            lattices = [EditLattice(list(marks), {q: 0 if q == last else inf for q in STATES}) for last in STATES]
            costs.append([float(lattice.cost(first)) for first in STATES for lattice in lattices])
        yield rows[["conv_id", "block"]].assign(costs=costs)


def prices_behind(blocks: pd.DataFrame) -> pd.DataFrame:
    """What each state at the end of a block costs until the end of its conversation."""
    blocks, prices, found = blocks.sort_values("block", ascending=False), list(GOAL.values()), []
    for costs in blocks["costs"]:
        found.append([float(price) for price in prices])
        prices = [min(costs[4 * i + j] + prices[j] for j in range(4)) for i in range(4)]
    return blocks[["conv_id", "block"]].assign(exits=found)


def trace_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edits and last state of each block for every state before it; empty for states that can't occur."""
    for rows in batches:
        edits, states = [], []
        for marks, exits in zip(rows["marks"], rows["exits"]):
            alone = exits is None
            lattice = EditLattice(list(marks), GOAL if alone else dict(zip(STATES, exits)))
            traces = [lattice.trace(q) if lattice.cost(q) < inf else ("", q) for q in (STATES[:1] if alone else STATES)]
            edits.append([letters for letters, _ in traces])
            states.append("".join(state for _, state in traces))
        yield rows[["conv_id", "block"]].assign(edits=edits, states=states)


def states_before(blocks: pd.DataFrame) -> pd.DataFrame:
    """The state in which each block of a conversation starts, and whether others follow."""
    blocks, state, found = blocks.sort_values("block"), "-", []
    for states in blocks["states"]:
        found.append(state)
        state = states[STATES.index(state)]
    return blocks[["conv_id", "block"]].assign(before=found, followed=[True] * (len(found) - 1) + [False])


def spell_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each edit of the chosen path through every block."""
    for rows in batches:
        found = []
        for conv_id, start, marks, edits, states, before, followed in rows.itertuples(index=False):
            entry = STATES.index(before or "-")
            letters = edits[entry] + ("" if followed else "I" * MISSING[states[entry]])
            state, i = before or "-", 0
            for step, letter in enumerate(letters):
                side = marks[i][1:] if letter == "K" else "u" if FOLLOWS[state] == "su" else FOLLOWS[state]
                role = None if letter == "D" else "" if letter == "K" else SIDES[side]
                found.append((conv_id, start + min(i, len(marks) - 1), step, letter, role, None if letter == "I" else marks[i][0]))
                state = state if letter == "D" else side
                i += letter != "I"
        yield pd.DataFrame(found, columns=["conv_id", "place", "step", "edit", "new_role", "fault"])


def repair_turns(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``turns`` (conv_id, turn, role, text), one row for each.

    conv_id, place (order), step (order at one place), edit (K keep, R other role, D delete, I insert), turn, role and text as
    given, new_role (null if deleted), fault. Turns are taken by number, null first, then by role and text. The first
    fault that holds counts: b blank, d said before in the same role, t without a mark at its end. Null roles and texts become one space.
    """
    filled = [F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")]
    order = ["conv_id", "turn", "role", "text"]
    # Partitions hold ranges in order, so this id numbers the turns of all conversations in order.
    rows = stored(turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *filled)
                  .repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()))
    last_character = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    said = rows.select("conv_id", "place", "role", F.md5("text").alias("said"), last_character.alias("last_character"))
    first = said.groupBy("conv_id", "role", "said").agg(F.min("place").alias("first"))
    fault = (F.when(F.col("last_character") == "", "b").when(F.col("place") > F.col("first"), "d")
             .when(~F.col("last_character").isin(".", "!", "?"), "t").otherwise(" "))
    mark = F.struct("place", F.concat(fault, F.substring("role", 1, 1)).alias("mark"))
    blocks = (said.join(first, ["conv_id", "role", "said"]).groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block"))
              .agg(F.sort_array(F.collect_list(mark)).alias("listed")))  # a block has 64 turns at most
    blocks = stored(blocks.select("conv_id", "block", F.col("listed.place")[0].alias("start"), F.col("listed.mark").alias("marks")))
    long = blocks.join(blocks.groupBy("conv_id").count().where("count > 1"), "conv_id", "left_semi")
    costs = long.select("conv_id", "block", "marks").mapInPandas(block_costs, "conv_id long, block long, costs array<double>")
    exits = costs.groupBy("conv_id").applyInPandas(prices_behind, "conv_id long, block long, exits array<double>")
    key = ["conv_id", "block"]
    traced = stored(blocks.join(exits, key, "left").select(*key, "marks", "exits")
                    .mapInPandas(trace_blocks, "conv_id long, block long, edits array<string>, states string"))
    before = (traced.where(F.length("states") > 1).select(*key, "states").groupBy("conv_id")
              .applyInPandas(states_before, "conv_id long, block long, before string, followed boolean"))
    solved = blocks.join(traced, key).join(before, key, "left")
    edits = (solved.select("conv_id", "start", "marks", "edits", "states", "before", F.coalesce("followed", F.lit(False)))
             .mapInPandas(spell_out, "conv_id long, place long, step int, edit string, new_role string, fault string"))
    given = [F.when(F.col("edit") != "I", F.col(name)).alias(name) for name in ("turn", "role", "text")]
    new_role = F.when(F.col("new_role") == "", F.col("role")).otherwise(F.col("new_role")).alias("new_role")
    return edits.join(rows.drop("conv_id"), "place").select("conv_id", "place", "step", "edit", *given, new_role, "fault")


REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
COSTS = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}


def report_repairs(edits: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_turns``: its faults, the cost and letters of its edits, and a digest of the result.

    gaps: numbers missing between the first and the last turn. illegal: neighbouring turns, as given, whose roles
    may not follow each other. repaired_sha256: digest of the remaining turns as ``role:text``, joined by line ends. A digest
    needs the texts one after another, so the edits of a conversation pass through one task in order; none are kept there.
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, row = None, {}

        def finished() -> pa.RecordBatch:
            gaps = row["last"] - row["first"] + 1 - row["turns"] if row["turns"] else 0
            values = [current, gaps, *(row[fault] for fault in "bdt"), row["illegal"], row["cost"], "".join(row["audit"]), row["digest"].hexdigest()]
            return pa.RecordBatch.from_arrays([pa.array([value]) for value in values], [field.split()[0] for field in REPORT.split(", ")])

        for batch in batches:
            for edit in batch.to_pylist():
                if edit["conv_id"] != current:
                    if current is not None:
                        yield finished()
                    current = edit["conv_id"]
                    row = {"b": 0, "d": 0, "t": 0, " ": 0, "illegal": 0, "cost": 0, "turns": 0, "first": None, "last": None,
                           "initial": None, "audit": [], "digest": hashlib.sha256(), "joint": b""}
                letter, turn = edit["edit"], edit["turn"]
                row["audit"].append(letter)
                row["cost"] += COSTS[letter] + (CUT_OFF if edit["fault"] == "t" and letter != "D" else 0)
                if letter != "I":
                    row[edit["fault"]] += 1
                    initial = edit["role"][:1]
                    row["illegal"] += row["initial"] is not None and row["initial"] + initial not in ("su", "ua", "au")
                    row["initial"] = initial
                    if turn is not None and turn != row["last"]:
                        row["turns"] += 1
                        row["first"], row["last"] = turn if row["first"] is None else row["first"], turn
                if edit["new_role"] is not None:
                    row["digest"].update(row["joint"] + f"{edit['new_role']}:{edit['text'] or ''}".encode())
                    row["joint"] = b"\n"
        if current is not None:
            yield finished()

    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return ordered.select("conv_id", "edit", "turn", "role", "text", "new_role", "fault").mapInArrow(report, REPORT)
