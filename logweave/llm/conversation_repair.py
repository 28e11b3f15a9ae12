"""Conversations brought into training shape with the fewest edits.

A good conversation is an optional system turn, then user and assistant in turn, ending with the
assistant; or nothing at all.  A turn can be kept, given the role that the order needs, or deleted,
and empty turns can be inserted.  Every edit has a cost, and the cheapest edits win; of equally
cheap ones, those whose initials come first in ASCII order.

The cheapest edits of a turn depend on all turns after it.  Costs are worked out backwards, one
short vector per turn, of which only those at checkpoints are kept: the ends of runs of turns, and
within a run one per square root of its length.  The walk forward works the vectors between two
checkpoints out again and picks the edits.  Runs of one long conversation are worked on by many
tasks; only a few numbers per run pass along its whole length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.ordering import PART_BITS, in_order

DELETE, INSERT, RELABEL, UNFINISHED = 2, 5, 1, 5
RUN_BITS = 12  # a run has at most two to this power of turns
SPACE = " \t\n\x0b\f\r"
FAULTS = ["", "truncated", "blank", "duplicate"]
_NEVER = 1 << 40

# States: nothing yet, after the system turn, after a user, after an assistant.
_NEEDED = {0: 2, 1: 2, 2: 3, 3: 2}
_ROLE = {1: "s", 2: "u", 3: "a"}
_AFTER_LAST = (0, INSERT * 2, INSERT, 0)


def _turn_edits(lead: str, fault: str) -> list[list[tuple[str, int, int]]]:
    """For each state the edits of one turn, in ASCII order: initial, cost, next state."""
    out = []
    for state in range(4):
        edits = [("D", DELETE, state)]
        if fault in ("", "truncated"):
            more, needed = UNFINISHED if fault else 0, _NEEDED[state]
            if lead == _ROLE[needed]:
                edits.append(("K", more, needed))
            if lead == "s" and state == 0:
                edits.append(("K", more, 1))
            edits.append(("R", RELABEL + more, needed))
        out.append(edits)
    return out


#: A turn's first letter of its role (``-`` for others) and its fault, as one character.
SIGNS = {chr(65 + 4 * i + j): (lead, fault) for i, lead in enumerate("sua-") for j, fault in enumerate(FAULTS)}
_EDITS = {sign: _turn_edits(*turn) for sign, turn in SIGNS.items()}


def costs_before(sign: str, after: tuple) -> tuple:
    """Least cost from before a turn to the end, for each state, from the costs after the turn."""
    start, system, user, assistant = (min(cost + after[to] for _, cost, to in edits) for edits in _EDITS[sign])
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(start, INSERT + user), min(system, INSERT + user), user, assistant


def tight_edits(signs: str, after: tuple, state: int, ends: bool) -> tuple[int, list[str]]:
    """The state after a run of turns, and each turn's edits: initial and role of the outcome, in pairs.

    ``after`` holds the costs behind the run; ``ends`` tells that the conversation ends there.
    """
    step, costs = isqrt(len(signs)) + 1, after
    kept = {len(signs): after}
    for place in range(len(signs) - 1, -1, -1):
        costs = costs_before(signs[place], costs)
        if place % step == 0:
            kept[place] = costs
    out = []
    for start in range(0, len(signs), step):
        stop = min(start + step, len(signs))
        block = [kept[stop]]
        for sign in reversed(signs[start:stop]):
            block.append(costs_before(sign, block[-1]))
        for sign, then, now in zip(signs[start:stop], block[-2::-1], block[:0:-1], strict=True):
            made = ""
            while made[-2:-1] in ("", "I"):
                tight = [e for e in _EDITS[sign][state] if e[1] + then[e[2]] == now[state]]
                if INSERT + now[_NEEDED[state]] == now[state]:
                    tight.append(("I", INSERT, _NEEDED[state]))
                initial, _, state = min(tight)
                made += initial + ("-" if initial == "D" else _ROLE[state])
            out.append(made)
    while ends and after[state]:
        state = _NEEDED[state]
        out[-1] += "I" + _ROLE[state]
    return state, out


def _run_costs(signs: str) -> list[int]:
    """Least costs from each state before a run to each state after it, row by row."""
    columns = []
    for end in range(4):
        costs = tuple(0 if state == end else _NEVER for state in range(4))
        for sign in reversed(signs):
            costs = costs_before(sign, costs)
        columns.append(costs)
    return [column[start] for start in range(4) for column in columns]


def _each(columns: list[str], schema: pa.Schema, work: Callable[[], Callable[..., tuple]]) -> Callable:
    """Task function that turns every row's ``columns`` into a row of ``schema``; ``work()`` starts it afresh."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = work()
        for batch in batches:
            rows = [one(*row) for row in zip(*(batch.column(c).to_pylist() for c in columns), strict=True)]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)

    return run


_RUN = [("g", pa.string()), ("run", pa.int64())]
_COSTS = pa.list_(pa.int64())


def _remembered(function: Callable) -> Callable[[], Callable]:
    """Short runs come up again and again; each task works a run out once."""
    def start() -> Callable:
        known: dict = {}

        def one(group: str, run: int, signs: str, *rest: object) -> tuple:
            key = (signs, *map(str, rest))
            if key not in known:
                if len(known) > 10_000:
                    known.clear()
                known[key] = function(signs, *rest)
            return (group, run, *known[key])

        return one

    return start


def _costs_behind() -> Callable[..., tuple]:
    """Costs behind each run of a conversation, whose runs come last first."""
    last, after = None, _AFTER_LAST

    def one(group: str, run: int, costs: list[int]) -> tuple:
        nonlocal last, after
        ends = group != last
        if ends:
            last, after = group, _AFTER_LAST
        found = (group, run, list(after), ends)
        after = tuple(min(costs[4 * s + t] + after[t] for t in range(4)) for s in range(4))
        return found

    return one


def _states_before() -> Callable[..., tuple]:
    """State before each run of a conversation, whose runs come first first."""
    last, state = None, 0

    def one(group: str, run: int, states: list[int]) -> tuple:
        nonlocal last, state
        if group != last:
            last, state = group, 0
        found, state = (group, run, state), states[state]
        return found

    return one


def _choose_edits(turns: DataFrame, run_bits: int) -> DataFrame:
    """``g, run, first, signs, edits`` for every run of turns (``g, id, sign``)."""
    run = F.shiftright("id", run_bits)
    runs = turns.groupBy("g", run.alias("run")).agg(F.min("id").alias("first"), F.array_sort(F.collect_list(F.struct("id", "sign"))).alias("s"))
    runs = runs.select("g", "run", "first", F.array_join("s.sign", "").alias("signs"))

    def mapped(rows: DataFrame, columns: list[str], more: list[tuple], sql: str, work: Callable) -> DataFrame:
        return rows.select("g", "run", *columns).mapInArrow(_each(["g", "run", *columns], pa.schema(_RUN + more), work), f"g string, run long, {sql}")

    across = mapped(runs, ["signs"], [("costs", _COSTS)], "costs array<long>", _remembered(lambda signs: (_run_costs(signs),)))
    backwards = across.repartition("g").sortWithinPartitions("g", F.desc("run"))
    behind = mapped(backwards, ["costs"], [("after", _COSTS), ("ends", pa.bool_())], "after array<long>, ends boolean", _costs_behind)
    known = runs.join(behind, ["g", "run"])
    leads = mapped(known, ["signs", "after", "ends"], [("states", _COSTS)], "states array<long>",
                   _remembered(lambda signs, after, ends: ([tight_edits(signs, tuple(after), s, ends)[0] for s in range(4)],)))
    forwards = leads.repartition("g").sortWithinPartitions("g", "run")
    before = mapped(forwards, ["states"], [("state", pa.int64())], "state long", _states_before)
    edits = mapped(known.join(before, ["g", "run"]), ["signs", "after", "ends", "state"], [("edits", pa.list_(pa.string()))], "edits array<string>",
                   _remembered(lambda signs, after, ends, state: (tight_edits(signs, tuple(after), state, ends)[1],)))
    return runs.join(edits, ["g", "run"])


def _outcome(edits: Column) -> Column:
    """The turns that one turn's edits leave: role and text."""
    pairs = F.transform(F.sequence(F.lit(1), F.length(edits), F.lit(2)), lambda i: F.substr(edits, i, F.lit(2)))
    name = F.create_map(F.lit("u"), F.lit("user"), F.lit("a"), F.lit("assistant"))
    return F.transform(F.filter(pairs, lambda p: ~p.startswith("D")), lambda p: F.struct(
        F.when(p.startswith("K"), F.col("role")).otherwise(name[F.right(p, F.lit(1))]).alias("role"),
        F.when(p.startswith("I"), F.lit("")).otherwise(F.col("text")).alias("text")))


def repair_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                         run_bits: int = RUN_BITS) -> DataFrame:
    """Every turn with its fault, its edits and what they leave.

    Returns ``key, turn, role, text, id, fault, edits, repaired``.  ``id`` orders the turns of a
    conversation; ``fault`` is empty, ``blank``, ``duplicate`` (role and text came up before) or
    ``truncated`` (no end of sentence); ``edits`` holds initials: Keep, Relabel, Delete, and Insert
    before or after the turn; ``repaired`` lists the turns, role and text, that stand in its place.

    Null roles and texts count as empty.  Turns go by number, null first, those that share one by
    role and text; equal turns are duplicates of the first.  Conversations without a key are one
    conversation.  Any role with the initial of system, user or assistant counts as such.
    """
    said, body = F.coalesce(F.col(role).cast("string"), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    rows = turns.select(F.coalesce(F.concat(F.lit("="), F.col(key).cast("string")), F.lit("")).alias("g"), F.col(key).alias("k"),
                        F.col(turn).alias("turn"), said.alias("role"), body.alias("text"))
    content = F.rtrim("text", F.lit(SPACE))
    state = F.when(content == "", 2).when(F.right(content, F.lit(1)).isin(".", "!", "?"), 0).otherwise(1)
    lead = F.coalesce(F.nullif(F.instr(F.lit("sua"), F.left("role", F.lit(1))) * F.least(F.length("role"), F.lit(1)), F.lit(0)), F.lit(4)) - 1
    rows = rows.withColumns({"lead": lead, "state": state, "print": F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text"))})
    stored = in_order(rows, "g", F.asc_nulls_first("turn"), "role", F.left("text", F.lit(64)), "print")

    repeated = stored.groupBy("g", "print").agg(F.min("id").alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n")
    fault = F.when((F.col("state") != 2) & (F.col("id") > F.col("earliest")), 3).otherwise(F.col("state"))
    signs = stored.select("g", "id", "print", "lead", "state").join(repeated, ["g", "print"], "left")
    signs = signs.select("g", "id", F.char(65 + 4 * F.col("lead") + fault).alias("sign"))
    runs = _choose_edits(signs, run_bits)

    place = F.col("id") - F.col("first")
    sign = F.substr("signs", (place + 1).cast("int"), F.lit(1))
    done = (stored.withColumn("run", F.shiftright("id", run_bits)).join(runs, ["g", "run"])
            .withColumns({"pairs": F.get("edits", place.cast("int")), "fault": F.get(F.array(*map(F.lit, FAULTS)), (F.ascii(sign) - 65) % 4)}))
    return done.select(F.col("k").alias(key), F.col("turn").alias(turn), F.col("role").alias(role), F.col("text").alias(text), "id", "fault",
                       F.regexp_replace("pairs", "(.).", "$1").alias("edits"), _outcome(F.col("pairs")).alias("repaired"))


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
_PRICES = {"D": DELETE, "I": INSERT, "R": RELABEL, "K": 0}


class _Report:
    """Counts and hash of one conversation, turn by turn."""

    def __init__(self) -> None:
        self.turns, self.faults, self.illegal, self.cost = [None, None, 0], dict.fromkeys(FAULTS, 0), 0, 0
        self.lead, self.audit, self.hash, self.empty = None, [], sha256(), True

    def add(self, turn: int | None, role: str, fault: str, edits: str, lines: list[str]) -> None:
        first, last, n = self.turns
        if turn is not None and turn != last:
            self.turns = [turn if first is None else first, turn, n + 1]
        self.illegal += self.lead is not None and self.lead + role[:1] not in ("su", "ua", "au")
        self.lead = role[:1]
        self.faults[fault] += 1
        self.cost += sum(_PRICES[e] for e in edits) + UNFINISHED * (fault == "truncated" and "D" not in edits)
        self.audit.append(edits)
        for line in lines:
            self.hash.update((line if self.empty else "\n" + line).encode())
            self.empty = False

    def row(self) -> tuple:
        first, last, n = self.turns
        gaps = last - first + 1 - n if n else 0
        return (gaps, *(self.faults[f] for f in ("blank", "duplicate", "truncated")), self.illegal, self.cost, "".join(self.audit), self.hash.hexdigest())


def report_repairs(repaired: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role") -> DataFrame:
    """One row per conversation: what was wrong, what the repair cost, its edits, and a hash of the outcome.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not follow each
    other, ``audit`` joins the initials of all edits, ``repaired_sha256`` hashes ``role:text`` lines.
    A conversation is hashed in one pass, turn by turn, without being held in memory.
    """
    kind = repaired.schema[key].dataType.simpleString()
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])).alias("lines")
    rows = repaired.select(F.col(key).alias("k"), "id", F.col(turn).alias("turn"), F.col(role).alias("role"), "fault", "edits", lines)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.string() if t == "string" else pa.int64()) for n, t in (c.split() for c in REPORT.split(", "))])
        last, current, keys, done = object(), None, None, []

        def out() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*(r for _, r in done), strict=True), schema.types, strict=True)]
            return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], keys), *columns], ["k", *schema.names])

        for batch in batches:
            keys = batch.column("k").type
            for k, *turn_row in zip(*(batch.column(c).to_pylist() for c in ("k", "turn", "role", "fault", "edits", "lines")), strict=True):
                if current is None or k != last:
                    if current:
                        done.append((last, current.row()))
                    last, current = k, _Report()
                current.add(*turn_row)
            if done:
                yield out()
                done = []
        if current:
            done = [(last, current.row())]
            yield out()

    return (rows.repartition("k").sortWithinPartitions("k", "id").mapInArrow(report, f"k {kind}, {REPORT}")
            .withColumnRenamed("k", key))
