"""Repairs against a search through all edits; the conversations are made up for the test."""

import heapq
import random
import re
from hashlib import sha256

import pytest

from logweave.llm.conversation_repair import repair_conversations, report_repairs

SCHEMA = "conv_id long, turn long, role string, text string, id string, edits string"
SPACE = " \t\n\x0b\f\r"


def cheapest(turns):
    """Least cost, edits and outcome, by growing edits from the cheapest on."""
    heap, done = [(0, "", 0, ())], set()
    while heap:
        cost, audit, place, made = heapq.heappop(heap)
        initials = "".join(role[:1] or "-" for role, _ in made)
        if place == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, made
        if (place, initials[:1] == "s", initials[-1:]) in done or not re.fullmatch("s?(ua)*u?", initials):
            continue
        done.add((place, initials[:1] == "s", initials[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, audit + "I", place, (*made, (role, ""))))
        if place < len(turns):
            role, text, fault = turns[place]
            heapq.heappush(heap, (cost + 2, audit + "D", place + 1, made))
            if fault in ("", "truncated"):
                more = 5 * (fault == "truncated")
                heapq.heappush(heap, (cost + more, audit + "K", place + 1, (*made, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 1 + more, audit + "R", place + 1, (*made, (other, text))))
    raise AssertionError("no edits")


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[0], []).append((row[1], row[2] or "", row[3] or ""))
    out = {}
    for conv, turns in groups.items():
        seen, marked, numbers = set(), [], {t for t, *_ in turns} - {None}
        for _, role, text in sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, *t[1:])):
            body = text.strip(SPACE)
            fault = "blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated"
            seen.add((role, text))
            marked.append((role, text, fault))
        cost, audit, made = cheapest(marked)
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(marked, marked[1:], strict=False)]
        out[conv] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(sum(m[2] == f for m in marked) for f in ("blank", "duplicate", "truncated")),
                     sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, sha256("\n".join(f"{r}:{t}" for r, t in made).encode()).hexdigest())
    return out


def conversations(seed):
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "Why?  \n", "cut off", "", " \t", None, "Ünd.", "a\nb."]
    rows = [(c, rng.choice([None, *range(8)]) if c % 5 == 0 else t, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
             rng.choice(texts) if rng.random() < 0.5 else f"{c} {t}.", "own", "own") for c in range(60) for t in range(rng.randint(1, 9))]
    return rows + [(None, 1, "user", "Hi.", "own", "own"), (None, 2, "assistant", "Hello.", "own", "own"), (99, None, None, None, None, None)]


@pytest.mark.parametrize("run_bits", [1, 12])
def test_repairs_are_the_cheapest(spark, run_bits):
    rows = conversations(run_bits)
    got = report_repairs(repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5), run_bits=run_bits))
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == expected(rows)


def test_a_long_conversation_and_none(spark):
    rows = [(1, t, ("user", "assistant")[t % 2], f"{t}.", None, None) for t in range(9001)]
    turns = spark.createDataFrame(rows, SCHEMA)
    got = report_repairs(repair_conversations(turns)).first()
    # One of the 4,501 users is one too many; deleting the last leaves all others in place.
    assert (got["cost"], got["audit"], got["illegal"]) == (2, "K" * 9000 + "D", 0)
    assert report_repairs(repair_conversations(turns.limit(0))).count() == 0
