"""As-of joins against a scan of all facts for every event."""

import random

import pytest

from logweave.operators.as_of import latest_known


@pytest.mark.parametrize("stretch", [1, 7, 1000])
def test_latest_fact_of_every_event(spark, stretch):
    rng = random.Random(stretch)
    keys = ["hot"] * 6 + ["a", "b", None]
    events = [(rng.choice(keys), rng.choice([None, *range(-40, 60)]), i) for i in range(300)]
    facts = [(rng.choice(keys), rng.choice([None, *range(-40, 60)]), rng.choice(["x", "y", "z", None])) for _ in range(120)]

    def known(key, at):
        found = [(t, n or "", n) for k, t, n in facts if None not in (k, t, at) and k == key and t <= at]
        return max(found)[::2] if found else None

    got = latest_known(spark.createDataFrame(events, "k string, t long, id long"), spark.createDataFrame(facts, "k string, t long, note string"), ["k"], "t", stretch)
    assert sorted((r["id"], r["known"] and tuple(r["known"])) for r in got.collect()) == [(i, known(k, t)) for k, t, i in events]
