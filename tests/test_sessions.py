"""Sessions and page paths against a plain walk over each client's hits."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from logweave.operators.sessions import page_transitions, sessions_by_day

START = datetime(2025, 11, 3, 22, 0)
SCHEMA = "ip string, ts timestamp_ntz, log_file string, line_no bigint, path string"


def walk(rows):
    clients, days, steps = defaultdict(list), defaultdict(list), Counter()
    for ip, ts, file, line, path in rows:
        clients[ip].append((ts, file, line, path))
    for hits in clients.values():
        sessions = []
        for hit in sorted(hits, key=lambda h: h[:3]):
            if not sessions or hit[0] - sessions[-1][-1][0] > timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(hit)
        for s in sessions:
            days[s[0][0].date()].append((len(s), int((s[-1][0] - s[0][0]).total_seconds())))
            pages = [h[3] for h in s if h[3] and h[3].startswith("/id")]
            steps.update(zip(pages, pages[1:], strict=False))
    return {d: (len(s), sum(n for n, _ in s), sum(n == 1 for n, _ in s), max(t for _, t in s)) for d, s in days.items()}, steps


def test_sessions_that_cross_hours_and_midnight(spark):
    rng = random.Random(1)
    rows = [(f"ip{rng.randint(0, 5)}", START + timedelta(seconds=rng.randint(0, 60_000)), "a", i, rng.choice(["/id1", "/id2", "/x", None])) for i in range(250)]
    rows += [("edge", START + timedelta(minutes=m), "a", 1000 + m, f"/id{m}") for m in (0, 30, 59, 89, 120, 240)]
    days, steps = walk(rows)
    hits = spark.createDataFrame(rows, SCHEMA)
    got = sessions_by_day(hits).collect()
    assert {r["day"]: (r["sessions"], r["hits"], r["single_hit"], r["max_length_s"]) for r in got} == days
    assert {(r["from_page"], r["to_page"]): r["transitions"] for r in page_transitions(hits).collect()} == steps
    assert sessions_by_day(hits.limit(0)).count() == 0
