"""Heavy site sections against a walk over a plain tree of sections."""

from collections import Counter
from urllib.parse import urlsplit

from logweave.operators.site_sections import heavy_sections
from logweave.plans import events
from tests.oracle import duckdb_rows, oracle_sql

SCHEMA = "event_file string, line_no long, user_id string, epoch_s long, url string"


def listed(urls, share):
    """Sections by their pieces, deepest first, each event taken by the first that is listed."""
    left = Counter()
    for domain, url in urls:
        left[domain, *[p for p in urlsplit(url).path.split("/") if p]] += 1
    whole, total, out = Counter(), sum(left.values()), {}
    for pieces, n in left.items():
        whole.update({pieces[:i]: n for i in range(1, len(pieces) + 1)})
    for depth in range(max(map(len, left), default=0), 0, -1):
        for pieces in [p for p in left if len(p) == depth]:
            n = left.pop(pieces)
            if n >= share * total:
                out["/".join(pieces)] = (whole[pieces], n, n / total)
            elif depth > 1:
                left[pieces[:-1]] += n
    return out


def found(df):
    return {r["section"]: tuple(r)[1:] for r in df.collect()}


def test_a_hand_worked_tree(spark):
    urls = ["http://a.example/x/1"] * 5 + ["http://a.example/x//2?q=/z"] * 2 + ["https://www.a.example:80/x/3#/f"] * 2 + ["http://a.example"] + ["http://b.example/?/y"] * 2 + ["none", None]
    rows = [("f", i, "u", 1_762_300_800, url) for i, url in enumerate(urls)]
    log = spark.createDataFrame(rows, SCHEMA)
    got = found(heavy_sections(log, 0.25))
    assert got == {"a.example/x/1": (5, 5, 5 / 12), "a.example/x": (9, 4, 4 / 12)}
    assert heavy_sections(log.limit(0)).count() == 0


def test_whole_tables(spark, data_root):
    folder = f"{data_root}/sf0.01"
    sql = oracle_sql("daily_domain_hits")
    counted = duckdb_rows(folder, sql[:sql.index("daily AS (")].rstrip().rstrip(",") + " SELECT domain, url FROM counted")
    for share in (0.01, 0.002):
        assert found(events.heavy_site_sections(spark, folder, share)) == listed(counted, share)
