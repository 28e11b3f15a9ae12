"""Jobs over folders of plain text files."""

from __future__ import annotations

import os

import pytest

from logweave.plans import access, events
from logweave.sources.tables import read_lines

# Made-up log lines.
HIT = '10.0.0.{} - - [21/Oct/2015:06:13:{:02}  +0000] "GET {} HTTP/1.1" 200 5 "-" "agent"'.replace("  ", " ")


def write(folder, files):
    for name, text in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="", encoding="utf-8") as f:
            f.write(text)


@pytest.fixture()
def text_format(spark):
    spark.conf.set("spark.logweave.lineFormat", "text")
    yield
    spark.conf.unset("spark.logweave.lineFormat")


def test_lines_keep_their_file_and_order(spark, scratch):
    write(scratch, {"node 0/a+b%20.log": "x\n\ry\r\n\nx", "node 1/empty.log": ""})
    rows = sorted(read_lines(spark, scratch).collect())
    assert [(r.log_file, r.line) for r in rows] == [("node 0/a+b%20.log", t) for t in ("x", "", "y", "", "x")]
    assert len({r.line_no for r in rows}) == 5


def test_line_numbers_rise_over_the_splits_of_a_file(spark, scratch):
    texts = [f"{i} {'z' * (i % 50)}" for i in range(20_000)]
    write(scratch, {"logs/big": "\n".join(texts), "logs/small": "one\ntwo\n"})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    spark.conf.set("spark.sql.files.openCostInBytes", "5000")
    try:
        lines = read_lines(spark, f"{scratch}/logs")
        assert lines.rdd.getNumPartitions() > 5
        rows = lines.where("log_file = 'big'").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert [r.line for r in sorted(rows, key=lambda r: r.line_no)] == texts
    assert len({r.line_no for r in rows}) == len(texts)


def test_log_folder_gives_the_typed_table(spark, scratch):
    hit = HIT.format(1, 5, "/id1")
    write(f"{scratch}/logs", {"node000/access.log.2015-10-21": f"{hit}\n{hit}\nnot a log line\n"})
    rows = access.log_folder_ingest(spark, f"{scratch}/logs", f"{scratch}/table").orderBy("line_no").collect()
    assert [(r.log_file, r.ip, r.path, r.is_valid) for r in rows] == [
        ("node000/access.log.2015-10-21", "10.0.0.1", "/id1", True)] * 2 + [("node000/access.log.2015-10-21", None, None, False)]


def test_folder_without_lines_gives_no_rows(spark, scratch):
    write(f"{scratch}/logs", {"access.log": ""})
    assert access.log_folder_ingest(spark, f"{scratch}/logs", f"{scratch}/table").collect() == []


def test_jobs_read_text_files(spark, scratch, text_format):
    hits = [HIT.format(i % 3, i, f"/id{i % 2}") for i in range(10)]
    write(scratch, {"access_lines/access.log.2015-10-21": "\n".join(hits),
                    "event_lines/user_events/20151021/part-0": "u1\t1445400000\thttp://a.example/\nu2\t1445400001\thttp://a.example/\n",
                    "friend_lines/graph": "1\t{(2,1)}\n"})
    pages = access.top_pages_of_top_visitors(spark, scratch).collect()
    assert [(r.page, r.hits) for r in pages] == [("/id0", 5), ("/id1", 5)]
    assert [tuple(r) for r in events.url_hits(spark, scratch).collect()] == [("http://a.example/", 2)]
