"""All credentials here are made up for the tests."""

import hashlib

from pyspark.sql import functions as F

from logweave.llm.secret_scan import scan_secrets

KEY_ID = "AKIA" + "Q7" * 8
WEAK_KEY = "aB3" * 12


def spans(spark, rows):
    docs = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, spans string")
    return {r["doc_id"]: r for r in scan_secrets(docs).collect()}


def test_base_patterns(spark):
    got = spans(spark, [
        (0, 'é Password = "abcdefghijkl" and token:short'), (1, f"x {KEY_ID} AKIASHORT"), (2, "0123456789abcdef0 0123456789abcde"),
        (3, None), (4, ""), (5, "secret: token: abcdefghijklmnop"), (6, "password=0123456789abcdef 🙂 0123456789abcdef")])
    assert got[0]["spans"] == "assign:2:26" and got[1]["spans"] == "access:2:22" and got[2]["spans"] == "hex:0:17"
    assert got[3]["spans"] == got[4]["spans"] == got[5]["spans"] == ""
    assert got[6]["spans"] == "assign:0:25,hex:9:25,hex:28:44"
    assert [got[6][c] for c in ("n_assign", "n_access", "n_hex")] == [1, 0, 2]
    assert got[6]["base_sha256"] == hashlib.sha256(got[6]["spans"].encode()).hexdigest()


def test_weak_parts_need_a_complement_in_scope(spark):
    login, far = "login: alice", " " * 1000
    got = spans(spark, [
        (0, WEAK_KEY), (1, f"{KEY_ID} {WEAK_KEY}"), (2, f"{KEY_ID}{far}{WEAK_KEY}"), (3, login), (4, f"{login} password: abcdefghijkl"),
        (5, f"{login} https://db.example"), (6, f"https://db.example {KEY_ID}")])
    kinds = {i: [s.split(":")[0] for s in r["spans"].split(",") if s] for i, r in got.items()}
    assert kinds == {0: [], 1: ["access", "key"], 2: ["access"], 3: [], 4: ["login", "assign"], 5: [], 6: ["endpoint", "access"]}


def test_weak_parts_complement_each_other(spark):
    far = " " * 1000
    got = spans(spark, [
        (0, f"client_id=abc123\n{WEAK_KEY}\nhttps://api.example"), (1, f"{WEAK_KEY} login: alice"), (2, f"login: alice{far}{WEAK_KEY}"),
        (3, f"account={WEAK_KEY}"), (4, f"{WEAK_KEY} https://api.example"), (5, f"client_id=0123456789abcdef {WEAK_KEY}")])
    kinds = {i: [s.split(":")[0] for s in r["spans"].split(",") if s] for i, r in got.items()}
    assert kinds == {0: ["login", "key", "endpoint"], 1: ["key", "login"], 2: [], 3: [], 4: [], 5: ["hex", "key"]}
    assert all(r[c] == 0 for i, r in got.items() if i < 5 for c in ("n_assign", "n_access", "n_hex"))


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, KEY_ID), (1, KEY_ID), (1, ""), (None, KEY_ID)], "doc_id long, text string")
    assert sorted(r["n_access"] for r in scan_secrets(docs).collect()) == [0, 1, 1, 1]
    assert scan_secrets(docs.where(F.lit(False))).count() == 0
