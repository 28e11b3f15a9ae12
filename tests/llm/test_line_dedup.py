import random
import re

from logweave.llm.line_dedup import without_repeated_runs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute(rows, min_words):
    """Delete every line of every long enough run, ending in a word, that occurs at an earlier place."""
    seen, out = set(), {}
    for key, text in sorted(rows):
        lines = text.split("\n")
        gone = set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if WORD.search(lines[b - 1]) and sum(len(WORD.findall(x)) for x in lines[a:b]) >= min_words:
                    run = tuple(lines[a:b])
                    if run in seen:
                        gone |= set(range(a, b))
                    seen.add(run)
        out[key] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return out


def test_equals_brute_force(spark):
    rng = random.Random(5)
    lines = ["", "a", "b c", "d e f", "g h i j", "k", "k l"]
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(1, 12)))) for i in range(60)]
    rows += [(60 + i, "\n".join([*rng.choices(lines, k=2), *rows[i][1].split("\n")[:rng.randint(1, 12)]])) for i in range(60)]
    docs = spark.createDataFrame([(i, t, "own", "own") for i, t in rows], "doc_id long, text string, k string, runs string")
    for min_words in (1, 6, 12):
        got = without_repeated_runs(docs, min_words=min_words)
        assert got.columns == [*docs.columns, "removed"]
        assert {r["doc_id"]: r["text"] for r in got.collect()} == brute(rows, min_words)


def test_light_lines_at_the_end_of_a_copy_go_too(spark):
    heavy, light = " ".join(f"w{i}" for i in range(30)), "five words at the end"
    copy = f"{heavy}\n{light}\n{light} again"
    rows = [(1, copy), (2, copy), (3, f"own\n{copy}\nown"), (4, light)]
    got = without_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["text"], r["removed"]) for r in got} == {1: (copy, 0), 2: ("", 3), 3: ("own\nown", 3), 4: (light, 0)}


def test_odd_rows(spark):
    run = "one two three\nfour five six"
    rows = [(1, run), (1, run), (2, None), (3, ""), (None, run), (4, run + "\nown"), (5, run.replace("\n", " "))]
    got = without_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string"), min_words=6).collect()
    assert sorted((str(r["doc_id"]), r["text"], r["removed"]) for r in got if r["text"] is not None) == [
        ("1", run, 0), ("1", run, 0), ("3", "", 0), ("4", "own", 2), ("5", run.replace("\n", " "), 0), ("None", run, 0)]
    assert without_repeated_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_column_of_the_same_name_is_replaced(spark):
    docs = spark.createDataFrame([("own", 1, "a b\nc d"), ("own", 2, "a b\nc d\ne")], "removed string, doc_id long, text string")
    got = without_repeated_runs(docs, min_words=4)
    assert got.columns == ["doc_id", "text", "removed"]
    assert sorted(map(tuple, got.collect())) == [(1, "a b\nc d", 0), (2, "e", 2)]
    assert without_repeated_runs(docs, min_words=4, count="cut").columns == ["removed", "doc_id", "text", "cut"]
