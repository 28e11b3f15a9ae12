import random

import numpy as np

from logweave.llm import decontamination
from logweave.llm.decontamination import find_passages, without_passages

rng = random.Random(3)
PASSAGES = [" ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(30)) for _ in range(8)]
NOISE = " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(300))


def edited(text, n):
    letters = list(text)
    for i in sorted(rng.sample(range(5, len(letters) - 5), n), reverse=True):
        letters[i:i + 1] = rng.choice([[], ["z"], [letters[i], "z"]])
    return "".join(letters)


def test_passages_with_few_edits_are_found(spark):
    texts = {0: NOISE, 1: NOISE + PASSAGES[0] + NOISE, 2: PASSAGES[1].upper().replace(" ", "\n"), 3: "x " + edited(PASSAGES[2], 6) + " x",
             4: PASSAGES[3][:60] + NOISE, 5: None, 6: "", 7: PASSAGES[4] + " ÉÉ " + PASSAGES[5], 8: NOISE * 200 + PASSAGES[6]}
    docs = spark.createDataFrame([(i, t, "own") for i, t in texts.items()], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([*enumerate(PASSAGES), (90, None), (91, ""), (92, "short")], "item_id long, text string")
    for part_bytes in (1 << 20, 300):
        got = {(r["doc_id"], r["item_id"]): r for r in find_passages(docs, bench, part_bytes=part_bytes).collect()}
        assert set(got) == {(1, 0), (2, 1), (3, 2), (7, 4), (7, 5), (8, 6)}
    found = got[(7, 5)]
    assert texts[7][found["start"]:found["end"]] == PASSAGES[5] and found["edits"] == 0
    assert 0 < got[(3, 2)]["edits"] <= 6
    kept = without_passages(docs, bench)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 4, 5, 6]
    shared = spark.createDataFrame([(1, PASSAGES[0]), (1, "clean"), (None, PASSAGES[1]), (None, None)], "doc_id long, text string")
    assert [r["text"] for r in without_passages(shared, bench).orderBy("doc_id").collect()] == [None, "clean"]


def test_short_passages_are_found_as_whole_lines(spark):
    texts = {0: "what is it?\n  Forty\ttwo \nyes", 1: "it is forty two in all", 2: "FORTY TWO", 3: "\n\n", 4: "forty two\r\nx"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    bench = spark.createDataFrame([(7, " forty two"), (8, ""), (9, None)], "item_id long, text string")
    got = {(r["doc_id"], texts[r["doc_id"]][r["start"]:r["end"]]) for r in find_passages(docs, bench).collect()}
    assert got == {(0, "Forty\ttwo"), (2, "FORTY TWO"), (4, "forty two")}


def test_indented_passages_in_a_text_of_spaces():
    passages = [(i, f"{i} if x:{' ' * 40}return {PASSAGES[i % 8][:60]}{' ' * 40}else {i}") for i in range(8)] + [(20, "-" * 30)]
    text = " " * 1_000_000 + passages[3][1] + " " * 1_000_000 + "\n" + "-" * 30 + "\n" + "-" * 31
    data = np.frombuffer(text.encode(), np.uint8)
    found = decontamination.Passages(passages).find(data, np.array([0, len(data)]))
    assert [(i, text[start:end]) for _, i, start, end, _ in found] == [passages[3], passages[-1]]


def test_counting_in_pieces_changes_nothing(monkeypatch):
    passages = decontamination.Passages([*enumerate(PASSAGES), (8, PASSAGES[0] + " " + PASSAGES[1])])
    texts = [PASSAGES[0] + NOISE + edited(PASSAGES[1], 5), PASSAGES[2] * 3, edited(PASSAGES[0] + " " + PASSAGES[1], 8)]
    data, offsets = np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum([0, *map(len, texts)])
    whole = passages.find(data, offsets)
    monkeypatch.setattr(decontamination, "PAIRS_AT_ONCE", 7)
    assert passages.find(data, offsets) == whole and len(whole) > 6


def test_empty_tables(spark):
    docs, bench = spark.createDataFrame([(1, "x" * 50)], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert find_passages(docs, bench).count() == 0
    assert find_passages(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
