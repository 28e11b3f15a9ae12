"""The notices here are made up for the tests."""

from logweave.llm.license_scan import Scanner, resolve, rules, scan_licenses

TEXTS = {
    0: "Released under the MIT License.",
    1: "x Apache\nLicense, version 2.0 and the GNU general-public License! mit license",
    2: None,
    3: "",
    4: "SPDX-License-Identifier: BSD-3-Clause",
    5: "wir gehen mit dem Hund; general public",
    6: "License: https://creativecommons.org/licenses/by-sa/4.0/",
    7: "é " * 50_000 + "MIT license",
}


def test_phrases_and_labels(spark):
    docs = spark.createDataFrame([(i, t, "own") for i, t in TEXTS.items()], "doc_id long, text string, labels string")
    got = {r["doc_id"]: r for r in scan_licenses(docs).collect()}
    assert {i: (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for i, r in got.items()} == {
        0: (5, 1, 3, 3, "mit"), 1: (14, 3, 1, 12, "apache,gpl,mit"), 2: (0, 0, None, None, ""), 3: (0, 0, None, None, ""),
        4: (6, 0, None, None, ""), 5: (7, 0, None, None, ""), 6: (9, 0, None, None, ""), 7: (50_002, 1, 50_000, 50_000, "mit")}
    assert got[1]["labels"].startswith("apache,apache-2.0,gpl") and got[4]["labels"] == "bsd-3-clause" and got[5]["labels"] == ""
    assert got[6]["labels"] == "cc-by-sa"
    assert scan_licenses(docs.limit(0)).count() == 0


def test_overlaps_go_to_priority_then_length():
    assert resolve([(0, 9, 60, "a"), (2, 5, 90, "b"), (9, 12, 10, "c"), (20, 30, 60, "d"), (20, 25, 60, "e")]) == [(2, 5, 90, "b"), (9, 12, 10, "c"), (20, 30, 60, "d")]
    found = Scanner().detect("licensed under the gnu lesser general public license v3")
    assert [x[3] for x in found] == ["lgpl-3"]


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal in the Software without restriction"""
BSD = """Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met: 3. Neither the name of the copyright holder nor
# the names of its contributors may be used to endorse or promote products derived from this software"""
APACHE = """                                 Apache License
                           Version 2.0, January 2004"""


def test_licence_texts_and_expressions():
    scanner = Scanner()
    for text, labels in {
        MIT: {"mit"}, BSD: {"bsd", "bsd-3-clause"}, APACHE: {"apache-2.0"}, "SPDX-License-Identifier: MIT OR Apache-2.0": {"mit", "apache"},
        "SPDX-License-Identifier: (" + "LicenseRef-x AND " * 20 + "ISC)\nmit": {"isc"},
    }.items():
        assert {x[3] for x in scanner.detect(text.lower())} == labels


def test_detections_contain_each_other_as_a_plain_search_says():
    import random

    def plain(found):
        kept = []
        for s, e, p, label in sorted(found, key=lambda x: (-x[2], x[0], -x[1])):
            higher = [k for k in kept if k[2] > p]
            if not any((a <= s and e <= b) or (s <= a and b <= e) for a, b, *_ in higher) and not any(a <= s and e <= b for a, b, q, _ in kept if q == p):
                kept.append((s, e, p, label))
        return sorted(kept)

    rng = random.Random(2)
    for _ in range(300):
        found = [(s := rng.randrange(40), s + rng.randint(1, 12), rng.choice([60, 75, 90]), str(i)) for i in range(rng.randint(0, 15))]
        assert resolve(found) == plain(found)


def test_long_texts_of_notices_take_time_in_proportion():
    import time

    scanner, took = Scanner(), []
    for n in (2_000, 20_000):
        text, start = "released under the mit license; see opensource.org/licenses/mit\n" * n, time.perf_counter()
        assert len(scanner.detect(text)) == 2 * n
        took.append(time.perf_counter() - start)
    assert took[1] < 40 * took[0]


def test_every_match_of_a_rule_is_found():
    scanner = Scanner()
    for text, labels in {
        "Text is available under CC BY-SA 4.0": ["cc-by-sa-4.0"], "see creativecommons.org/publicdomain/zero/1.0": ["cc0"],
        "SPDX-License-Identifier: PSF-2.0": ["python"], "Library General Public License": ["lgpl"],
        "published under the Do What The Fuck You Want To Public License": ["wtfpl"], "x https://www.gnu.org/licenses/lgpl-3.0.html": ["lgpl"],
    }.items():
        assert [x[3] for x in scanner.detect(text.lower())] == labels


def test_there_are_hundreds_of_ordered_rules():
    order = [r.priority for r in rules()]
    assert len(order) > 200 and order == sorted(order, reverse=True)
