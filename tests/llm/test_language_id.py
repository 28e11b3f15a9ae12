import pytest

import corpus_pipeline
from logweave.llm import language_id

EN = "the cat and the dog went to the house with the other children and then they were there"
DE = "der hund und die katze gingen in das haus und dann waren sie mit den kindern nicht mehr da"
SCHEMA = "doc_id long, text string, lang string, k string, score string"


def rows(*texts, start=0):
    return [(start + i, t, l, "own", "own") for i, (t, l) in enumerate(texts)]


def test_languages_are_told_apart_on_held_out_rows(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    got = language_id.label_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert len(got) > 250
    assert sum(r["lang"] == r["lang_pred"] for r in got) / len(got) > 0.97


def test_odd_texts_and_extra_columns(spark):
    docs = spark.createDataFrame(rows((EN, "en"), (DE, "de"), (None, "en"), ("", None), ("12 !?", None), (EN, None), (EN * 3000, None), ("DER HUND", None)), SCHEMA)
    profiles = language_id.learn_profiles(docs)
    got = {r["doc_id"]: r for r in language_id.identify(docs, profiles).collect()}
    assert [got[i]["lang_pred"] for i in range(8)] == ["en", "de", "und", "und", "und", "en", "en", "de"]
    assert all(0 <= r["score"] <= 1 for r in got.values()) and got[2]["score"] == 0
    kept = language_id.with_known_language(docs, profiles)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 5, 6, 7]


def test_texts_in_unknown_languages_go_and_clean_ones_stay(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    foreign = ["Все люди рождаются свободными и равными в своем достоинстве и правах", "人人生而自由,在尊严和权利上一律平等",
               "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw"]
    more = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(foreign)], docs.schema)
    kept = {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs.union(more), "").select("doc_id").collect()}
    clean = {r["doc_id"] for r in docs.where("text RLIKE '[a-zA-Z]'").select("doc_id").collect()}
    assert not kept & {-1, -2, -3} and kept == clean


def test_the_least_score_rises_with_the_evidence(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    profiles = language_id.learn_profiles(docs)
    few, more, all_rows = (language_id.least_score(docs.where(f"doc_id < {n}"), profiles) for n in (0, 60, 10**9))
    assert few == 0 <= more <= all_rows and all_rows > 0.05


def test_profiles_are_counted_on_every_row(spark):
    # Made-up texts of one letter each: letter i occurs in 300 + i rows.
    counts = {chr(97 + i): 300 + i for i in range(26)}
    docs = spark.createDataFrame(rows(*((letter, "own") for letter, n in counts.items() for _ in range(n))), SCHEMA)
    profiles = language_id.learn_profiles(docs)
    ranks = dict(zip(profiles.grams.tolist(), profiles.ranks[0].tolist(), strict=False))
    assert sorted(counts, key=lambda x: ranks[ord(x)]) == sorted(counts, reverse=True)


def test_the_least_score_comes_from_every_held_out_row(spark):
    # Made-up texts: every 50th is in the other language's words.
    docs = spark.range(36000).selectExpr("id AS doc_id", f"IF(id % 50 = 0, substr('{DE}', 1, 9), substr('{EN}', 1, 40)) AS text", "'en' AS lang")
    profiles = language_id.learn_profiles(docs.limit(100))
    scores = [r["score"] for r in language_id.identify(docs.where(language_id.held_out()), profiles).collect()]
    n = len(scores) + language_id.ASSUMED_ROWS
    mean = (sum(scores) + language_id.ASSUMED_ROWS * language_id.ASSUMED_MEAN) / n
    squares = sum(x * x for x in scores) + language_id.ASSUMED_ROWS * (language_id.ASSUMED_MEAN**2 + language_id.ASSUMED_SPREAD**2)
    assert language_id.least_score(docs, profiles) == pytest.approx(mean - 5 * (squares / n - mean**2) ** 0.5, abs=1e-9)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame(rows((EN, None)), SCHEMA)
    assert [r["lang_pred"] for r in language_id.label_languages(docs).collect()] == ["und"]
    assert language_id.label_languages(docs.limit(0)).count() == 0


def test_long_texts_are_counted_in_blocks(monkeypatch):
    import numpy as np
    import pyarrow as pa

    text = next(language_id.texts_as_letters(pa.array([EN + " " + DE])))
    whole = language_id.count_grams(text)
    monkeypatch.setattr(language_id, "_BLOCK", 7)
    assert all(np.array_equal(a, b) for a, b in zip(whole, language_id.count_grams(text), strict=True))
