"""Quality rules, the trained classifier and the licence scan."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from arrivals_engine.llm import quality_rules
from arrivals_engine.llm.licenses import PHRASES, license_spans, scan_licenses
from arrivals_engine.llm.quality_model import fit_quality_model, score_quality
from arrivals_engine.llm.quality_rules import apply_quality_rules, least_score, trusted_documents
from corpus_pipeline import keep_by_model
from tests.llm.conftest import made_up_text


def rule_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = {}
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i : i + 3]), []).append(i)
    repeated = {i + k for p in places.values() if len(p) > 1 for i in p for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_rule_counts_equal_brute_force(spark, docs, texts):
    trusted = spark.createDataFrame([(0,), (8,)], "doc_id long")
    got = {r["doc_id"]: r for r in apply_quality_rules(docs, trusted).collect()}
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {i: tuple(r[n] for n in names) for i, r in got.items()} == {i: rule_counts(t) for i, t in texts.items()}
    assert got[8]["kept"] and got[8]["lang"] == "en" and not got[10]["kept"]


def test_repeats_in_texts_too_long_for_packed_places(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(quality_rules, "POSITION_BITS", 4)
    counted = docs.select("doc_id", quality_rules.bind(quality_rules.word_hashes(F.col("text")), quality_rules.repeated_words).alias("n")).collect()
    assert {r["doc_id"]: r["n"] for r in counted} == {i: rule_counts(t)[4] for i, t in texts.items()}


def test_score_favours_text_like_the_trusted(spark):
    rows = [(i, made_up_text(i, 80)) for i in range(20)] + [(100 + i, " | ".join(f"x{i}{k}" for k in range(80))) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scored = apply_quality_rules(docs, docs.where("doc_id < 10").select("doc_id")).collect()
    assert min(r["score"] for r in scored if r["doc_id"] < 100) > max(r["score"] for r in scored if r["doc_id"] >= 100)
    without = apply_quality_rules(docs, docs.where("false").select("doc_id")).collect()
    assert {r["score"] for r in without} == {0.0}


def test_symbols_in_a_rare_language_are_dropped(spark):
    # Made-up words of two languages; every second bad text is one of the rarer language.
    def text(seed: int, lang: str, bad: bool) -> str:
        rng = random.Random(seed)
        words = [f"{lang}{rng.randrange(60)}" for _ in range(600)]
        return " ".join(w + rng.choice(["&&&", "%%%", "$$$", "###", "***"]) if bad and rng.random() < 0.13 else w for w in words)

    rows = [(i, text(i, "b" if i % 8 == 0 else "a", False), 1) for i in range(2000)]
    rows += [(5000 + i, text(5000 + i, "b" if i % 2 else "a", True), 0) for i in range(16)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int").repartition(4)
    trusted = docs.where("quality = 1 and doc_id % 3 > 0").select("doc_id")
    judged = apply_quality_rules(docs, trusted).where("not base_failed").collect()
    assert not [r["doc_id"] for r in judged if r["quality"] == 0 and r["kept"]]
    assert sum(r["kept"] for r in judged if r["quality"] == 1) >= 1990


def test_all_good_labels_are_trusted(spark, tmp_path):
    spark.range(30_000).selectExpr("id as doc_id", "cast(id % 6 > 0 as int) as quality").write.parquet(f"{tmp_path}/labels.parquet")
    assert trusted_documents(spark, str(tmp_path)).count() == 25_000


def test_one_wrong_label_does_not_open_the_filter(spark):
    measured = spark.range(20_001).selectExpr("id as doc_id", "if(id = 0, -1.2, 0.01 + id % 7 / 1000) as new_score", "false as base_failed")
    assert least_score(measured, measured) == pytest.approx(0.01, abs=1e-4)
    assert least_score(measured.where("doc_id < 500"), measured) == pytest.approx(0.01, abs=1e-4)
    assert least_score(measured, measured.where("false")) == float("-inf")


def test_classifier_on_held_out_documents(spark, docs):
    good = [(i, made_up_text(i, 60 + i % 50), 1) for i in range(300)]
    bad = [(1000 + i, made_up_text(i, 60).upper().replace(" ", "!! "), 0) for i in range(150)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = fit_quality_model(rows, rows.select("doc_id", "quality"))
    scored = score_quality(rows, model).where("held_out").collect()
    assert len(scored) > 100
    assert sum(r["predicted"] == (r["doc_id"] < 1000) for r in scored) >= 0.95 * len(scored)
    odd = score_quality(docs, model).collect()
    assert len(odd) == docs.count() and all(0 <= r["score"] <= 1 for r in odd)


def test_classifier_learns_from_documents_that_rules_dropped(spark, tmp_path):
    # Made-up texts; the stage receives no labelled bad document.
    good = [(i, made_up_text(i, 60 + i % 50)) for i in range(300)]
    bad = [(1000 + i, made_up_text(i, 60).upper().replace(" ", "!! ")) for i in range(170)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.where("doc_id < 1150").selectExpr("doc_id", "cast(doc_id < 1000 as int) as quality").write.parquet(f"{tmp_path}/labels.parquet")
    kept = [r["doc_id"] for r in keep_by_model(spark, docs.where("doc_id < 300 or doc_id >= 1150"), str(tmp_path)).collect()]
    assert sum(i < 1000 for i in kept) >= 285 and sum(i >= 1000 for i in kept) <= 1


def test_without_labels_there_is_no_model(docs):
    labels = docs.selectExpr("doc_id", "1 as quality").where("false")
    assert fit_quality_model(docs, labels) is None
    assert {r["score"] for r in score_quality(docs, None).collect()} == {0.5}


def test_phrases_equal_brute_force(docs, texts):
    got = {r["doc_id"]: r for r in scan_licenses(docs).collect()}
    assert set(got) == set(texts)
    for doc_id, text in texts.items():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        found = [(i, v) for k, v in PHRASES.items() for i in range(len(words)) if words[i : i + len(k.split())] == k.split()]
        starts = [i for i, _ in found]
        want = (len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({v for _, v in found})))
        assert tuple(got[doc_id][c] for c in ("n_words", "n_base", "first_word", "last_word", "base_labels")) == want


@pytest.mark.parametrize("extra, found", [("", 1), ("really ", 1), ("word " * 40, 0)])
def test_notice_with_added_words(spark, extra, found):
    notice = f"You may not use this file except in compliance with the License. {extra}You may obtain a copy of the License"
    docs = spark.createDataFrame([(1, f"Text before. {notice} at http://www.apache.org/licenses/LICENSE-2.0")], "doc_id long, text string")
    spans = license_spans(docs).collect()
    assert len(spans) == found
    assert all(s["label"] == "apache-2" and s["first_word"] == 2 for s in spans)


@pytest.mark.parametrize("added", ["", "really "])
def test_short_notice_repeated_without_a_gap(spark, added):
    notice = f"Licensed under a Creative {added}Commons Attribution ShareAlike License. "
    spans = license_spans(spark.createDataFrame([(1, notice * 10)], "doc_id long, text string")).collect()
    assert [s["label"] for s in spans] == ["cc-by-sa"] * 10
