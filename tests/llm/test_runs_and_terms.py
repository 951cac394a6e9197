"""Periodic runs, encoding by ranks and source comparison against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arrivals_engine.llm import byte_encoding, source_divergence
from arrivals_engine.llm.byte_encoding import RankedBpe, encode_by_ranks, ranks_path
from arrivals_engine.llm.periodic_runs import find_runs, periodic_runs, summarize_runs, without_repeats
from arrivals_engine.llm.tokens import SPLIT_PATTERN


def runs_by_trying_all(words, min_length, min_repeats):
    """Every period on its own; a stretch counts with its smallest period only."""
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start:
                length = end - start + period
                inside = any(a <= start and start + length <= a + n for a, n in found)
                if length >= max(min_length, min_repeats * period) and not inside:
                    found[start, length] = period
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_words(rng: random.Random) -> list[bytes]:
    words = []
    while len(words) < rng.choice([0, 5, 40, 120]):
        phrase = rng.choices([b"a", b"b", b"c"], k=rng.randint(1, 7))
        words += phrase * rng.randint(1, 9)
    return words


@pytest.mark.parametrize("limits", [(24, 3), (6, 2), (3, 3), (10, 4)])
def test_runs_equal_brute_force(limits):
    rng = random.Random(3)
    for _ in range(300):
        words = made_up_words(rng)
        assert find_runs(words, *limits) == runs_by_trying_all(words, *limits), words


def test_runs_of_long_texts():
    assert find_runs([b"na"] * 300_000) == [(0, 300_000, 1)]
    words = [b"%d" % (i % 7919) for i in range(60_000)]
    assert find_runs(words) == [(0, 60_000, 7919)]
    assert without_repeats(words, find_runs(words)) == words[:7919]


def test_runs_of_documents(spark, docs, texts):
    found = periodic_runs(docs)
    got = {r["doc_id"]: r for r in found.collect()}
    assert set(got) == set(texts)
    assert [tuple(r) for r in got[10]["runs"]] == [(0, 4000, 1)] and got[10]["collapsed"] == "na"
    assert got[3]["runs"] == [] and got[3]["collapsed"] == got[5]["collapsed"] == ""
    assert got[7]["collapsed"] == "One TWO three"
    lines = {r["doc_id"]: r for r in summarize_runs(found).collect()}
    assert (lines[10]["n_runs"], lines[10]["start"], lines[10]["length"], lines[10]["exponent_milli"]) == (1, 0, 4000, 4_000_000)
    assert lines[3]["n_runs"] == 0 and lines[3]["start"] is None and lines[3]["exponent_milli"] is None
    assert periodic_runs(docs.where("false")).collect() == []
    # The run with most repeats comes first, not the longest one.
    two = spark.createDataFrame([(1, "a b c d e f g h i j " * 4 + "x " * 30)], "doc_id long, text string")
    top = summarize_runs(periodic_runs(two)).first()
    assert (top["n_runs"], top["start"], top["length"], top["period"]) == (2, 40, 30, 1)


@pytest.fixture(scope="module")
def library():
    ranks = RankedBpe(ranks_path()).token_of
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in ranks.items()}, special_tokens={})


def test_ids_equal_the_library(docs, texts, library):
    got = {r["doc_id"]: r for r in encode_by_ranks(docs, ranks_path()).collect()}
    assert set(got) == set(texts)
    for doc_id, text in texts.items():
        assert got[doc_id]["ids"] == library.encode_ordinary(text or ""), doc_id
        assert bytes(got[doc_id]["decoded"]) == (text or "").encode()
    assert encode_by_ranks(docs.where("false"), ranks_path()).collect() == []


def test_every_character_is_split_as_in_the_library(library):
    bpe = RankedBpe(ranks_path())
    points = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for i in range(0, len(points), 40_000):
        text = "".join(f"a{c} {c}1" for c in points[i : i + 40_000])
        assert bpe.encode(text).tolist() == library.encode_ordinary(text)


def test_long_texts_are_cut_where_pieces_start(texts, library, monkeypatch):
    monkeypatch.setattr(byte_encoding, "PART_CHARS", 50)
    bpe = RankedBpe(ranks_path())
    for text in filter(None, texts.values()):
        assert bpe.encode(text).tolist() == library.encode_ordinary(text)


@pytest.mark.parametrize("text", [" " * 2_000_000, "\n" * 500_000 + "end", "x" * 300_000], ids=["blanks", "lines", "letters"])
def test_long_runs_of_one_character(text, vocabulary):
    # The vocabulary file of the other library holds the same tokens.
    bpe = RankedBpe(ranks_path())
    ids = bpe.encode(text)
    assert bpe.decode(ids) == text.encode()
    assert ids.tolist() == Tokenizer.from_file(vocabulary).encode(text, add_special_tokens=False).ids


def divergence_by_hand(rows, min_documents, top):
    """All figures from plain counts; rows are (text, lang, source)."""
    count, held, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        terms = ["".join(c.lower() if c < "\x80" else c for c in term) for term in found]
        count[lang, source].update(terms)
        held[lang].update(set(terms))
        groups[lang].add(source)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= min_documents]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        p = {s: shares(count[lang, s]) for s in sources}
        usual = shares(sum((count[lang, s] for s in sources), Counter()))
        gap = lambda a, b: (a - b) ** 2 // b
        for s in sources:
            pairs = [(-sum(gap(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(-gap(p[s][t], usual[t]), t) for t in kept if count[lang, s][t] and p[s][t] > usual[t]]
            for part, items, last in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(items, key=lambda x: (x[0], x[1].encode()))[:last]
                out += [(lang, s, part, item, -v, i + 1) for i, (v, item) in enumerate(ordered)]
    return sorted(out)


# Few bits make many terms share a digest.
@pytest.mark.parametrize("digest_bits", [64, 5])
def test_divergence_equals_brute_force(spark, monkeypatch, digest_bits):
    monkeypatch.setattr(source_divergence, "BLOCK_CELLS", 60)
    rng = random.Random(8)
    words = ["Ab", "ab", "é", "É", "x", "to", "be", "or", "not", "zu", "sein", "été"] + [f"w{chr(97 + i)}" for i in range(26)]
    rows = [
        (" ".join(rng.choices(words, k=rng.randint(0, 30))) + rng.choice(["", "-1 ", "\n_"]), lang, f"s{rng.randint(0, 5)}")
        for lang in ("en", "de") for _ in range(60)
    ]
    rows += [(None, "en", "empty"), ("alone", "fr", None), (None, None, "a"), ("12 34", None, "b")] + rows[:3] * 2
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, n long").repartition(3)
    got = source_divergence.source_divergence(docs, 3, 7, digest_bits)
    assert sorted(map(tuple, got.collect())) == divergence_by_hand(rows, 3, 7)
    assert source_divergence.source_divergence(docs.where(F.lit(False))).collect() == []
