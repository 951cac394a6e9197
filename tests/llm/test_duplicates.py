"""Near duplicates and repeated text, compared with brute force."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from arrivals_engine.llm import near_duplicates, repeated_text
from tests.llm.conftest import made_up_text


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def expected_groups(texts: dict) -> dict:
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_groups_equal_brute_force(docs, texts):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == expected_groups(texts)


def test_large_cluster_is_split_without_losing_links(spark, monkeypatch):
    """Chains of small changes, more than one task compares at a time."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 6)
    monkeypatch.setattr(near_duplicates, "LANDMARKS", 2)
    texts = {}
    for family in range(2):
        words = made_up_text(10 + family, 120).split(" ")
        for i in range(20):
            words[(7 * i) % 120] = f"new{family}x{i}"
            texts[100 * family + i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == expected_groups(texts)


def test_texts_with_shared_passages_are_compared_once(spark, monkeypatch):
    """Texts that quote passages of one pool are similar only if little else differs."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 10)
    compared = []
    links_in_blocks = near_duplicates.links_in_blocks

    def counted(members):
        compared.append(members.count())
        return links_in_blocks(members)

    monkeypatch.setattr(near_duplicates, "links_in_blocks", counted)
    pool = [made_up_text(200 + i, 50) for i in range(8)]
    texts = {}
    for i, quoted in enumerate(itertools.combinations(pool, 3)):
        texts[i] = " ".join([made_up_text(300 + i, 80), *quoted])
    texts |= {100 + i: texts[i] + " one more word" for i in range(5)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == expected_groups(texts)
    assert sum(compared) <= len(texts)


@pytest.mark.parametrize("block_bytes", [2_000_000, 3000])
def test_repeats_equal_brute_force(docs, texts, monkeypatch, block_bytes):
    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(repeated_text, "GROUP_BYTES", 20_000)
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in repeated_text.remove_repeats(docs).collect()}
    seen, want = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = [True] * 100
            seen.add(data[i : i + 100])
        spans = sum(g and not before for before, g in zip([False, *gone], gone))
        want[doc_id] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    assert got == want


@pytest.mark.parametrize("pivots", [2, 16_000])
@pytest.mark.parametrize("letters", [1, 2, 26])
@pytest.mark.parametrize("period", [7, 130, 1500])
def test_suffixes_are_in_order(monkeypatch, letters, period, pivots):
    """Also where most suffixes agree far beyond the depth of the quicksort."""
    monkeypatch.setattr(repeated_text, "PIVOTS", pivots)
    rng = np.random.default_rng(period)
    raw = np.resize(rng.integers(97, 97 + letters, period), 1500).astype(np.uint8)
    raw[rng.integers(0, len(raw), 4)] = [0, 96, 200, 255]
    starts = rng.permutation(len(raw) - repeated_text.LENGTH + 1)
    order, group = repeated_text.equal_suffixes(repeated_text.words_at(raw), starts)
    got = [raw[s : s + repeated_text.LENGTH].tobytes() for s in starts[order]]
    assert got == sorted(got) and sorted(order) == list(range(len(starts)))
    assert np.array_equal(np.diff(group) == 1, [a != b for a, b in zip(got, got[1:])])


def test_no_documents(docs):
    none = docs.where("false")
    assert near_duplicates.near_duplicate_groups(none).collect() == []
    assert repeated_text.remove_repeats(none).collect() == []


def test_texts_without_a_partner_are_not_shuffled(spark):
    docs = spark.createDataFrame([(i, made_up_text(i, 40)) for i in range(20)], "doc_id long, text string")
    some = near_duplicates.with_texts(spark.createDataFrame([(3,), (7,)], "doc_id long"), docs)
    assert "Exchange hashpartitioning" not in some._jdf.queryExecution().executedPlan().toString()
    assert {r["doc_id"]: r["text"] for r in some.collect()} == {i: made_up_text(i, 40) for i in (3, 7)}
