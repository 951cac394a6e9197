"""Encoding and packing, compared with the tokenizers library."""

from __future__ import annotations

import zlib
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from arrivals_engine.llm.encoding import chunks_of, encode_documents
from arrivals_engine.llm.packing import fullest_combination, pack_pieces, packing_plan, token_pieces
from arrivals_engine.llm.tokens import load_bpe


def expected_ids(vocabulary: str, text: str | None) -> np.ndarray:
    return np.array(Tokenizer.from_file(vocabulary).encode(text or "", add_special_tokens=False).ids, "<u4")


def test_ids_and_text_equal_the_library(docs, texts, vocabulary):
    got = {r["doc_id"]: r for r in encode_documents(docs, vocabulary).collect()}
    assert set(got) == set(texts)
    for doc_id, text in texts.items():
        assert bytes(got[doc_id]["ids"]) == expected_ids(vocabulary, text).tobytes(), doc_id
        assert got[doc_id]["decoded"] == (text or "")


@pytest.mark.parametrize("run", [" " * 2_000_000, "\n" * 2_000_000, " \t\n\u00a0" * 500_000], ids=["blanks", "lines", "mixed"])
def test_long_runs_of_blanks(spark, run, vocabulary):
    texts = {1: run, 2: f"a{run}b  c", 3: f"{run}<|endoftext|>{run[1:]} \n.", 4: "short"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: r["ids"] for r in encode_documents(docs, vocabulary).collect()}
    for doc_id, text in texts.items():
        want = expected_ids(vocabulary, text)
        assert bytes(got[doc_id]) == want.tobytes() == load_bpe(vocabulary).encode(text).tobytes(), doc_id
    assert token_pieces(docs.where("doc_id = 2"), vocabulary).agg({"length": "sum"}).first()[0] == 1 + len(expected_ids(vocabulary, texts[2]))


def test_shared_passage_gives_shared_chunks(texts):
    first, second = (set(chunks_of((x * 3 + texts[13]).encode())) for x in ("short ", "another start "))
    assert len(first & second) >= len(first) - 2
    assert b"".join(chunks_of(texts[13].encode())) == texts[13].encode()


def test_fullest_combination_is_the_best_one():
    assert fullest_combination({7: 1, 5: 2, 4: 1, 1: 1}, 16) == [7, 5, 4]
    assert fullest_combination({9: 3}, 10) == [9]
    assert fullest_combination({3: 5}, 10) == [3, 3, 3]


@pytest.mark.parametrize("histogram", [{}, {1024: 3, 1: 2}, {600: 5, 424: 4, 100: 30, 3: 7}])
def test_plan_places_every_piece_once(histogram):
    ranks = {length: [] for length in histogram}
    for length, first, last, *_ in packing_plan(histogram, 1024):
        ranks[length] += range(first, last)
    assert {length: sorted(r) for length, r in ranks.items()} == {length: list(range(n)) for length, n in histogram.items()}


def test_packing_keeps_every_token(docs, texts, vocabulary):
    packed = pack_pieces(token_pieces(docs, vocabulary)).collect()
    by_doc, by_sequence = {}, {}
    for r in packed:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    assert set(by_doc) == set(texts)
    for doc_id, pieces in by_doc.items():
        ids = np.append(expected_ids(vocabulary, texts[doc_id]), 2).astype("<u4")
        pieces.sort(key=lambda r: r["piece"])
        assert [r["start"] for r in pieces[1:]] == [r["start"] + r["length"] for r in pieces[:-1]]
        assert sum(r["length"] for r in pieces) == len(ids)
        for r in pieces:
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes())
        assert len(pieces) == 1 or all(r["length"] == 1024 for r in pieces[1:])
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r["offset"])
        assert pieces[0]["offset"] == 0 and pieces[-1]["offset"] + pieces[-1]["length"] <= 1024
        assert all(a["offset"] + a["length"] == b["offset"] for a, b in pairwise(pieces))


def test_no_documents(docs, vocabulary):
    none = docs.where("false")
    assert pack_pieces(token_pieces(none, vocabulary)).collect() == []
    assert encode_documents(none, vocabulary).collect() == []
