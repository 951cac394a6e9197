"""Top-k search, archive audit and tool calls."""

from __future__ import annotations

import json
import random

import numpy as np
from pyspark.sql import functions as F

from arrivals_engine.llm import archive_audit, topk
from arrivals_engine.llm.tool_calls import link_tool_calls


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 40)
    monkeypatch.setattr(topk, "QUERY_ROWS", 7)
    monkeypatch.setattr(topk, "FIRST_STEP", 8)
    monkeypatch.setattr(topk, "LAST_STEP", 16)
    rng = random.Random(5)
    # Coarse values make many ties; some vectors cannot take part.
    rows = [(i, [rng.choice([-1.5, -0.5, 0.0, 0.25, 1.0]) for _ in range(6)]) for i in range(150)]
    odd = [(200, None), (201, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (202, [float("nan")] * 6), (203, [float("inf")] * 6), (None, [1.0] * 6)]
    vectors = topk.scaled_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    got = topk.top_k(vectors, F.col("vec_id") % 10 == 0, 9).collect()
    found = {}
    for r in got:
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    terms = {i: [int(64 * x // 1) for x in v] for i, v in rows}
    for q in range(0, 150, 10):
        scores = sorted((-sum(a * b for a, b in zip(terms[q], t)), i) for i, t in terms.items() if i != q)[:9]
        assert [found[q][k + 1] for k in range(9)] == [(i, -s) for s, i in scores]
    few = topk.top_k(vectors.where("vec_id < 3"), F.col("vec_id") == 0, 9).collect()
    assert len(few) == 2
    assert topk.top_k(vectors.where("false"), F.col("vec_id") == 0).collect() == []


def test_few_pairs_are_probed():
    # Made-up vectors around common centres, as embeddings of related texts are.
    rng = np.random.default_rng(1)
    x = rng.normal(size=(12_000, 64)) + 1.5 * rng.normal(size=(150, 64))[rng.integers(0, 150, 12_000)]
    x = np.floor(64 * x / np.sqrt((x * x).sum(1))[:, None])
    ids = np.arange(len(x))
    queries, shard = (ids[::20], x[::20]), (ids, x)
    found, probed = topk.search_shard(queries, shard, 20, topk.least_scores(queries, 20))
    assert probed < 0.1 * len(x) * len(x[::20])
    scores = x[::20] @ x.T
    scores[np.arange(0, len(x), 20)[:, None] == ids] = -np.inf
    assert found["score"].tolist() == (-np.sort(-scores, axis=1)[:, :20]).astype(int).ravel().tolist()


def test_audit_finds_damaged_records(spark, monkeypatch):
    monkeypatch.setattr(archive_audit, "RANGE_BITS", 8)
    monkeypatch.setattr(archive_audit, "FAN_BITS", 2)
    columns = "archive long, offset long, record_id long, content binary"
    # Deliberately damaged copies of made-up records.
    rows = [(a, 50 * i, 1000 * a + i, f"record {a} {i}".encode()) for a in range(3) for i in range(200)]
    rows.append((2, 20_000, 2500, None))
    copy = [(a, o, r, b"damaged" if r == 1077 else c) for a, o, r, c in rows if r != 3 and a != 2] + [(0, 99_999, 900, b"new")]
    original, replica = (spark.createDataFrame(x, columns) for x in (rows + rows[:5], copy))
    found = {(r["record_id"], r["status"]) for r in archive_audit.audit_replica(original, replica).collect()}
    lost = {(r, "missing") for a, _, r, _ in rows if a == 2 or r == 3}
    assert found == lost | {(1077, "changed"), (900, "added")}
    assert archive_audit.audit_replica(original, original).collect() == []
    assert archive_audit.audit_replica(original.where("false"), original.where("false")).collect() == []


def test_damaged_copy_beside_a_good_record_is_found(spark):
    columns = "archive long, offset long, record_id long, content string"
    # Deliberately damaged copies at places that also hold the good record.
    rows = [(1, 50 * i, i, f"record {i}") for i in range(40)]
    damaged = spark.createDataFrame(rows + [(1, 50 * i, i, f"recold {i}") for i in range(0, 40, 4)], columns)
    found = {(r["record_id"], r["status"]) for r in archive_audit.audit_replica(spark.createDataFrame(rows, columns), damaged).collect()}
    assert found == {(i, "changed") for i in range(0, 40, 4)}


def test_argument_types(spark):
    # Made-up arguments of a made-up tool.
    kinds = [("n", "DOUBLE", False, None), ("tags", "ARRAY<STRING>", False, None), ("xs", "ARRAY<DOUBLE>", False, None), ("unit", "STRING", False, ["km", "mi"]),
             ("at", "OBJECT<city: STRING, zip: BIGINT>", False, None), ("legs", "ARRAY<OBJECT<km: DOUBLE>>", False, None), ("a+b", "BOOLEAN", False, None)]
    tools = spark.createDataFrame([("t", kinds)], "tool string, parameters array<struct<name string, type string, required boolean, allowed array<string>>>")
    good = ['{"n": 1.5}', '{"n": 22.75}', '{"n": 3}', '{"n": 1e300}', '{"tags": []}', '{"tags": ["x"]}', '{"xs": [1, 2.5]}', '{"xs": []}', '{"unit": "km"}',
            '{"at": {"zip": 7, "city": "Oslo"}}', '{"legs": [{"km": 2.25}]}', '{"legs": []}', '{"a+b": true}', "{}"]
    bad = ['{"n": "1.5"}', '{"tags": [1]}', '{"tags": "x"}', '{"xs": ["1"]}', '{"unit": "m"}', '{"at": {"city": "Oslo"}}', '{"at": {"zip": "7", "city": "Oslo"}}',
           '{"legs": [{"km": "2"}]}', '{"n": 1, "n": 2}', '{"n": null}', '{"other": 1}', "[1]", "{", None]
    calls = spark.createDataFrame([(1, str(i), i, "t", a, []) for i, a in enumerate(good + bad)],
                                  "conv_id long, call_id string, turn long, tool string, arguments string, needs array<string>")
    results = calls.select("conv_id", "call_id", "turn", "tool").withColumnRenamed("tool", "content")
    got = {int(r["call_id"]): r["status"] for r in link_tool_calls(calls, results, tools).collect()}
    assert {a: got[i] for i, a in enumerate(good + bad)} == dict.fromkeys(good, "linked") | dict.fromkeys(bad, "invalid")
    none = link_tool_calls(calls.where("false"), results.where("false"), tools.where("false"))
    assert none.collect() == []


def test_tool_calls(spark):
    # Made-up calls of a made-up tool.
    ok = '{ "place": "Oslo", "days": 3 }'
    calls = [
        (1, "a", 1, "weather", ok, None),
        (1, "a", 9, "weather", "{}", None),
        (1, "b", 3, "weather", ok, ["a", "unknown"]),
        (1, "c", 5, "weather", '{"place": 7}', ["b", "a"]),
        (2, "a", 1, "weather", ok, ["b"]),
        (2, "b", 3, "weather", ok, ["a"]),
        (2, "c", 3, "other", None, []),
        (None, "x", 1, "weather", ok, []),
    ]
    results = [(1, "a", 2, "sun"), (1, "b", 4, 'rain "heavy"'), (2, "a", 2, None), (3, "z", 1, "late")]
    parameters = [("place", "STRING", True), ("days", "BIGINT", False)]
    linked = link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn long, tool string, arguments string, needs array<string>"),
        spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string"),
        spark.createDataFrame([("weather", parameters)], "tool string, parameters array<struct<name string, type string, required boolean>>"),
    )
    got = {(r["conv_id"], r["call_id"]): r for r in linked.collect()}
    assert {k: (r["step"], r["status"]) for k, r in got.items()} == {
        (1, "a"): (0, "linked"),
        (1, "b"): (1, "linked"),
        (1, "c"): (2, "invalid"),
        (2, "a"): (None, "circular"),
        (2, "b"): (None, "circular"),
        (2, "c"): (0, "invalid"),
        (3, "z"): (None, "no_call"),
    }
    line = got[1, "b"]["json"]
    assert line == json.dumps(json.loads(line), sort_keys=True, separators=(",", ":"))
    assert json.loads(line) == {"arguments": {"days": 3, "place": "Oslo"}, "call_id": "b", "result": 'rain "heavy"', "tool": "weather"}
