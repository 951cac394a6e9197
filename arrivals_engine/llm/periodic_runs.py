"""Stretches of text that repeat one phrase over and over.

A run is a stretch of words in which every word equals the one ``period`` words
before it.  The search looks at each text's suffixes (the text from every word
on).  Suffixes that start with the same words form classes, and classes are
united from the longest shared beginning down.  Each class keeps its positions
in order.  Where a union makes two positions neighbours that lie no further
apart than the words they share, the words between them repeat: that is a run,
and its length follows from the shared beginning.  Every run shows up this way
exactly once with its smallest period.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 24  # words in a run
MIN_REPEATS = 3  # a run holds its phrase at least so often

MIX = np.uint64(0x9E3779B97F4A7C15)

Run = tuple[int, int, int]  # start, length, period


def has_repeat(ids: np.ndarray, length: int) -> bool:
    """Whether ``length`` words in a row may occur twice (never misses any)."""
    n = len(ids) - length + 1
    if n < 2:
        return False
    values = (ids.astype(np.uint64) + np.uint64(1)) * MIX
    values ^= values >> np.uint64(29)
    sums = np.zeros(n, np.uint64)
    for k in range(length):
        sums = sums * MIX + values[k : k + n]
    sums.sort()
    return bool((sums[1:] == sums[:-1]).any())


def suffix_order(ids: np.ndarray) -> np.ndarray:
    """Starts of all suffixes, sorted by the words that follow."""
    n, step = len(ids), 1
    rank = np.unique(ids, return_inverse=True)[1] + 1
    while rank.max() < n:
        later = np.zeros(n, np.int64)
        later[:-step] = rank[step:]
        rank = np.unique(rank * (n + 1) + later, return_inverse=True)[1] + 1
        step *= 2
    return np.argsort(rank)


def shared_words(ids: list[int], order: list[int]) -> list[int]:
    """How many words each suffix shares with the one before it in ``order``."""
    n = len(ids)
    before = [-1] * n
    for a, b in zip(order, order[1:]):
        before[b] = a
    shared, same = [0] * n, 0
    for i in range(n):  # the next suffix shares at most one word less
        j = before[i]
        if j < 0:
            same = 0
            continue
        while i + same < n and j + same < n and ids[i + same] == ids[j + same]:
            same += 1
        shared[i] = same
        same = max(same - 1, 0)
    return [shared[i] for i in order]


def unite(large: list[int], small: list[int]) -> list[tuple[int, int]]:
    """Move the positions of ``small`` into ``large``; both are in order.

    Returns the pairs that have become neighbours.
    """
    new = []
    for k, p in enumerate(small):
        at = bisect_left(large, p)
        if at > 0 and (k == 0 or small[k - 1] < large[at - 1]):
            new.append((large[at - 1], p))
        if at < len(large) and (k + 1 == len(small) or large[at] < small[k + 1]):
            new.append((p, large[at]))
    if len(small) < 8:
        for p in small:
            insort(large, p)
    else:
        large += small
        large.sort()  # joins two sorted runs in one pass
    return new


def find_runs(words: list[bytes], min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> list[Run]:
    """All runs of ``words`` that no neighbouring word extends, by start and period."""
    if min_repeats < 2:
        raise ValueError("a run holds its phrase at least twice")
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    # A run shares all but its first period with itself one period on.
    least = -(-min_length * (min_repeats - 1) // min_repeats)
    if not has_repeat(ids, least):
        return []
    order = suffix_order(ids).tolist()
    ids = ids.tolist()
    shared = shared_words(ids, order)
    parent = list(range(len(ids)))
    members: dict[int, list[int]] = {}

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    runs = []
    for r in sorted((r for r, same in enumerate(shared) if same >= least), key=lambda r: -shared[r]):
        a, b = root(order[r - 1]), root(order[r])
        one, other = members.pop(a, None) or [a], members.pop(b, None) or [b]
        if len(one) < len(other):
            a, b, one, other = b, a, other, one
        for i, j in unite(one, other):
            period = j - i
            length = period + shared[r]
            whole = i == 0 or ids[i - 1] != ids[j - 1]
            if whole and length >= max(min_length, min_repeats * period):
                runs.append((i, length, period))
        parent[b] = a
        members[a] = one
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words left when each run keeps only its first period."""
    if not runs:
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Runs of every document (``doc_id``, ``text``) and its text without them.

    Returns ``doc_id``, ``runs`` (``start``, ``length``, ``period`` in words, by
    start and period) and ``collapsed``: all words but the repeats, with one
    space between them.  Words are split at ASCII white space.  A null or blank
    text has no runs and collapses to an empty text.  Other columns are
    ignored, rows without a ``doc_id`` left out, and repeated rows judged one by one.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, left = [], []
            for text in batch["text"]:
                words = bytes(text or b"").split()
                runs = find_runs(words, min_length, min_repeats)
                found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                left.append(b" ".join(without_repeats(words, runs)).decode())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "runs": found, "collapsed": left})

    texts = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInPandas(search, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def summarize_runs(found: DataFrame) -> DataFrame:
    """One line per document: its number of runs, the run that repeats its
    phrase most often (ties: the first one, then the shorter period; all null
    without runs) and digests of all runs and of the collapsed text."""
    # Quotients of numbers below 2**26 differ as doubles whenever they differ at all.
    ranked = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("repeats"), r["start"], r["period"], r["length"]))
    top = F.array_min(ranked)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.withColumn("_top", top).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("_top.start").alias("start"),
        F.col("_top.length").alias("length"),
        F.col("_top.period").alias("period"),
        F.expr("1000 * _top.length div _top.period").alias("exponent_milli"),
        F.sha2(F.encode(listed, "UTF-8"), 256).alias("runs_sha256"),
        F.sha2(F.encode("collapsed", "UTF-8"), 256).alias("collapsed_sha256"),
    )
