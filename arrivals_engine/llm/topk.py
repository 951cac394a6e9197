"""Exact top-k search by inner product with MaxScore pruning.

Every dimension is a query term and every vector has a posting in it.  A query's
smallest terms are non-essential: by the product of lengths, together they add
too little to lift a vector of middling score over the query's k-th best.  The
essential terms are summed for all vectors, and the others are probed only for
vectors that can still compete.  That takes a k-th best score from the start:
each block of queries is searched in itself first.  Each shard gives its best k
per query, and shards are merged in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from arrivals_engine.workspace import checkpointed, table_path

SHARD_ROWS = 32_768  # vectors per shard
QUERY_ROWS = 4096  # queries per block
FIRST_STEP, LAST_STEP = 128, 4096  # vectors that one pruning step looks at; steps grow as scores settle
PROBES = 1 << 16  # vectors probed at once
WEAK_SHARE = 0.1  # of the k-th best score that non-essential terms may reach

BLOCK_SCHEMA = "block int, ids binary, terms binary"
HITS_SCHEMA = "query_id long, vec_id long, score long"

Block = tuple[np.ndarray, np.ndarray]  # ids, and one row of terms for each


def scaled_vectors(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``terms``: each component times ``scale``, rounded down.

    Vectors that are null, or hold a null or non-finite component, are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("terms")
    )


def to_matrix(ids: pd.Series, terms: pd.Series) -> Block:
    """Vectors sorted by id; short ones are filled up with zeros."""
    out = np.zeros((len(ids), max(map(len, terms), default=0)))
    for row, values in zip(out, terms):
        row[: len(values)] = values
    order = np.argsort(ids.to_numpy(), kind="stable")
    return ids.to_numpy(np.int64)[order], out[order]


def _blocks(vectors: DataFrame, rows: int) -> tuple[DataFrame, int]:
    """Vectors in numbered blocks of about ``rows`` rows, packed as bytes."""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        ids, terms = to_matrix(group["vec_id"], group["terms"])
        return pd.DataFrame({"block": group["block"].iloc[:1], "ids": [ids.tobytes()], "terms": [terms.tobytes()]})

    n = max(1, -(-vectors.count() // rows))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias("block")
    return vectors.select("vec_id", "terms", block).groupBy("block").applyInPandas(pack, BLOCK_SCHEMA), n


def _unpack(ids: bytes, terms: bytes) -> Block:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(terms).reshape(len(ids), -1)


def search_shard(queries: Block, shard: Block, k: int, least: np.ndarray | None = None) -> tuple[pd.DataFrame, int]:
    """The ``k`` best vectors of one shard for each query, ties to smaller ids,
    and how many pairs were probed.

    ``least`` holds a score for each query that its k-th best vector reaches at
    least.  Whole scores are exact: in single precision while they stay below
    2**24, else in double precision up to 2**53.
    """
    (q_ids, q), (ids, x) = queries, shard
    width = max(q.shape[1], x.shape[1])
    q, x = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (q, x))
    lengths = np.sqrt((x * x).sum(1))
    if np.sqrt((q * q).sum(1)).max(initial=0) * lengths.max(initial=0) < 1 << 23:
        q, x = q.astype(np.float32), x.astype(np.float32)
    order = np.argsort(np.abs(q), axis=1)
    # Length of a query's terms up to each one, from the smallest on.
    joint = np.sqrt(np.cumsum(np.take_along_axis(q.astype(float) ** 2, order, 1), axis=1))
    threshold = np.full(len(q), -np.inf) if least is None else least.astype(float)
    row, at, score, probed = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), 0
    start, step = 0, FIRST_STEP
    while start < len(x):
        part, longest = x[start : start + step], lengths[start : start + step].max()
        n_weak = (joint * longest <= WEAK_SHARE * threshold[:, None]).sum(1)
        weak = np.zeros(q.shape, bool)
        np.put_along_axis(weak, order, np.arange(width) < n_weak[:, None], 1)
        reach = np.where(n_weak > 0, np.take_along_axis(joint, np.maximum(n_weak - 1, 0)[:, None], 1)[:, 0], 0) * longest
        known = np.where(weak, 0, q) @ part.T
        # One is less than scores, which are whole, can differ by; it absorbs rounding.
        enough = np.where(np.isfinite(threshold), threshold - reach - 1, -np.inf).astype(known.dtype)
        r, c = np.nonzero(known >= enough[:, None])
        other = q_ids[r] != ids[c + start]
        r, c = r[other], c[other]
        rest = np.where(weak, q, 0)
        added = [np.einsum("ij,ij->i", rest[r[i : i + PROBES]], part[c[i : i + PROBES]]) for i in range(0, len(r), PROBES)]
        probed += len(r)
        row, at = np.concatenate([row, r]), np.concatenate([at, c + start])
        score = np.concatenate([score, known[r, c] + np.concatenate([[], *added])])
        best = np.lexsort((at, -score, row))
        row, at, score = row[best], at[best], score[best]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        row, at, score = (v[place < k] for v in (row, at, score))
        last = place[place < k] == k - 1
        threshold[row[last]] = np.maximum(threshold[row[last]], score[last])
        start, step = start + step, min(2 * step, LAST_STEP)
    return pd.DataFrame({"query_id": q_ids[row], "vec_id": ids[at], "score": np.rint(score).astype(np.int64)}), probed


def least_scores(queries: Block, k: int) -> np.ndarray:
    """For each query the k-th best score among the other queries of its block.

    Queries are vectors too, so their k-th best vector scores at least as much.
    """
    ids, q = queries
    if len(ids) <= k:
        return np.full(len(ids), -np.inf)
    scores = q @ q.T
    scores[ids[:, None] == ids] = -np.inf
    return np.partition(scores, -k, axis=1)[:, -k]


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    ``vectors`` has ``vec_id`` (unique) and ``terms`` (whole numbers); ``is_query``
    picks the queries among them.  A query is never its own result.  Ties go to
    the smaller ``vec_id``; with fewer candidates than ``k`` all are returned.
    """

    def start(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["least"] = [least_scores(_unpack(*q), k).tobytes() for q in zip(batch["ids"], batch["terms"])]
            yield batch

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for q_ids, q, least, ids, x in batch.itertuples(index=False):
                yield search_shard(_unpack(q_ids, q), _unpack(ids, x), k, np.frombuffer(least))[0]

    vectors = checkpointed(vectors)
    queries, n = _blocks(vectors.where(is_query), QUERY_ROWS)
    queries = queries.mapInPandas(start, BLOCK_SCHEMA + ", least binary")
    # Every shard meets every block of queries, one pair at a time.
    shards, _ = _blocks(vectors, SHARD_ROWS)
    shards = shards.select(
        F.col("block").alias("shard"), F.col("ids").alias("shard_ids"), F.col("terms").alias("shard_terms"),
        F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("block"),
    )
    pairs = shards.join(queries, "block").repartition("block", "shard").select("ids", "terms", "least", "shard_ids", "shard_terms")
    hits = pairs.mapInPandas(search, HITS_SCHEMA)
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def run_nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best matches for every twentieth vector."""
    vectors = scaled_vectors(spark.read.parquet(table_path(source_dir, "embeddings")))
    return top_k(vectors, F.col("vec_id") % 20 == 0).select("query_id", "rank", "vec_id", "score")
