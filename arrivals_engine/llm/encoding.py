"""BPE encoding that reuses the work done on shared passages.

A rolling hash cuts each text where its own content says so, so a passage that
several documents share falls into the same chunks in each of them.  Documents
are brought together by their smallest chunk hash, and each chunk is encoded
once there.  Chunks are cut without regard to tokens, so every join is repaired:
the text around it is encoded again, from the last place before the join to the
first place after it where the split rule always starts a new token.  A chunk
without such a place becomes part of the join.  The ids therefore equal those of
the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivals_engine.llm.tokens import ByteBpe, load_bpe, vocabulary_path
from arrivals_engine.workspace import table_path

WINDOW = 8  # bytes in the rolling hash
CHUNK_BITS = 10  # chunks have 2**10 bytes on average
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A space before a visible ASCII character always starts a token.
TOKEN_START = re.compile(rb" (?=[!-~])")

# Encoded chunks that one task keeps; documents arrive sorted, so old ones are
# no longer needed when the store is emptied.
CHUNKS_KEPT = 20_000

# Documents per output batch; keeps Arrow batches small when texts are long.
BATCH_DOCS = 256


def content_cuts(data: bytes) -> list[int]:
    """Where ``data`` is cut; depends only on the few bytes before each cut.

    Inside a repeating run only the first of many close cuts counts.
    """
    if len(data) <= WINDOW:
        return []
    raw = np.frombuffer(data, np.uint8).astype(np.uint64)
    n = len(raw) - WINDOW + 1
    rolling = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        rolling = rolling * MULTIPLIER + raw[k : k + n]
    cuts = np.flatnonzero((rolling * MULTIPLIER) >> np.uint64(64 - CHUNK_BITS) == 0) + WINDOW
    return cuts[np.diff(cuts, prepend=-64) > 32].tolist()


def chunks_of(data: bytes) -> list[bytes]:
    cuts = [0, *content_cuts(data), len(data)]
    return [data[a:b] for a, b in zip(cuts, cuts[1:]) if a < b]


class ChunkEncoder:
    """Encodes texts; each distinct chunk is encoded once while it is kept."""

    def __init__(self, bpe: ByteBpe):
        self.bpe = bpe
        self.known: dict[bytes, tuple[int, int, np.ndarray]] = {}

    def _inside(self, chunk: bytes) -> tuple[int, int, np.ndarray]:
        """First and last sure token start in ``chunk``, and the ids between."""
        if chunk not in self.known:
            if len(self.known) >= CHUNKS_KEPT:
                self.known.clear()
            starts = [m.start() for m in TOKEN_START.finditer(chunk)] or [-1]
            ids = self.bpe.encode(chunk[starts[0] : starts[-1]].decode()) if len(starts) > 1 else np.empty(0, "<u4")
            self.known[chunk] = (starts[0], starts[-1], ids)
        return self.known[chunk]

    def encode(self, data: bytes) -> np.ndarray:
        parts, at, open_from = [], 0, 0
        for chunk in chunks_of(data):
            first, last, ids = self._inside(chunk)
            if first >= 0:
                parts += [self.bpe.encode(data[open_from : at + first].decode()), ids]
                open_from = at + last
            at += len(chunk)
        parts.append(self.bpe.encode(data[open_from:].decode()))
        return np.concatenate(parts)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``ids`` (little-endian unsigned 32-bit integers) and
    ``decoded`` (the text that the ids stand for).  A null text counts as empty
    and gives no ids.  Rows without a ``doc_id`` are left out.
    """

    def with_route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["route"] = [
                min((xxhash.xxh3_64_intdigest(c) >> 1 for c in chunks_of(t.encode())), default=0) for t in batch["text"]
            ]
            yield batch

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = ChunkEncoder(load_bpe(vocabulary))
        for batch in batches:
            for i in range(0, len(batch), BATCH_DOCS):
                part = batch.iloc[i : i + BATCH_DOCS]
                ids = [encoder.encode(t.encode()) for t in part["text"]]
                yield pd.DataFrame(
                    {"doc_id": part["doc_id"], "ids": [x.tobytes() for x in ids], "decoded": [encoder.bpe.decode(x) for x in ids]}
                )

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    return (
        texts.mapInPandas(with_route, "doc_id long, text string, route long")
        # Ranges split a large group of copies, as doc_id tells its rows apart.
        .repartitionByRange("route", "doc_id")
        .sortWithinPartitions("route", "doc_id")
        .mapInPandas(encode, "doc_id long, ids binary, decoded string")
    )


def run_encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    encoded = encode_documents(docs, vocabulary_path())
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
