"""Document quality by a byte-level convolutional network in numpy.

A document's UTF-8 bytes are cut into overlapping chunks that cover all of it.
Each chunk passes learned filters whose strongest answers are kept (max
pooling) and weighted into a logit; the mean logit of all chunks gives the
document's probability.  The network is trained on the Spark driver from a
bounded sample of labelled documents; scoring runs in Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivals_engine.workspace import table_path

CHUNK, STEP = 256, 192  # bytes in a chunk, and from one chunk to the next
WIDTH, STRIDE = 8, 4  # bytes under a filter, and from one place to the next
DIMENSIONS, FILTERS = 8, 48
TRAIN_DOCS = 6000  # labelled documents that training looks at, at most
TRAIN_CHUNKS = 12  # chunks of each of them, spread evenly over the document
SCORE_CHUNKS = 512  # chunks that are scored at once


def chunk_matrix(text: str | None) -> np.ndarray:
    """All chunks of a text, the last one filled up with zeros; at least one."""
    data = (text or "").encode()
    n = max(1, -(-(len(data) - (CHUNK - STEP)) // STEP))
    raw = np.zeros((n - 1) * STEP + CHUNK, np.uint8)
    raw[: len(data)] = np.frombuffer(data, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(raw, CHUNK)[::STEP]


@dataclass
class ByteNetwork:
    """``letters`` gives each byte a vector; ``filters`` run over them."""

    letters: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def random(cls, seed: int) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        draw = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        n = WIDTH * DIMENSIONS
        return cls(draw(0.5, 256, DIMENSIONS), draw(n**-0.5, n, FILTERS), draw(0, FILTERS), draw(0.1, FILTERS), draw(0, 1))

    def parameters(self) -> list[np.ndarray]:
        return [self.letters, self.filters, self.bias, self.weights, self.offset]

    def windows(self, chunks: np.ndarray) -> np.ndarray:
        flat = self.letters[chunks].reshape(len(chunks), CHUNK * DIMENSIONS)
        view = np.lib.stride_tricks.sliding_window_view(flat, WIDTH * DIMENSIONS, axis=1)
        return np.ascontiguousarray(view[:, :: STRIDE * DIMENSIONS])

    def logits(self, chunks: np.ndarray) -> np.ndarray:
        answers = (self.windows(chunks) @ self.filters).max(1) + self.bias
        return np.maximum(answers, 0) @ self.weights + self.offset

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss, in the order of ``parameters``."""
        windows = self.windows(chunks)
        answers = windows @ self.filters
        at = answers.argmax(1)
        top = np.maximum(np.take_along_axis(answers, at[:, None], 1)[:, 0] + self.bias, 0)
        error = (1 / (1 + np.exp(-(top @ self.weights + self.offset))) - labels) / len(labels)
        back = error[:, None] * self.weights * (top > 0)
        seen = windows[np.arange(len(chunks))[:, None], at]  # chunk, filter, values under it
        letters = np.zeros_like(self.letters)
        under = chunks[np.arange(len(chunks))[:, None, None], at[..., None] * STRIDE + np.arange(WIDTH)]
        to_letters = (back[..., None] * self.filters.T).reshape(-1, DIMENSIONS)
        for d in range(DIMENSIONS):
            letters[:, d] = np.bincount(under.ravel(), to_letters[:, d], 256)
        return [letters, np.einsum("bf,bfn->nf", back, seen), back.sum(0), error @ top, error.sum(keepdims=True)]

    def score(self, text: str | None) -> float:
        chunks = chunk_matrix(text)
        total = sum(float(self.logits(chunks[i : i + SCORE_CHUNKS]).sum()) for i in range(0, len(chunks), SCORE_CHUNKS))
        return float(1 / (1 + np.exp(-np.clip(total / len(chunks), -50, 50))))


def train(chunks: np.ndarray, labels: np.ndarray, steps: int = 500, batch: int = 256, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fit a network to labelled chunks with Adam; equal input, equal result."""
    net, rng = ByteNetwork.random(seed), np.random.default_rng(seed)
    mean, spread = ([np.zeros_like(p) for p in net.parameters()] for _ in range(2))
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(chunks), batch)
        speed = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for p, g, m, s in zip(net.parameters(), net.gradients(chunks[rows], labels[rows]), mean, spread):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= (speed * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return net


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def fit_quality_model(docs: DataFrame, labels: DataFrame, most: int = TRAIN_DOCS) -> ByteNetwork | None:
    """Train on at most ``most`` labelled documents, picked by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  Held-out
    documents never take part.  Without labels there is no model.
    """

    def spread_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, quality, text in batch.itertuples(index=False):
                chunks = chunk_matrix(text)
                some = np.unique(np.linspace(0, len(chunks) - 1, TRAIN_CHUNKS).astype(int))
                rows.append((doc_id, quality, chunks[some].tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "quality", "chunks"])

    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    picked = usable.groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "quality", "text")
    rows = sorted(texts.mapInPandas(spread_chunks, "doc_id long, quality int, chunks binary").collect())
    if not rows:
        return None
    chunks = [np.frombuffer(r["chunks"], np.uint8).reshape(-1, CHUNK) for r in rows]
    return train(np.concatenate(chunks), np.repeat([r["quality"] for r in rows], [len(c) for c in chunks]).astype(np.float32))


def quality_score(text: str, model: ByteNetwork | None) -> Column:
    """Score of the texts in column ``text``, from 0 to 1.

    Null and empty texts are scored like a chunk of zeros.  Without a model
    every score is 0.5.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) if model else 0.5 for t in texts], dtype="float64")

    return score(text)


def score_quality(docs: DataFrame, model: ByteNetwork | None) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every document."""
    return docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), quality_score("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def run_score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    labels = spark.read.parquet(table_path(source_dir, "labels"))
    return score_quality(docs, fit_quality_model(docs, labels))
