"""Quality rules: simple counts and a likelihood ratio for every document.

Word pairs are hashed into a fixed number of buckets.  Two multinomials are
counted over them: one from trusted documents, one from the whole corpus.  A
document's score is the mean log-likelihood ratio of its word pairs, so long
and short texts compare alike.  Scores spread less in a large corpus than in a
small one, so the least score to keep comes from those of the trusted documents.
For that, each of them is scored without the trust in its own words, as a new
document would be.  Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivals_engine.workspace import checkpointed, table_path

BUCKETS = 1 << 14
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 3  # words in a repeated passage

FOLDS = 8  # parts of the trusted documents; each is scored by the others

POSITION_BITS = 24  # hold a word's place beside a hash; longer texts keep both apart

# One trusted document, and one more in so many, may score below the least score
# to keep, so that a single wrong label does not open the filter.
STRAYS = 10_000
SCORE_STEPS = 10_000  # steps per unit of score in which scores are counted


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The words of a text; null and blank texts have none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def repeated_words(hashes: Column) -> Column:
    """How many words lie in a ``WINDOW``-word passage that occurs twice or more.

    Passages are sorted by hash, so equal ones become neighbours, and neighbours
    are compared word by word.  The place of a passage stands in the low bits of
    its hash, or beside it in a text with more words than those can number.
    """
    low = F.lit((1 << POSITION_BITS) - 1)
    packed = _repeated_words(
        hashes,
        lambda h, i: h.bitwiseAND(F.lit(~((1 << POSITION_BITS) - 1))).bitwiseOR(i.cast("long")),
        lambda x: x.bitwiseAND(low),
        lambda x, y: F.shiftright(x.bitwiseXOR(y), POSITION_BITS) == 0,
    )
    apart = _repeated_words(
        hashes,
        lambda h, i: F.struct(h.alias("hash"), i.cast("long").alias("at")),
        lambda x: x["at"],
        lambda x, y: x["hash"] == y["hash"],
    )
    return F.when(F.size(hashes) <= 1 << POSITION_BITS, packed).otherwise(apart)


def _repeated_words(hashes: Column, key, place, alike) -> Column:
    def same(keys: Column, x: Column, i: Column) -> Column:
        y = F.get(keys, i)
        at, other = place(x).cast("int"), place(y).cast("int")
        equal = alike(x, y)
        for k in range(WINDOW):
            equal = equal & (F.get(hashes, at + k) == F.get(hashes, other + k))
        return F.coalesce(equal, F.lit(False))

    def count(keys: Column) -> Column:
        repeats = F.filter(keys, lambda x, i: same(keys, x, i - 1) | same(keys, x, i + 1))
        places = F.array_sort(F.transform(repeats, place))
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
        return F.aggregate(
            places,
            start,
            lambda acc, p: F.struct((acc["n"] + p + WINDOW - F.greatest(acc["end"], p)).alias("n"), (p + WINDOW).alias("end")),
            lambda acc: acc["n"],
        )

    passages = F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
        lambda h, i: key(F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)), i),
    )
    return bind(F.sort_array(passages), count)


def ngram_buckets(hashes: Column) -> Column:
    """Buckets of all single words and neighbouring pairs."""
    single = F.transform(hashes, lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))
    pairs = F.transform(
        F.slice(hashes, 2, F.size(hashes)), lambda h, i: F.pmod(F.xxhash64(F.get(hashes, i), h), F.lit(BUCKETS)).cast("int")
    )
    return F.concat(single, pairs)


def word_hashes(text: Column) -> Column:
    return F.transform(words_of(text), lambda w: F.xxhash64(w))


def fold_of(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(FOLDS)).cast("int")


def constant(values: np.ndarray) -> Column:
    return F.split(F.lit(" ".join(map(repr, values.ravel().tolist()))), " ").cast("array<double>")


def log_ratios(docs: DataFrame, trusted: DataFrame) -> tuple[Column, Column]:
    """The log-likelihood ratio of every bucket, trusted to raw, as a constant.

    The second constant has the ratios once per fold, one after the other, each
    time without the trusted documents of that fold.  ``trusted`` holds the
    ``doc_id`` of trusted documents, each once; there may be any number.
    Without trusted documents all ratios are 0.
    """
    # A hash join, because a merge join would sort the texts.
    folds = trusted.select("doc_id", fold_of(F.col("doc_id")).alias("fold")).hint("shuffle_hash")
    marked = docs.join(folds, "doc_id", "left")
    counts = (
        marked.select("fold", F.explode(bind(word_hashes(F.col("text")), ngram_buckets)).alias("bucket"))
        .groupBy("bucket", "fold")
        .agg(F.count("*").alias("n"))
    )
    raw, good = np.zeros(BUCKETS), np.zeros((FOLDS, BUCKETS))
    for bucket, fold, n in counts.collect():  # at most BUCKETS * (FOLDS + 1) rows
        raw[bucket] += n
        if fold is not None:
            good[fold, bucket] += n
    if not good.any():
        return constant(np.zeros(BUCKETS)), constant(np.zeros(FOLDS * BUCKETS))

    def ratios(some: np.ndarray) -> np.ndarray:
        shift = np.log(some.sum(-1, keepdims=True) + BUCKETS) - np.log(raw.sum() + BUCKETS)
        return np.log((some + 1) / (raw + 1)) - shift

    return constant(ratios(good.sum(0))), constant(ratios(good.sum(0) - good).round(5))


def least_score(measured: DataFrame, trusted: DataFrame) -> float:
    """The score that all trusted documents reach but one, and one more in ``STRAYS``.

    ``new_score`` of ``measured`` is the score without a document's own fold.
    Documents that fail the other rules do not count.  Without trusted documents
    every score is enough.
    """
    steps = (
        measured.where(~F.col("base_failed"))
        .join(trusted.select("doc_id"), "doc_id", "left_semi")
        .groupBy(F.floor(F.col("new_score") * SCORE_STEPS).alias("step"))
        .agg(F.count("*").alias("n"))
        .collect()
    )
    strays = 1 + sum(r["n"] for r in steps) // STRAYS
    for step, n in sorted(steps):
        if n > strays:
            return step / SCORE_STEPS
        strays -= n
    return -math.inf


def apply_quality_rules(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Replace ``text`` by counts, ``score``, ``base_failed`` and ``kept``.

    ``docs`` has ``doc_id`` and ``text``; its other columns stay, except that
    columns named like a result are replaced.  A null text counts as empty, has
    no words and fails.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    ratios, fold_ratios = log_ratios(docs.select("doc_id", "text"), trusted)
    start = fold_of(F.col("doc_id")) * BUCKETS

    def mean_ratios(buckets: Column) -> Column:
        mean = lambda ratio: F.aggregate(buckets, F.lit(0.0), lambda acc, b: acc + ratio(b)) / F.greatest(F.size(buckets), F.lit(1))
        return F.struct(
            mean(lambda b: F.get(ratios, b)).alias("score"), mean(lambda b: F.get(fold_ratios, start + b)).alias("new_score")
        )

    measured = bind(
        F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)),
        lambda h: F.struct(
            F.size(h).cast("long").alias("n_words"),
            repeated_words(h).alias("n_repeat_words"),
            bind(ngram_buckets(h), mean_ratios).alias("means"),
        ),
    )
    out = docs.withColumns(
        {
            "_m": measured,
            "word_chars": F.length(F.regexp_replace(text, SPACES, "")).cast("long"),
            "n_symbols": F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long"),
            "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        }
    )
    names = ("n_words", "n_repeat_words", "means.score", "means.new_score")
    out = out.withColumns({c.split(".")[-1]: F.col(f"_m.{c}") for c in names}).drop("_m", "text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    out = checkpointed(out.withColumn("base_failed", failed))
    return out.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score(out, trusted))).drop("new_score")


def trusted_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents that people marked as good."""
    labels = spark.read.parquet(table_path(source_dir, "labels"))
    return labels.where("quality = 1").select("doc_id").distinct()


def run_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    return apply_quality_rules(docs.select("doc_id", "text"), trusted_documents(spark, source_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )
