"""How the vocabulary of each source differs from that of its language.

Terms are counted per task, and what is shuffled afterwards are 64-bit digests
of terms, never the terms themselves.  The least and the greatest term of every
digest show whether two terms share it; counts of such digests are split by
term.  Only the terms that a report names get their text back at the end.
"""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from arrivals_engine.operators.broadcast import bounded_broadcast
from arrivals_engine.workspace import checkpointed, shared_dir, table_path

# Letters and all characters beyond ASCII make terms; A-Z count as a-z.
TERM_BYTES = bytes(b | 32 if chr(b).isalpha() and b < 128 else b if b > 127 else 32 for b in range(256))

MIN_DOCUMENTS = 3  # of a language that hold a term
TOP_TERMS = 200
PARTS = 1_000_000_000  # a share of 1 in whole parts
COUNTS_HELD = 1_000_000  # counts that a task holds before it hands them on
BLOCK_CELLS = 250_000  # terms times sources compared at once

COUNT_SCHEMA = "lang string, source string, digest long, term string, n long, documents long"


def _written(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in the shared folder, so that later steps read
    only the columns they need and never repeat the work."""
    path = f"{shared_dir(df.sparkSession)}/arrivals_engine/source_divergence/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def term_counts(docs: DataFrame, digest_bits: int = 64) -> DataFrame:
    """Partial counts per language, source and term, several rows for each.

    Every group also gets a row with an empty term that occurs 0 times, so that
    groups whose documents hold no term are known as well.
    """

    def rows(held: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pd.DataFrame]:
        for (lang, source), (words, documents) in held.items():
            digests = np.array([xxhash.xxh3_64_intdigest(w) >> (64 - digest_bits) for w in words], np.uint64)
            yield pd.DataFrame({
                "lang": lang,
                "source": source,
                "digest": digests.view(np.int64),
                "term": [w.decode() for w in words],
                "n": list(words.values()),
                "documents": [documents[w] for w in words],
            })

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = defaultdict(lambda: (Counter({b"": 0}), Counter())), 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                found = Counter(bytes(text).translate(TERM_BYTES).split())
                words, documents = held[lang, source]
                size -= len(words)
                words.update(found)
                documents.update(found.keys())
                size += len(words)
                if size > COUNTS_HELD:
                    yield from rows(held)
                    held.clear()
                    size = 0
        yield from rows(held)

    blank = F.lit("")
    texts = docs.select(
        F.coalesce("lang", blank).alias("lang"),
        F.coalesce("source", blank).alias("source"),
        F.coalesce("text", blank).cast("binary").alias("text"),
    )
    return texts.mapInPandas(count, COUNT_SCHEMA)


def split_shared_digests(counts: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``own``: the term itself where its digest stands for several terms,
    else empty.  ``digest`` and ``own`` together name exactly one term."""
    shared = names.where("least < greatest").select("digest")
    columns = ["lang", "source", "digest", "n", "documents"]
    if shared.isEmpty():
        return counts.select(*columns, F.lit("").alias("own"))
    alone = counts.join(shared, "digest", "left_anti").select(*columns, F.lit("").alias("own"))
    return alone.unionByName(counts.join(shared, "digest", "left_semi").select(*columns, F.col("term").alias("own")))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A term's share of all terms with one occurrence added to each, in whole parts from 1."""
    exact = F.lit(PARTS).cast("decimal(10,0)") * (count + 1).cast("decimal(19,0)")
    return F.call_function("div", exact, F.nullif((total + terms).cast("decimal(19,0)"), F.lit(0))) + 1


def _gap(share: str, other: str) -> Column:
    return F.expr(f"({share} - {other}) * ({share} - {other}) div {other}")


def _compare_block(terms: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Gaps between all sources of a language, summed over one block of terms."""
    groups = groups.sort_values("source", ignore_index=True)
    row, distinct = pd.factorize(pd.MultiIndex.from_frame(terms[["digest", "own"]]))
    shares = np.tile(groups["absent"].to_numpy(np.int64), (len(distinct), 1))
    shares[row, groups["source"].searchsorted(terms["source"])] = terms["share"]
    gaps = [((shares[:, [i]] - shares) ** 2 // shares).sum(0) for i in range(len(groups))]
    names = groups["source"].to_numpy()
    return pd.DataFrame({
        "lang": groups["lang"].iloc[0] if len(groups) else None,
        "source": np.repeat(names, len(names)),
        "item": np.tile(names, len(names)),
        "gap": np.concatenate(gaps) if gaps else np.empty(0, np.int64),
    })


def source_gaps(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """How far each source's shares lie from those of every other source of its
    language, summed over all kept terms.

    Terms are dealt over blocks of bounded size, each of which compares all
    sources at once and hands on one sum per pair of sources.
    """
    blocks = F.expr(f"1 + (n_terms * n_sources) div {BLOCK_CELLS}")
    dealt = kept.withColumn("block", F.pmod(F.xxhash64("digest", "own"), blocks)).select(
        "lang", "block", "source", "digest", "own", "share"
    )
    sides = groups.where("n_terms > 0").select("lang", "source", "absent", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"))
    summed = (
        dealt.groupBy("lang", "block")
        .cogroup(sides.groupBy("lang", "block"))
        .applyInPandas(_compare_block, "lang string, source string, item string, gap long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("gap").alias("gap"))
    )
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source <> item")
    return pairs.join(summed, ["lang", "source", "item"], "left").select(
        "lang", "source", "item", F.coalesce("gap", F.lit(0)).cast("long").alias("value")
    )


def typical_terms(kept: DataFrame, names: DataFrame, top: int) -> DataFrame:
    """The ``top`` terms that each source uses more than its language does."""
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    typical = kept.where("n > 0 and share > usual").withColumn("value", _gap("share", "usual"))
    # All terms tied with the last one stay until their text decides.
    best = typical.withColumn("place", F.rank().over(by_value)).where(F.col("place") <= top)
    named = best.join(names.select("digest", "least"), "digest").select(
        "lang", "source", F.when(F.col("own") == "", F.col("least")).otherwise(F.col("own")).alias("item"), "value"
    )
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return named.withColumn("place", place).where(F.col("place") <= top).drop("place")


def source_divergence(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS, digest_bits: int = 64
) -> DataFrame:
    """Compare the sources of every language by the terms they use.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty, every row
    as a document, and other columns are ignored.  A language keeps the terms
    that ``min_documents`` of its documents hold.  A term's share is one plus its
    share of all kept terms in billionths, rounded down, with one occurrence added
    to every term.  The gap between shares p and q is the whole part of (p - q)² / q.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1 by
    falling value, ties by item):

    - ``pair``: every other source of the language, with the sum of all gaps to it;
    - ``term``: the ``top`` kept terms whose share is above that in the whole language.
    """
    counts = _written(term_counts(docs, digest_bits))
    terms = counts.where("n > 0")
    names = _written(terms.groupBy("digest").agg(F.min("term").alias("least"), F.max("term").alias("greatest")))
    key = ["lang", "digest", "own"]
    # Dealt by language and digest only, so that sums per source and per language share one shuffle.
    summed = (
        split_shared_digests(terms, names).repartition("lang", "digest")
        .groupBy(*key, "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    )
    whole = Window.partitionBy(*key)
    kept = _written(
        summed.withColumn("held_by", F.sum("documents").over(whole))
        .withColumn("n_lang", F.sum("n").over(whole))
        .withColumn("first", (F.row_number().over(whole.orderBy("source")) == 1).cast("long"))
        .where(F.col("held_by") >= min_documents)
        .drop("documents", "held_by")
    )
    per_source = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.sum("first").alias("terms"))
    whole_lang = Window.partitionBy("lang")
    groups = checkpointed(
        counts.where("n = 0").select("lang", "source").distinct()
        .join(per_source, ["lang", "source"], "left").na.fill(0, ["total", "terms"])
        .withColumn("n_terms", F.sum("terms").over(whole_lang))
        .withColumn("total_lang", F.sum("total").over(whole_lang))
        .withColumn("n_sources", F.count(F.lit(1)).over(whole_lang))
        .withColumn("absent", _share(F.lit(0), F.col("total"), F.col("n_terms")))
        .drop("terms")
    )
    kept = (
        kept.join(bounded_broadcast(groups), ["lang", "source"])
        .withColumn("share", _share(F.col("n"), F.col("total"), F.col("n_terms")))
        .withColumn("usual", _share(F.col("n_lang"), F.col("total_lang"), F.col("n_terms")))
    )
    pairs = source_gaps(kept, groups).withColumn("part", F.lit("pair"))
    typical = typical_terms(kept, names, top).withColumn("part", F.lit("term"))
    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return pairs.unionByName(typical).select(
        "lang", "source", "part", "item", "value", F.row_number().over(ranked).cast("int").alias("rank")
    )


def run_source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the sources of all documents."""
    return source_divergence(spark.read.parquet(table_path(source_dir, "documents")))
