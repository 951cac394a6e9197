"""Best-fit packing of tokenised documents into fixed-length sequences.

Packing depends on piece lengths only, and there are at most ``capacity``
different lengths.  So Spark counts the pieces of each length, one small
histogram is packed by minimum bin slack, and every piece then finds its place
from its length and its rank among the pieces of that length.  The plan's size
depends on ``capacity``, not on the number of documents.

Minimum bin slack: a bitset of reachable sums over the available lengths shows
the fullest feasible combination for a sequence.  That combination is removed
from the histogram as often as the counts allow.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from arrivals_engine.llm.tokens import load_bpe, vocabulary_path
from arrivals_engine.workspace import checkpointed, table_path

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLAN_SCHEMA = "length long, first_rank long, last_rank long, copies long, first_sequence long, offset long"

# Pieces of one length are ranked within this many groups, so that a very
# common length is ranked by many tasks.
RANK_GROUPS = 256


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and cut the documents that are
    longer than ``capacity``; their first piece takes the remainder.

    A null text counts as empty and gives one piece with the end id alone.
    Rows without a ``doc_id`` are left out.
    """

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load_bpe(vocabulary)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = (bpe.encode(text).tobytes() if text else b"") + end
                n = len(ids) // 4
                start, stop, piece = 0, (n - 1) % capacity + 1, 0
                while start < n:
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start, stop, piece = stop, stop + capacity, piece + 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").where("doc_id is not null").mapInPandas(pieces, PIECE_SCHEMA)


def fullest_combination(counts: dict[int, int], capacity: int) -> list[int]:
    """The lengths, longest first, whose sum comes closest to ``capacity``.

    The longest available length is always taken, as it is the hardest to
    place.  ``reachable[i]`` is the bitset of sums that the first ``i`` parts
    can make; copies of a length are grouped by powers of two.
    """
    longest = max(counts)
    room = capacity - longest
    mask = (1 << (room + 1)) - 1
    reachable, parts = [1], []
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == longest), room // length)
        times = 1
        while left > 0:
            take = min(times, left)
            sums = (reachable[-1] | reachable[-1] << (take * length)) & mask
            if sums != reachable[-1]:
                parts.append((length, take))
                reachable.append(sums)
            left -= take
            times *= 2
        if reachable[-1] >> room & 1:
            break
    total, chosen = reachable[-1].bit_length() - 1, [longest]
    for i in range(len(parts), 0, -1):
        if not reachable[i - 1] >> total & 1:
            length, take = parts[i - 1]
            chosen += [length] * take
            total -= length * take
    return sorted(chosen, reverse=True)


def packing_plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Pack a histogram of lengths; rows as in ``PLAN_SCHEMA``.

    One row serves the ranks from ``first_rank`` up to ``last_rank`` (excluded)
    of one length: ``copies`` of them go side by side into each sequence.
    """
    left = {length: n for length, n in histogram.items() if n}
    used: Counter[int] = Counter()
    plan, sequence = [], 0
    while left:
        chosen = Counter(fullest_combination(left, capacity))
        repeats = min(left[length] // n for length, n in chosen.items())
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            plan.append((length, used[length], used[length] + n * repeats, n, sequence, offset))
            used[length] += n * repeats
            offset += n * length
            left[length] -= n * repeats
            if not left[length]:
                del left[length]
        sequence += repeats
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every piece (``doc_id``, ``piece``, ``length``, other columns kept)
    its ``sequence_id`` and ``offset``.

    Offsets leave no gaps.  ``(doc_id, piece)`` has to be unique; an empty
    input gives an empty result.
    """
    spark = pieces.sparkSession
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS)).cast("int")
    grouped = checkpointed(pieces.withColumn("_group", group))
    sizes = grouped.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    # At most `capacity` rows come to the driver.
    histogram = {r["length"]: r["n"] for r in grouped.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = spark.createDataFrame(packing_plan(histogram, capacity), PLAN_SCHEMA)
    steps = plan.groupBy("length").agg(
        F.sort_array(F.collect_list(F.struct("first_rank", "last_rank", "copies", "first_sequence", "offset"))).alias("_steps")
    )
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    ranked = (
        grouped.withColumn("_rank", F.row_number().over(within) - 1)
        # Both sides have at most `capacity` x RANK_GROUPS rows.
        .join(F.broadcast(starts), ["length", "_group"])
        .join(F.broadcast(steps), "length")
        .withColumn("_rank", F.col("_rank") + F.col("_before"))
        .withColumn(
            "_step",
            F.element_at(F.filter("_steps", lambda s: (s.first_rank <= F.col("_rank")) & (F.col("_rank") < s.last_rank)), 1),
        )
    )
    place = F.col("_rank") - F.col("_step.first_rank")
    copies = F.col("_step.copies")
    return ranked.select(
        *pieces.columns,
        (F.col("_step.first_sequence") + F.floor(place / copies)).alias("sequence_id"),
        (F.col("_step.offset") + place % copies * F.col("length")).alias("offset"),
    )


def run_pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    return pack_pieces(token_pieces(docs, vocabulary_path()))
