"""Near-duplicate documents by an exact n-gram Jaccard join.

1. Every document becomes a set of hashed shingles.  Documents with equal sets
   count as one from here on.
2. Two sets that are similar enough must share some of their smallest hashes.
   Sets that do are gathered in clusters, by way of their rarest shared hashes,
   so a passage that many documents quote brings none of them together.  Large
   clusters are split again by all hashes of their sets.
3. Within a cluster a signature tree finds the links.  Each node holds the
   OR-combined bitmaps and the range of sizes of the sets below it.  Two nodes
   are compared top-down, and left alone when the largest possible overlap of
   their sets is too small.  Pairs that remain are compared in full, unless
   they are connected already.

A cluster too large for one task is dealt out in parts.  All parts share some
landmarks, which connect what belongs together; what is then still apart from
the largest family is compared with every part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from arrivals_engine.llm.components import connected_components, star_members
from arrivals_engine.operators.broadcast import bounded_broadcast
from arrivals_engine.workspace import checkpointed, table_path

SHINGLE = 5  # words
PERCENT = 80  # least similarity of linked sets

BLOCK_SETS = 1500  # sets that one task compares at a time
LANDMARKS = 64  # sets that all parts of a large cluster have in common
LEAF_SETS = 32
FAN_OUT = 4
BROADCAST_SETS = 2_000_000  # sets whose texts are looked up without a shuffle of all texts

MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles, with A-Z in lower case.

    A text of fewer than ``SHINGLE`` words has one shingle, its whole sequence;
    a text without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k : k + len(mixed)]) * MIX
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def sure_overlap(n: int) -> int:
    """Of a set's smallest hashes, how many more than the permitted misses are kept."""
    return max(1, -(-n // 16))


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (hash of the whole set) and
    ``smallest`` (its smallest hashes) for every document."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                hashes = shingle_hashes(text)
                n = len(hashes)
                keep = n * (100 - PERCENT) // 100 + sure_overlap(n)
                set_id = np.uint64(xxhash.xxh3_64_intdigest(hashes.tobytes())).astype(np.int64)
                rows.append((doc_id, n, set_id, hashes[:keep].view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_id", "smallest"])

    texts = docs.select("doc_id", "text").where("doc_id is not null")
    return texts.mapInPandas(sets, "doc_id long, n_shingles long, set_id long, smallest array<long>")


def candidate_clusters(sets: DataFrame) -> DataFrame:
    """``doc_id`` and ``cluster`` of all sets that may have a similar partner.

    Similar sets have at least ``sure_overlap`` of their smallest hashes in
    common, those of the smaller set.
    """
    smaller = F.floor((F.col("n_shingles") * PERCENT + 99) / 100)
    least = F.greatest(F.lit(1), F.ceil(smaller / 16))
    return _joined_by_rare_hashes(sets.select("doc_id", least.alias("least"), F.explode("smallest").alias("hash")))


def _joined_by_rare_hashes(hashes: DataFrame) -> DataFrame:
    """``doc_id`` and ``cluster`` of sets that share enough of their ``hash`` rows.

    Sets go by their first document here: such numbers are mostly small, and
    take half the space of a hash where one stands beside every shingle.

    A set has ``least`` hashes or more in common with any similar one.  So it can
    leave out that many, less one, of its most frequent hashes, and similar sets
    still share one.
    """
    shared = hashes.withColumn("sets", F.count("*").over(Window.partitionBy("hash"))).where("sets > 1")
    kept = F.greatest(F.size("hashes") - F.col("least") + 1, F.lit(0)).cast("int")
    rarest = (
        shared.groupBy("doc_id", "least")
        .agg(F.sort_array(F.collect_list(F.struct("sets", "hash"))).alias("hashes"))
        .select("doc_id", F.explode(F.slice("hashes", 1, kept)).alias("x"))
        .select("doc_id", F.col("x.hash").alias("hash"))
    )
    first = F.min("doc_id").over(Window.partitionBy("hash"))
    edges = rarest.select(F.col("doc_id").alias("u"), first.alias("v")).where("u <> v").distinct()
    return connected_components(edges).withColumnsRenamed({"node": "doc_id", "component": "cluster"})


def with_texts(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """``sets`` with the ``text`` of their ``doc_id``.

    Few documents have a possible partner, so only their texts are moved.
    """
    return docs.select("doc_id", "text").join(bounded_broadcast(sets, BROADCAST_SETS), "doc_id")


def split_large_clusters(clusters: DataFrame, docs: DataFrame) -> DataFrame:
    """``clusters`` with those too large for one task split by all their hashes.

    Similar sets have ``PERCENT`` of all their hashes in common, so texts made up
    of passages that many others quote stay apart unless they quote the same ones.
    ``clusters`` has ``set_id``, ``cluster`` and ``doc_id`` (whose text it is).
    """
    clusters = checkpointed(clusters)
    large = clusters.groupBy("cluster").count().where(F.col("count") > BLOCK_SETS).select("cluster")
    members = clusters.join(large, "cluster", "left_semi")
    if members.isEmpty():
        return clusters

    def all_hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes = [shingle_hashes(text).view(np.int64) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "hashes": hashes})

    sets = with_texts(members.select("doc_id"), docs).dropDuplicates(["doc_id"]).mapInPandas(all_hashes, "doc_id long, hashes array<long>")
    least = F.ceil(F.size("hashes") * PERCENT / 100)
    split = _joined_by_rare_hashes(sets.select("doc_id", least.alias("least"), F.explode("hashes").alias("hash")))
    small = clusters.join(large, "cluster", "left_anti")
    return small.unionByName(members.drop("cluster").join(split, "doc_id"))


class SignatureTree:
    """Sets under nodes with OR-combined bitmaps; level 0 holds the sets."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.size = np.array([len(s) for s in sets])
        bits = 1 << int(np.clip(np.ceil(np.log2(self.size.max() * 4)), 8, 16))
        marks = np.zeros((len(sets), bits), bool)
        for i, s in enumerate(sets):
            marks[i, (s & np.uint64(bits - 1)).astype(np.int64)] = True
        bitmap = np.packbits(marks, axis=1).view(np.uint64)
        # Hashes beyond one per bit could all be shared without showing in the bitmap.
        hidden = self.size - np.bitwise_count(bitmap).sum(1, dtype=np.int64)
        self.levels = [(bitmap, self.size, self.size, hidden)]
        width = LEAF_SETS
        while len(self.levels[-1][0]) > 1:
            bitmap, low, high, hidden = self.levels[-1]
            at = np.arange(0, len(bitmap), width)
            self.levels.append(
                (
                    np.bitwise_or.reduceat(bitmap, at),
                    np.minimum.reduceat(low, at),
                    np.maximum.reduceat(high, at),
                    np.maximum.reduceat(hidden, at),
                )
            )
            width = FAN_OUT

    def children(self, level: int, node: int) -> np.ndarray:
        width = LEAF_SETS if level == 1 else FAN_OUT
        return np.arange(node * width, min((node + 1) * width, len(self.levels[level - 1][0])))

    def may_link(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For nodes ``a`` by ``b``, whether sets below them may be similar."""
        bitmap, low, high, hidden = self.levels[level]
        common = np.bitwise_count(bitmap[a][:, None] & bitmap[b]).sum(2, dtype=np.int64)
        overlap = np.minimum(common + np.minimum(hidden[a][:, None], hidden[b]), np.minimum(high[a][:, None], high[b]))
        return overlap * (100 + PERCENT) >= PERCENT * (low[a][:, None] + low[b])

    def families(self) -> np.ndarray:
        """For each set, the first one that it is linked to by a chain of links."""
        root = list(range(len(self.sets)))

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        top = len(self.levels) - 1
        todo = [(top, 0, 0)]
        while todo:
            level, a, b = todo.pop()
            if level == 0:
                x, y = find(a), find(b)
                if x != y and similar(self.sets[a], self.sets[b]):
                    root[max(x, y)] = min(x, y)
                continue
            left, right = self.children(level, a), self.children(level, b)
            i, j = np.nonzero(self.may_link(level - 1, left, right))
            i, j = left[i], right[j]
            keep = (i < j) if level == 1 else (i <= j)
            todo += [(level - 1, p, q) for p, q in zip(i[keep].tolist(), j[keep].tolist())]
        return np.array([find(i) for i in range(len(root))])


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= PERCENT * (len(a) + len(b) - both)


def links_in_blocks(members: DataFrame) -> DataFrame:
    """Edges ``u``, ``v`` that connect similar sets within each ``block``.

    ``members`` has ``block``, ``cluster``, ``set_id`` and ``text``.
    """

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("set_id")
        sets = [shingle_hashes(t) for t in block["text"]]
        # Neighbours in the tree should be alike: same cluster, similar size.
        order = np.lexsort(([len(s) for s in sets], block["cluster"]))
        ids = block["set_id"].to_numpy()[order]
        family = SignatureTree([sets[i] for i in order]).families()
        return pd.DataFrame({"u": ids, "v": ids[family]})[ids != ids[family]]

    return members.groupBy("block").applyInPandas(compare, "u long, v long")


def _families(clusters: DataFrame, docs: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all sets linked to another one.

    ``clusters`` has ``set_id``, ``cluster`` and ``doc_id`` (whose text it is).
    """
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("size"))
    members = clusters.join(sizes, "cluster").withColumn("parts", F.ceil(F.col("size") / BLOCK_SETS).cast("int"))
    members = checkpointed(with_texts(members, docs))
    blocks = max(1, members.where("parts = 1").count() // BLOCK_SETS)
    whole = members.where("parts = 1").withColumn("block", F.pmod(F.xxhash64("cluster"), F.lit(blocks)))
    links = links_in_blocks(whole)
    large = members.where("parts > 1")
    if large.isEmpty():
        # Every cluster was compared as a whole, so its links are stars.
        return star_members(checkpointed(links))
    part = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    all_parts = F.sequence(F.lit(0), F.col("parts") - 1)
    landmark = F.pmod(F.xxhash64("set_id", F.lit(1)), F.ceil(F.col("size") / LANDMARKS)) == 0
    dealt = large.withColumn("part", F.explode(F.when(landmark, all_parts).otherwise(F.array(part))))
    links = checkpointed(links.unionByName(links_in_blocks(dealt.withColumn("block", F.xxhash64("cluster", "part")))))
    found = connected_components(links).withColumnRenamed("node", "set_id")
    large = large.join(found, "set_id", "left").withColumn("family", F.coalesce("component", "set_id"))
    counted = large.groupBy("cluster", "family").agg(F.count("*").alias("n"))
    main = counted.groupBy("cluster").agg(F.max_by("family", F.struct("n", "family")).alias("main"), (F.sum("n") - F.max("n")).alias("apart"))
    # Sets outside the main family meet every part, in groups of a block's size.
    large = checkpointed(large.join(main.where("apart > 0"), "cluster"))
    groups = F.ceil(F.col("apart") / BLOCK_SETS).cast("int")
    group = F.pmod(F.xxhash64("set_id", F.lit(2)), groups).cast("int")
    here = large.select("*", part.alias("part"), F.explode(F.sequence(F.lit(0), groups - 1)).alias("group"))
    apart = large.where("family <> main").select("*", F.explode(all_parts).alias("part"), group.alias("group"))
    rest = links_in_blocks(here.unionByName(apart).withColumn("block", F.xxhash64("cluster", "part", "group")))
    return connected_components(links.unionByName(rest))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every document.

    ``component_id`` is the smallest ``doc_id`` that a chain of links reaches.
    Null texts and texts without words have no shingles and no links.  Rows
    without a ``doc_id`` are left out.
    """
    sets = checkpointed(shingle_sets(docs))
    distinct = sets.where("n_shingles > 0").groupBy("set_id").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("smallest").alias("smallest"), F.min("doc_id").alias("doc_id")
    )
    owners = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    clusters = split_large_clusters(candidate_clusters(distinct).join(owners, "doc_id"), docs)
    families = checkpointed(_families(clusters, docs))
    first = owners.join(families, owners["set_id"] == families["node"]).groupBy("component").agg(F.min("doc_id").alias("component_id"))
    owned = (
        owners.join(families, owners["set_id"] == families["node"], "left")
        .join(first, "component", "left")
        .select("set_id", F.coalesce("component_id", "doc_id").alias("component_id"))
    )
    return sets.join(owned, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def run_near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(table_path(source_dir, "documents")))
