"""Fixity audit of web archive replicas with Merkle trees.

Every record is hashed.  The records of an archive file are grouped by ranges of
their offset, and ranges into ever larger ones, each with the hash of what it
holds in order.  Two replicas are compared from the root of each file downwards,
and only ranges whose hashes differ are opened, so damage is located without
comparing all records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivals_engine.workspace import checkpointed

RANGE_BITS = 20  # the smallest range holds records that start within 2**20 bytes
FAN_BITS = 5  # each larger range holds 2**5 smaller ones


def record_hashes(records: DataFrame) -> DataFrame:
    """``archive``, ``offset``, ``record_id`` and ``digest`` of every record.

    ``records`` has ``archive``, ``offset``, ``record_id`` and ``content``.  A
    record without content is hashed as empty.  Rows without a place are left
    out.  Equal copies of a record at one place count as one; if records there
    differ, the digest covers all of them, so a damaged copy beside a good one shows.
    """
    content = F.coalesce(F.col("content").cast("binary"), F.lit(b""))
    digest = F.sha2(F.concat(F.encode(F.concat_ws(" ", "offset", F.octet_length(content)), "UTF-8"), content), 256)
    return (
        records.where("archive is not null and offset is not null")
        .groupBy("archive", "offset")
        .agg(F.min("record_id").alias("record_id"), F.array_sort(F.collect_set(digest)).alias("digests"))
        .select("archive", "offset", "record_id", F.when(F.size("digests") == 1, F.col("digests")[0]).otherwise(F.sha2(F.concat_ws(",", "digests"), 256)).alias("digest"))
    )


def _above(nodes: DataFrame, bits: int) -> DataFrame:
    """The nodes one level up; a node's hash covers its children in order."""
    children = F.sort_array(F.collect_list(F.struct("node", "digest")))
    text = F.concat_ws(",", F.transform(children, lambda c: F.concat_ws(":", c["node"], c["digest"])))
    return nodes.groupBy("archive", F.shiftright("node", bits).alias("node")).agg(F.sha2(text, 256).alias("digest"))


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Nodes whose hashes differ or that one side lacks."""
    both = left.withColumnRenamed("digest", "left").join(right.withColumnRenamed("digest", "right"), ["archive", "node"], "full")
    return both.where(~F.col("left").eqNullSafe(F.col("right")))


def audit_replica(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records of ``original`` and ``replica`` that do not agree.

    Returns ``archive``, ``offset``, ``record_id`` and ``status``: ``changed``,
    ``missing`` (from the replica) or ``added`` (only there).  Equal replicas
    give no rows.
    """
    sides = [checkpointed(record_hashes(r)) for r in (original, replica)]
    ends = [s.agg(F.max("offset")).first()[0] or 0 for s in sides]
    leaves = [s.select("archive", F.col("offset").alias("node"), "digest") for s in sides]
    levels, steps = [leaves], [RANGE_BITS]
    while True:
        levels.append([checkpointed(_above(side, steps[-1])) for side in levels[-1]])
        if max(ends) >> sum(steps) == 0:
            break
        steps.append(FAN_BITS)
    found = _differing(*levels.pop())
    while levels:
        bits = steps.pop()
        parents = found.select("archive", F.col("node").alias("parent"))
        below = [side.withColumn("parent", F.shiftright("node", bits)).join(parents, ["archive", "parent"], "left_semi").drop("parent") for side in levels.pop()]
        found = _differing(*below)
    names = [s.select("archive", F.col("offset").alias("node"), F.col("record_id").alias(n)) for s, n in zip(sides, ("a", "b"))]
    status = F.when(F.col("right").isNull(), "missing").when(F.col("left").isNull(), "added").otherwise("changed")
    return (
        found.join(names[0], ["archive", "node"], "left")
        .join(names[1], ["archive", "node"], "left")
        .select("archive", F.col("node").alias("offset"), F.coalesce("a", "b").alias("record_id"), status.alias("status"))
    )
