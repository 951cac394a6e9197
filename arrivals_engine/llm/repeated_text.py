"""Removal of byte strings that already occur earlier in the corpus.

A string of ``LENGTH`` bytes is a repeat if it also starts earlier: in a
document with a smaller id, or further ahead in the same one.  Every byte that a
repeat covers is removed.

Documents travel in compressed blocks.  Each string belongs to the anchor that
its own bytes pick, so equal strings share their anchor wherever they stand.  It
lies at the smallest hash of ``GRAM`` bytes in the string, and is widened by
``REACH`` bytes to the side that has room for them, so that a common phrase
alone gives no shared anchor.

1. Anchor hashes are counted.  Text whose anchors occur once is never moved.
2. Strings with a shared anchor meet in one group, where they are put in suffix
   order: a multikey quicksort goes to a shallow depth, and blind tries order the
   groups that agree so far.  Of equal strings the earliest stays.
3. The repeats found are cut from their blocks.

Repeats of whole segments, runs of strings with one anchor, are settled first:
within a block before anything is moved, so a passage that stands in many
documents reaches its group once per block, and then within the group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivals_engine.workspace import checkpointed, table_path

LENGTH = 100  # bytes of a string
GRAM = 16  # bytes under the hash that places an anchor
SPAN = LENGTH - GRAM + 1  # places for an anchor in a string
REACH = (LENGTH - GRAM) // 2  # bytes that one side of it always has
SHALLOW = 16  # bytes sorted by quicksort; tries order the rest
PIVOTS = 16_000  # of its first pass; the groups they make are numbered in 16 bits
BLOCK_BYTES = 2_000_000  # a block is closed when it holds so much text
GROUP_BYTES = 16_000_000  # text per group of anchors
PLACE_BITS = 32  # for a place in a block; no text is longer than 2**31 bytes

MIX = np.uint64(0x9E3779B97F4A7C15)
POWER = np.uint64(0xD6E8FEB86659FD93)
BYTE_VALUES = np.uint64(1) << np.arange(8, 64, 8, dtype=np.uint64)  # of the second-lowest byte of a word, the third, ...

SEGMENT_SCHEMA = (
    "part int, block long, repeats binary, docs binary, first binary, count binary, content binary, text binary"
)
BLOCK_SCHEMA = "block long, n_bytes long, ids binary, ends binary, body binary"


def pack_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of documents: ids in order, where each one ends, compressed bytes."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made, rows, size = TaskContext.get().partitionId() << 32, [], 0

        def block() -> pd.DataFrame:
            rows.sort(key=lambda r: r[0])
            body = b"".join(r[1] for r in rows)
            ids, ends = np.array([r[0] for r in rows], np.int64), np.cumsum([len(r[1]) for r in rows], dtype=np.int64)
            packed = zstandard.compress(body, 3)
            return pd.DataFrame([(made, len(body), ids.tobytes(), ends.tobytes(), packed)], columns=["block", "n_bytes", "ids", "ends", "body"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                rows.append((doc_id, (text or "").encode()))
                size += len(rows[-1][1])
                if size >= BLOCK_BYTES or len(rows) >= 10_000:
                    yield block()
                    made, rows, size = made + 1, [], 0
        if rows:
            yield block()

    return docs.select("doc_id", "text").where("doc_id is not null").mapInPandas(pack, BLOCK_SCHEMA)


def words_at(raw: np.ndarray) -> np.ndarray:
    """The 8 bytes from every place on as one big-endian number (zeros past the end)."""
    out = np.concatenate([raw, np.zeros(8, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        out = out[:-step] << np.uint64(8 * step) | out[step:]
    return out[: len(raw)]


class Strings:
    """All strings of a block, in segments of neighbours with one anchor.

    ``first`` and ``count`` give a segment's strings by their start in the
    block, ``anchor`` the hash that they share.
    """

    def __init__(self, body: bytes, ends: np.ndarray):
        self.raw = np.frombuffer(body, np.uint8)
        self.ends = ends
        n = len(self.raw) - LENGTH + 1
        if n <= 0:
            self.first = self.count = np.empty(0, np.int64)
            self.anchor = self.content = np.empty(0, np.uint64)
            return
        words = words_at(self.raw)
        grams = words[: -(GRAM - 8)] * MIX ^ words[GRAM - 8 :]
        grams = (grams ^ grams >> np.uint64(29)) * MIX
        grams ^= grams >> np.uint64(32)
        low = np.uint64((1 << PLACE_BITS) - 1)
        least = grams & ~low | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while width * 2 <= SPAN:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:n], least[SPAN - width : SPAN - width + n])
        anchor = (least & low).astype(np.int64)
        # Strings that run over the end of their document do not count.
        inside = np.ones(n, bool)
        for end in ends[:-1]:
            inside[max(0, end - LENGTH + 1) : end] = False
        to_left = anchor - np.arange(n) > REACH
        new = np.flatnonzero(np.diff(anchor, prepend=-1) | np.diff(inside, prepend=False) | np.diff(to_left, prepend=False))
        count = np.diff(new, append=n)
        self.first, self.count = new[inside[new]], count[inside[new]]
        power = np.cumprod(np.full(len(grams) + 1, POWER))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(grams * power[:-1])])
        # Blocks differ in length; this gives their hashes one exponent.
        level = np.uint64(pow(int(POWER), (1 << PLACE_BITS) - len(grams), 1 << 64))

        def stretch(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
            """Hash of neighbouring grams: times powers, moved to a common exponent."""
            return (sums[end] - sums[begin]) * (power[len(grams) - begin] * level)

        begin = anchor[self.first] - REACH * to_left[self.first]
        self.anchor = stretch(begin, begin + REACH + 1)
        self.anchor ^= self.anchor >> np.uint64(32)
        self.content = stretch(self.first, self.first + self.count - 1 + SPAN) ^ self.count.astype(np.uint64)

    def earliest(self, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Segments ``some`` split into first copies and later ones."""
        _, at = np.unique(self.content[some], return_index=True)
        is_first = np.zeros(len(some), bool)
        is_first[at] = True
        return some[is_first], some[~is_first]


def spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``first``, ``first + 1``, ... for each pair, one after the other."""
    before = np.cumsum(count) - count
    return np.repeat(first - before, count) + np.arange(count.sum())


def unpack(row) -> tuple[np.ndarray, Strings]:
    body = zstandard.decompress(row.body) if row.n_bytes else b""
    return np.frombuffer(row.ids, np.int64), Strings(body, np.frombuffer(row.ends, np.int64))


def shared_anchors(blocks: DataFrame, groups: int) -> DataFrame:
    """``block`` and ``shared``: its anchors that occur more than once anywhere."""

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                values, n = np.unique(unpack(row)[1].anchor, return_counts=True)
                # Twice is enough to show that an anchor repeats.
                values = np.repeat(values, np.minimum(n, 2))
                group = values % np.uint64(groups)
                order = np.argsort(group, kind="stable")
                cuts = np.flatnonzero(np.diff(group[order])) + 1
                parts = np.split(values[order], cuts) if len(values) else []
                yield pd.DataFrame({"block": row.block, "part": [int(p[0] % np.uint64(groups)) for p in parts], "anchors": [p.tobytes() for p in parts]})

    def repeated(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [np.frombuffer(a, np.uint64) for a in rows["anchors"]]
        _, at, n = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        repeats = np.split(n[at] > 1, np.cumsum([len(p) for p in parts])[:-1])
        shared = [np.unique(p[r]) for p, r in zip(parts, repeats)]
        out = pd.DataFrame({"block": rows["block"], "shared": [s.tobytes() for s in shared]})
        return out[[len(s) > 0 for s in shared]]

    found = blocks.mapInPandas(anchors, "block long, part int, anchors binary").groupBy("part").applyInPandas(repeated, "block long, shared binary")
    return found.groupBy("block").agg(F.collect_list("shared").alias("shared"))


def quicksorted(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the strings at ``starts`` by their first ``SHALLOW`` bytes, and
    where groups that agree in them begin.

    A multikey quicksort with 8 bytes as one character.  All groups are split in
    the same pass, each into strings below, at and above its pivot; those at the
    pivot go on with the next character.  The first pass has many pivots.
    """
    keys = words[starts]
    pivots = np.unique(keys[:: len(keys) // PIVOTS + 1])
    above = np.searchsorted(pivots, keys, side="right")
    at_pivot = (above > 0) & (pivots[above - 1] == keys)
    side = (2 * above - at_pivot).astype(np.uint16)
    order = np.argsort(side, kind="stable")
    keys = keys[order]
    size = np.bincount(side)
    begin, depth = np.cumsum(size) - size, 8 * (np.arange(len(size)) % 2)
    heads = np.zeros(len(order), bool)
    while True:
        heads[begin[size > 0]] = True
        open_groups = (size > 1) & (depth < SHALLOW)
        begin, size, depth = begin[open_groups], size[open_groups], depth[open_groups]
        if not len(begin):
            return order, heads
        at = spread(begin, size)
        new_character = np.repeat(depth > 0, size)
        key = keys[at]
        key[new_character] = words[starts[order[at[new_character]]] + np.repeat(depth, size)[new_character]]
        first = np.cumsum(size) - size
        pivot = np.repeat(key[first + size // 2], size)
        sides = [key < pivot, key == pivot, key > pivot]
        sizes = np.stack([np.add.reduceat(s, first, dtype=np.int64) for s in sides], axis=1)
        firsts = first[:, None] + np.cumsum(sizes, axis=1) - sizes
        source = np.empty(len(at), np.int64)
        for i, strings in enumerate(sides):
            source[spread(firsts[:, i], sizes[:, i])] = np.flatnonzero(strings)
        order[at], keys[at] = order[at[source]], key[source]
        begin, size = (begin[:, None] + firsts - first[:, None]).ravel(), sizes.ravel()
        depth = (depth[:, None] + [0, 8, 0]).ravel()


def leave_path(words: np.ndarray, starts: np.ndarray, path: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each string leaves the one at ``path``, with which it agrees for
    ``depth`` bytes: the number of equal bytes, and its edge there.

    Edges are numbered in suffix order; a string equal to its path has ``LENGTH << 8``.
    """
    same, edge = np.full(len(starts), LENGTH), np.full(len(starts), LENGTH << 8)
    at = np.arange(len(starts))
    depth = np.minimum(depth, LENGTH - 8)
    while len(at):
        mine, other = words[starts[at] + depth], words[path[at] + depth]
        out = mine != other
        # The highest byte that differs is the first one in the text.
        low = np.searchsorted(BYTE_VALUES, mine[out] ^ other[out], side="right")
        same[at[out]] = depth[out] + 7 - low
        byte = (mine[out] >> (8 * low).astype(np.uint64) & np.uint64(255)).astype(np.int64)
        node = np.where(mine[out] < other[out], same[at[out]], 2 * LENGTH - same[at[out]])
        edge[at[out]] = node << 8 | byte
        on = ~out & (depth < LENGTH - 8)
        at, depth = at[on], np.minimum(depth[on] + 8, LENGTH - 8)
    return same, edge


def equal_suffixes(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of the strings at ``starts``, and the group of each in it.

    Strings of one group are equal over ``LENGTH`` bytes.  ``words`` comes from
    ``words_at``.  After a quicksort to a shallow depth, each group that is left
    is put in order by a blind trie, whose nodes hold only a depth and whose
    edges a single byte.  The tries of all groups grow together, one path each at
    a time: a group's middle string is the path, the others leave it at its
    nodes, and those that leave by the same edge form a group below it.
    """
    order, heads = quicksorted(words, starts)
    begin = np.flatnonzero(heads)
    size = np.diff(begin, append=len(order))
    begin, size = begin[size > 1], size[size > 1]
    depth = np.full(len(begin), SHALLOW)
    while len(begin):
        at, group = spread(begin, size), np.repeat(np.arange(len(begin)), size)
        path = starts[order[begin + size // 2]]
        same, edge = leave_path(words, starts[order[at]], path[group], depth[group])
        # A group without another edge than its path's end is a leaf.
        branches = np.zeros(len(begin), bool)
        branches[group[same < LENGTH]] = True
        left = branches[group]
        at, group, same, edge = at[left], group[left], same[left], edge[left]
        by_edge = np.argsort(group << 16 | edge, kind="stable")
        order[at] = order[at[by_edge]]
        group, same, edge = group[by_edge], same[by_edge], edge[by_edge]
        first = np.flatnonzero((np.diff(group, prepend=-1) != 0) | (np.diff(edge, prepend=-1) != 0))
        heads[at[first]] = True
        size = np.diff(first, append=len(at))
        more = (size > 1) & (same[first] < LENGTH - 1)
        begin, size, depth = at[first[more]], size[more], same[first[more]] + 1
    return order, np.cumsum(heads) - 1


def repeats_in_group(rows: pd.DataFrame) -> pd.DataFrame:
    """``block`` and ``repeats`` for the segments of one group of anchors."""
    settled = rows[rows["repeats"].str.len() > 0][["block", "repeats"]]
    rows = rows[rows["repeats"].str.len() == 0]
    if rows.empty:
        return settled
    doc, first, count = (np.frombuffer(b"".join(rows[c]), np.int64) for c in ("docs", "first", "count"))
    source = np.repeat(np.arange(len(rows)), rows["count"].str.len() // 8)
    content = np.frombuffer(b"".join(rows["content"]), np.uint64)
    size = count + LENGTH - 1
    words = words_at(np.frombuffer(b"".join(map(zstandard.decompress, rows["text"])), np.uint8))
    # Segments ranked by document and place rank their strings as well.  The
    # block tells documents with one id apart, in the same way in every group.
    by_rank = np.lexsort((first, rows["block"].to_numpy()[source], doc))
    rank = np.empty(len(count), np.int64)
    rank[by_rank] = np.arange(len(count))
    # Segments equal as a whole are settled at once; only the first one is sorted.
    kept = by_rank[np.unique(content[by_rank], return_index=True)[1]]
    copies = np.ones(len(count), bool)
    copies[kept] = False
    starts = spread((np.cumsum(size) - size)[kept], count[kept])
    segment, inside = np.repeat(kept, count[kept]), spread(np.zeros(len(kept), np.int64), count[kept])
    order, group = equal_suffixes(words, starts)
    place = rank[segment[order]] << 32 | inside[order]
    least = np.minimum.reduceat(place, np.flatnonzero(np.diff(group, prepend=-1)))
    repeat = np.sort(order[place != least[group]])
    # Neighbouring strings of one segment become one run.
    new = np.flatnonzero((np.diff(repeat, prepend=-2) != 1) | (np.diff(segment[repeat], prepend=-1) != 0))
    at, length = repeat[new], np.diff(new, append=len(repeat))
    begin = np.concatenate([first[copies], first[segment[at]] + inside[at]])
    length = np.concatenate([count[copies], length])
    origin = np.concatenate([source[copies], source[segment[at]]])
    runs = [np.stack([begin[origin == i], length[origin == i]]).tobytes() for i in range(len(rows))]
    found = pd.DataFrame({"block": rows["block"], "repeats": runs})
    return pd.concat([settled, found[found["repeats"].str.len() > 0]])


def find_repeats(blocks: DataFrame, groups: int) -> DataFrame:
    """``block`` and ``repeats``: starts and counts of its repeated strings."""

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, strings = unpack(row)
                shared = np.concatenate([np.frombuffer(s, np.uint64) for s in row.shared])
                here, later = strings.earliest(np.flatnonzero(np.isin(strings.anchor, shared)))
                repeats = np.stack([strings.first[later], strings.count[later]])
                part = (strings.anchor[here] % np.uint64(groups)).astype(np.int64)
                rows = [(row.block % groups, row.block, repeats.tobytes(), *[b""] * 5)] if len(later) else []
                order = np.argsort(part, kind="stable")
                for some in np.split(here[order], np.flatnonzero(np.diff(part[order])) + 1) if len(here) else []:
                    first, count = strings.first[some], strings.count[some]
                    doc = np.searchsorted(strings.ends, first, side="right")
                    text = zstandard.compress(strings.raw[spread(first, count + LENGTH - 1)].tobytes(), 1)
                    arrays = (ids[doc], first, count, strings.content[some])
                    rows.append((int(strings.anchor[some[0]] % np.uint64(groups)), row.block, b"", *(a.tobytes() for a in arrays), text))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in SEGMENT_SCHEMA.split(", ")])

    found = blocks.mapInPandas(segments, SEGMENT_SCHEMA).groupBy("part").applyInPandas(repeats_in_group, "block long, repeats binary")
    return found.groupBy("block").agg(F.collect_list("repeats").alias("repeats"))


def remove_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the
    remaining bytes) for every document.

    A null text counts as empty, and texts of fewer than ``LENGTH`` bytes stay
    as they are.  Rows without a ``doc_id`` are left out.  A cut can leave part
    of a character; with ``whole_characters`` such parts go too.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                body = zstandard.decompress(row.body) if row.n_bytes else b""
                raw, ids, ends = np.frombuffer(body, np.uint8), np.frombuffer(row.ids, np.int64), np.frombuffer(row.ends, np.int64)
                edges = np.zeros(len(raw) + 1, np.int64)
                for runs in row.repeats if row.repeats is not None else []:
                    begin, count = np.frombuffer(runs, np.int64).reshape(2, -1)
                    np.add.at(edges, begin, 1)
                    np.add.at(edges, begin + count + LENGTH - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                out = []
                for doc_id, a, b in zip(ids.tolist(), [0, *ends.tolist()], ends.tolist()):
                    lost = gone[a:b]
                    spans = int(np.count_nonzero(np.diff(lost.astype(np.int8), prepend=0) == 1))
                    kept = raw[a:b][~lost].tobytes() if spans else body[a:b]
                    if whole_characters:
                        kept = kept.decode("utf-8", errors="ignore").encode()
                    out.append((doc_id, b - a, int(lost.sum()), spans, kept))
                yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    blocks = checkpointed(pack_blocks(docs))
    groups = 1 + (blocks.agg(F.sum("n_bytes")).first()[0] or 0) // GROUP_BYTES
    repeats = find_repeats(blocks.join(shared_anchors(blocks, groups), "block"), groups)
    return blocks.join(repeats, "block", "left").mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def run_remove_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document, by size and digest."""
    kept = remove_repeats(spark.read.parquet(table_path(source_dir, "documents")))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
