"""Byte-level BPE from a file of ranks, in two steps per piece of text.

The split rule cuts a text into pieces, and each distinct piece is encoded once.
Most short words are in the vocabulary as a whole: a minimal perfect hash leads
each piece to the one token it can be.  Any other piece starts as linked bytes,
and a heap hands out the neighbours to merge, lowest rank first.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivals_engine.llm.tokens import SPLIT_PATTERN
from arrivals_engine.workspace import table_path

# Pieces that a task remembers; it starts anew when there are more.
PIECES_KEPT = 500_000

# Documents per output batch, and characters of a long text handled at once.
BATCH_DOCS = 256
PART_CHARS = 1_000_000

# A space before a visible ASCII character always starts a piece.
PIECE_START = regex.compile(r" (?=[!-~])")


def ranks_path(folder: str | None = None) -> str:
    """The file of ranks in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class MinimalPerfectHash:
    """Gives ``n`` distinct byte strings the numbers 0 to n - 1, one each.

    Strings alone in their place of a table are settled there; the others go on
    to the next, smaller table.  A string that is not among the ``n`` gets any
    number or -1, so callers compare what they find.
    """

    def __init__(self, strings: list[bytes]):
        self.tables: list[list[int]] = []
        settled = 0
        while strings:
            size, level = 2 * len(strings), len(self.tables)
            places = [xxhash.xxh3_64_intdigest(s, level) % size for s in strings]
            alone = {place for place, n in Counter(places).items() if n == 1}
            table = [-1] * size
            for number, place in enumerate(alone, settled):
                table[place] = number
            self.tables.append(table)
            settled += len(alone)
            strings = [s for s, place in zip(strings, places) if place not in alone]

    def find(self, string: bytes) -> int:
        for level, table in enumerate(self.tables):
            number = table[xxhash.xxh3_64_intdigest(string, level) % len(table)]
            if number >= 0:
                return number
        return -1


class RankedBpe(dict):
    """Encodes text with the ranks of a vocabulary; a token's id is its rank.

    As a mapping it leads from a piece of text to its ids, and encodes a piece
    when it is first asked for.
    """

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        super().__init__()
        with open(path, "rb") as f:
            self.token_of = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, f)}
        self.pattern = regex.compile(pattern)
        ids = {token: i for i, token in self.token_of.items()}
        self.byte_ids = [ids[bytes([b])] for b in range(256)]
        # Which two tokens side by side make a third one.
        self.merged = {
            (ids[token[:k]], ids[token[k:]]): i
            for token, i in ids.items()
            for k in range(1, len(token))
            if token[:k] in ids and token[k:] in ids
        }
        self.hash = MinimalPerfectHash(list(ids))
        self.slots = sorted(ids.items(), key=lambda entry: self.hash.find(entry[0]))

    def __missing__(self, text: str) -> bytes:
        piece = text.encode()
        token, i = self.slots[self.hash.find(piece)]
        ids = self[text] = array("i", [i] if token == piece else self._merge(piece)).tobytes()
        return ids

    def _merge(self, piece: bytes) -> list[int]:
        """Merge linked bytes, lowest rank first and from left to right."""
        ids, n, rank_of = [self.byte_ids[b] for b in piece], len(piece), self.merged.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # What each place and the one after it would merge to; None where nothing.
        ranks = [*map(rank_of, zip(ids, ids[1:])), None]
        heap = [(rank, i) for i, rank in enumerate(ranks) if rank is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            if ranks[i] != rank:
                continue  # one of the two has been merged since
            gone = after[i]
            ids[i], ids[gone], ranks[gone], ranks[i] = rank, -1, None, None
            after[i] = j = after[gone]
            if j < n:
                before[j] = i
                ranks[i] = found = rank_of((rank, ids[j]))
                if found is not None:
                    heapq.heappush(heap, (found, i))
            h = before[i]
            if h >= 0:
                ranks[h] = found = rank_of((ids[h], rank))
                if found is not None:
                    heapq.heappush(heap, (found, h))
        return [i for i in ids if i >= 0]

    def _parts(self, text: str) -> Iterator[str]:
        """A long text in parts that are cut where a piece starts anyway."""
        at = 0
        while len(text) - at > PART_CHARS and (cut := PIECE_START.search(text, at + PART_CHARS)):
            yield text[at : cut.start()]
            at = cut.start()
        yield text[at:]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, as 32-bit integers."""
        if len(self) > PIECES_KEPT:
            self.clear()
        parts = (b"".join(map(self.__getitem__, self.pattern.findall(part))) for part in self._parts(text))
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.token_of.__getitem__, ids.tolist()))


@cache
def load_ranked_bpe(path: str) -> RankedBpe:
    return RankedBpe(path)


def encode_by_ranks(docs: DataFrame, ranks: str) -> DataFrame:
    """Encode and decode ``docs`` (``doc_id``, ``text``) with the file ``ranks``.

    Returns ``doc_id``, ``ids`` (an array of ints) and ``decoded`` (the bytes that
    the ids stand for).  There are no special tokens; their names in a text are
    plain text.  A null text counts as empty and gives no ids.  Other columns are
    ignored, rows without a ``doc_id`` left out, and repeated rows encoded one by one.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load_ranked_bpe(ranks)
        for batch in batches:
            for i in range(0, len(batch), BATCH_DOCS):
                part = batch.iloc[i : i + BATCH_DOCS]
                ids = [bpe.encode(text) for text in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "ids": ids, "decoded": [bpe.decode(x) for x in ids]})

    texts = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(encode, "doc_id long, ids array<int>, decoded binary")


def run_encode_by_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes for every document."""
    encoded = encode_by_ranks(spark.read.parquet(table_path(source_dir, "documents")), ranks_path())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.encode(F.array_join(F.col("ids").cast("array<string>"), " "), "UTF-8"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
