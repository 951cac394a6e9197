"""Byte-level BPE encoding for use inside Spark tasks.

A vocabulary file of the ``tokenizers`` library is read once per Python worker
and run by ``tiktoken``, which gives the same ids several times faster.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import regex
import tiktoken

# The split rule of byte-level BPE vocabularies of this family.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Blanks in a row that are encoded by themselves: the split rule looks back over
# a run of them, which its matcher cannot do for several hundred thousand.
LONG_RUN = 50_000
BLANKS = r"\s+"


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_of_symbol() -> dict[str, int]:
    """Vocabulary files write each byte as one printable character: printable
    Latin-1 bytes as themselves, the others from code point 256 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encodes text and decodes ids as the ``tokenizers`` library does with
    ``add_special_tokens=False`` and ``skip_special_tokens=False``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        to_byte = _byte_of_symbol()
        ranks = {
            bytes(to_byte[c] for c in token): i
            for token, i in spec["model"]["vocab"].items()
            if token not in special
        }
        self.special = special
        self._bpe = tiktoken.Encoding(
            os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special
        )
        self._blanks = tiktoken.Encoding("blanks", pat_str=BLANKS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """Ids as little-endian unsigned 32-bit integers."""
        parts, at = [], 0
        for start, end in self._long_runs(text):
            parts += [self._bpe.encode_to_numpy(text[at:start], allowed_special="all"), self._blanks.encode_to_numpy(text[start:end])]
            at = end
        parts.append(self._bpe.encode_to_numpy(text[at:], allowed_special="all"))
        return np.concatenate(parts).astype("<u4", copy=False)

    def _long_runs(self, text: str) -> Iterator[tuple[int, int]]:
        """Where long runs of blanks lie.  The last blank belongs to what follows,
        unless nothing or a special token does."""
        if len(text) < LONG_RUN:
            return
        for run in regex.finditer(BLANKS, text):
            start, end = run.span()
            if end - start >= LONG_RUN:
                yield start, end if end == len(text) or text.startswith(tuple(self.special), end) else end - 1

    def decode(self, ids: np.ndarray) -> str:
        return self._bpe.decode_bytes(ids.tolist()).decode("utf-8", errors="replace")


@cache
def load_bpe(path: str) -> ByteBpe:
    return ByteBpe(path)
