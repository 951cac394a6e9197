"""Rows that the tests of the text jobs share.  All texts are made up."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest

# Python workers import the package too.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH", "")])


def made_up_text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    syllables = ["ta", "ri", "mon", "el", "Su", "ké", "dor", "pi", "zan", "ou", "B", "42"]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


def odd_texts() -> dict[int, str | None]:
    base = made_up_text(1, 300)
    near = base.split(" ")
    near[40] = "changed"
    passage = made_up_text(2, 60)
    texts = {
        0: base,
        1: base,
        2: " ".join(near),
        3: None,
        4: "",
        5: " \n\t ",
        6: "one two three",
        7: "One  TWO three",
        8: made_up_text(3, 200) + "\n" + passage + "\n" + made_up_text(4, 90),
        9: passage + "\n" + made_up_text(5, 200),
        10: "na " * 4000,
        11: "a" * 3000,
        12: "é" * 700 + "<|endoftext|> tail  of it \n",
        13: made_up_text(6, 9000),
        14: "Used under the MIT License. Apache License, Version 2.0; CC BY-NC.",
        15: "line of words\nline of words\n\n\nother *** line | end",
        16: base.upper(),
    }
    return texts


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    return odd_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with extra columns, some named like results of the jobs."""
    rows = [(i, t, "en", 1.5, 7) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, length int").repartition(3)


@pytest.fixture(scope="session")
def vocabulary() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")
