"""Licence scan by diagonal voting.

Every run of three words in a document is hashed and joined to the same runs in
known licence phrases and notices.  A hit votes for the diagonal "place in the
document minus place in the template".  A phrase that stands word for word has
all its votes on one diagonal.  For notices, neighbouring diagonals are merged,
so a few added or missing words do no harm, except where the notice starts anew.
A merged span counts if it holds enough of the notice at about its own length.  Only hits leave the scan, and
everything runs as built-in Spark expressions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from arrivals_engine.workspace import table_path

RUN = 3  # words in a hashed run
DRIFT = 8  # words by which merged diagonals may lie apart
MIN_COVER = 0.6  # share of a notice's runs that a span has to hold

# Label of each phrase that counts wherever its words stand consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Usual notices of common licences.
NOTICES = {
    "mit": """permission is hereby granted free of charge to any person obtaining a copy of this software
        and associated documentation files the software to deal in the software without restriction""",
    "apache-2": """you may not use this file except in compliance with the license you may obtain a copy of
        the license at http www apache org licenses license 2 0""",
    "gpl-3": "licensed under the gnu general public license version 3",
    "gpl": """this program is free software you can redistribute it and or modify it under the terms of the
        gnu general public license as published by the free software foundation""",
    "bsd": """redistribution and use in source and binary forms with or without modification are permitted
        provided that the following conditions are met""",
    "isc": """permission to use copy modify and or distribute this software for any purpose with or without
        fee is hereby granted provided that the above copyright notice and this permission notice appear in
        all copies""",
    "cc-by-sa": "licensed under a creative commons attribution sharealike license",
}

# Letters outside ASCII whose lower case is or holds an ASCII letter.
LOWER_TO_ASCII = "[Kİ]"


def license_words(text: Column) -> Column:
    """Words of a text with A-Z in lower case; a null text has none."""
    plain = F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), LOWER_TO_ASCII, "ı"))
    return F.filter(F.split(plain, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def _run_hash(words: Column) -> Column:
    """Hash of the run that starts at each word; the last words start none."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.element_at(
        F.transform(
            F.array(hashes),
            lambda h: F.transform(
                F.slice(h, 1, F.greatest(F.size(h) - (RUN - 1), F.lit(0))),
                lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, RUN))),
            ),
        ),
        1,
    )


def template_runs(spark: SparkSession) -> DataFrame:
    """One row per run of every phrase and notice; a fixed, small table."""
    templates = [{"label": v, "words": k, "phrase": True} for k, v in PHRASES.items()]
    templates += [{"label": k, "words": " ".join(v.split()), "phrase": False} for k, v in NOTICES.items()]
    rows = F.from_json(F.lit(json.dumps(templates)), "array<struct<label string, words string, phrase boolean>>")
    words = F.split("words", " ")
    return (
        spark.range(1)
        .select(F.inline(rows))
        .select("label", "phrase", F.col("words").alias("template"), F.size(words).alias("n"), F.posexplode(_run_hash(words)).alias("at", "run"))
    )


def license_spans(docs: DataFrame) -> DataFrame:
    """Where licence phrases and notices stand in ``docs``.

    Returns ``doc_id``, ``label``, ``phrase`` (word for word), ``first_word``,
    ``last_word`` (from 0, both included) and ``cover`` (share of the template
    found).
    """
    runs = docs.select("doc_id", F.posexplode(_run_hash(license_words(F.col("text")))).alias("place", "run"))
    hits = runs.join(F.broadcast(template_runs(docs.sparkSession)), "run")
    diagonals = hits.groupBy("doc_id", "label", "phrase", "template", "n", (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.count("*").alias("votes"), F.min("place").alias("first"), (F.max("place") + RUN - 1).alias("last")
    )
    in_order = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    before = lambda c: F.lag(c).over(in_order)
    far = F.col("diagonal") - before("diagonal") > F.when(F.col("phrase"), 0).otherwise(DRIFT)
    # Further on in the text, but not in the template: the next copy of a notice.
    anew = (F.col("first") >= before("first")) & (F.col("first") - F.col("diagonal") <= before(F.col("first") - F.col("diagonal")))
    apart = far | anew
    spans = (
        diagonals.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("_span", F.sum("_new").over(in_order))
        .groupBy("doc_id", "label", "phrase", "template", "n", "_span")
        .agg(F.sum("votes").alias("votes"), F.min("first").alias("first_word"), F.max("last").alias("last_word"))
    )
    cover = F.least(F.col("votes") / (F.col("n") - (RUN - 1)), F.lit(1.0))
    length = F.col("last_word") - F.col("first_word") + 1
    enough = F.when(F.col("phrase"), cover == 1).otherwise((cover >= MIN_COVER) & (length <= F.col("n") + 2 * DRIFT))
    return spans.where(enough).select("doc_id", "label", "phrase", "first_word", "last_word", cover.alias("cover"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document with its licence labels.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    phrases found word for word; ``labels`` adds those of notices, and
    ``score`` is the best cover, 0 without any find.  Null and empty texts have
    no words and no labels.
    """
    names = lambda which: F.array_join(F.sort_array(F.collect_set(which)), ",")
    start = F.when(F.col("phrase"), F.col("first_word"))
    found = license_spans(docs).groupBy("doc_id").agg(
        F.count(start).alias("n_base"),
        F.min(start).cast("long").alias("first_word"),
        F.max(start).cast("long").alias("last_word"),
        names(F.when(F.col("phrase"), F.col("label"))).alias("base_labels"),
        names(F.col("label")).alias("labels"),
        F.max("cover").alias("score"),
    )
    sizes = docs.select("doc_id", F.size(license_words(F.col("text"))).cast("long").alias("n_words"))
    return sizes.join(found, "doc_id", "left").na.fill({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def run_scan_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence labels of every document."""
    return scan_licenses(spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text"))
