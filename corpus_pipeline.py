"""Training sequences from raw documents, in five stages.

Every stage takes the session, the documents that the stage before it left, and
the folder of delivered tables.  All but the last return the columns of
``documents``; ``run`` writes each result as Parquet and reads it again for the
next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivals_engine.llm.near_duplicates import near_duplicate_groups
from arrivals_engine.llm.packing import pack_pieces, token_pieces
from arrivals_engine.llm.quality_model import fit_quality_model, quality_score
from arrivals_engine.llm.quality_rules import apply_quality_rules, trusted_documents
from arrivals_engine.llm.repeated_text import remove_repeats
from arrivals_engine.llm.tokens import vocabulary_path
from arrivals_engine.workspace import job_dir, table_path


def keep_by_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    verdicts = apply_quality_rules(docs.select("doc_id", "text"), trusted_documents(spark, source_dir))
    return docs.join(verdicts.where("kept").select("doc_id"), "doc_id", "left_semi")


def keep_by_model(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the trained classifier takes for bad ones."""
    # Earlier stages leave hardly any bad examples, so training reads all documents.
    delivered = spark.read.parquet(table_path(source_dir, "documents"))
    model = fit_quality_model(delivered, spark.read.parquet(table_path(source_dir, "labels")))
    return docs.where(quality_score("text", model) >= 0.5)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    first = near_duplicate_groups(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def cut_repeated_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove long passages that an earlier document has; the rest stays."""
    left = remove_repeats(docs, whole_characters=True).select("doc_id", F.col("kept").cast("string").alias("text"))
    joined = docs.drop("text").join(left, "doc_id")
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.length("text").cast("long"))
    return joined.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place all documents in sequences of 1024 tokens."""
    return pack_pieces(token_pieces(docs, vocabulary_path()))


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_model),
    ("near duplicates", keep_one_per_group),
    ("repeated text", cut_repeated_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for i, (_, stage) in enumerate(STAGES):
        path = f"{job_dir(spark, 'corpus_pipeline', source_dir)}/{i}"
        stage(spark, docs, source_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
