"""From raw documents to packed training sequences.

Each stage takes what the one before it kept and returns a table with the same columns; the
last one returns the pieces of the sequences. ``run`` writes every stage's result to the shared
folder, so a lost executor or a restarted stage never reaches further back than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm import decontamination, jobs, line_dedup, packing, simhash, toxicity
from llm.tables import join_side, read, written


def _with_row(docs: DataFrame) -> DataFrame:
    """Add a key that also tells apart documents without an id or with the same one."""
    return docs.withColumn("_row", F.xxhash64("doc_id", "text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents below the toxicity threshold, by classifiers learned from the labelled ones."""
    labels = read(spark, data_dir, "labels").where(~jobs.held_out())
    model = toxicity.train(docs.where(~jobs.held_out()), labels)
    return docs.where(toxicity.toxicity(F.col("text"), model) < jobs.TOXIC_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier line repeats; n_chars follows the new text."""
    # The documents' own columns of these names step aside for the operator's counts.
    own = {c: f"_own_{c}" for c in ("n_lines", "n_removed") if c in docs.columns}
    out = line_dedup.dedup_lines(docs.withColumnsRenamed(own))
    if "n_chars" in docs.columns:
        kept = F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text"))
        out = out.withColumn("n_chars", kept.cast(docs.schema["n_chars"].dataType))
    return out.select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate component."""
    named = _with_row(docs).select(F.struct("doc_id", "_row").alias("doc_id"), "text")
    found = simhash.near_duplicates(named, words_per_shingle=4, max_bits=4)
    kept = found.where("doc_id._row = component_id._row").select("doc_id._row").distinct()
    kept = join_side(written(kept, "pipeline-kept"), 24)
    return _with_row(docs).join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    named = _with_row(docs).select(F.col("_row").alias("doc_id"), "text")
    leaks = decontamination.find_leaks(named, read(spark, data_dir, "benchmark"))
    leaks = join_side(written(leaks.select(F.col("doc_id").alias("_row")).distinct(), "pipeline-leaks"), 24)
    return _with_row(docs).join(leaks, "_row", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of training sequences of at most 1,024 tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANKS_FILE)
    return packing.pack(docs, ranks, keep_ids=False).drop("ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
