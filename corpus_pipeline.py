"""Turning a table of documents into packed training sequences.

The stages remove toxic documents, near duplicates and documents that repeat
benchmark passages, mask secrets, and cut what is left into token sequences.
Each is a function of ``(spark, docs, folder)``; ``folder`` holds the tables
of labels and benchmark items. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience.llm import decontamination, near_duplicates, packing, secrets, toxicity
from audience.llm.batches import column, free_name
from audience.llm.scratch import saved

TOXIC_SCORE = 0.7


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose probability of being toxic is below 0.7."""
    model = toxicity.fit_on(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    found = free_name(docs.columns, "toxicity")
    return toxicity.score_toxicity(docs, model, output=found).where(F.col(f"{found}.score") < TOXIC_SCORE).drop(found)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates, the one with the smallest id."""
    return near_duplicates.one_of_each(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark passages."""
    found = free_name(docs.columns, "benchmark")
    rows = decontamination.find_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), output=found)
    return rows.where(~decontamination.contaminated(found)).drop(found)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a placeholder for each secret and ``n_chars``, if there, to match."""
    found = free_name(docs.columns, "secrets")
    masked = F.col(f"{found}.masked")
    changed = {"text": F.coalesce(masked, "text"), "n_chars": F.when(masked.isNull(), F.col("n_chars") if "n_chars" in docs.columns else None).otherwise(F.length(masked))}
    rows = secrets.find_secrets(docs, output=found)
    return rows.select(*[changed[c].cast(t).alias(c) if c in changed else column(c) for c, t in docs.dtypes])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of power-of-two length."""
    rows = packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), keep=["doc_id"])
    return rows.select("doc_id", "piece.*", "sequence_id", "offset")


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each written to shared storage before the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
