"""Ready-to-run jobs over the document tables, each a function of ``(spark, folder)``.

Each passes a whole table through one operator of this package and derives a
compact report for each document, or for each piece, from its result.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audience.llm import (
    clustering,
    decontamination,
    language_model,
    near_duplicates,
    packing,
    piece_encoding,
    quality,
    repeated_passages,
    secrets,
    sharding,
    token_counts,
    toxicity,
    whitening,
)
from audience.llm.vectors import usable


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(divisor: int, remainder: int) -> Column:
    """Whether the checksum of the document's id puts it in the held-out fold."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor == remainder, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being toxic; a third of the documents is held out of training."""
    documents = _table(spark, folder, "documents")
    model = toxicity.fit_on(documents.where(~held_out(3, 1)), _table(spark, folder, "labels").where(~held_out(3, 1)))
    rows = toxicity.score_toxicity(documents, model, keep=["doc_id"])
    score = F.col("toxicity.score")
    return rows.select("doc_id", held_out(3, 1).alias("held_out"), "toxicity.score", (score >= 0.7).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality measures, and whether the rules and the likelihood ratio keep it."""
    documents = _table(spark, folder, "documents")
    trusted = _table(spark, folder, "labels").where("quality = 1").select(F.col("doc_id").alias("key"))
    rows = quality.score_quality(documents, quality.log_ratios(documents, trusted), keep=["doc_id"])
    failed = quality.rule_failed()
    return rows.select(
        "doc_id",
        *[f"quality.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_ratio")],
        failed.alias("base_failed"),
        (~failed & (F.col("quality.log_ratio") >= quality.THRESHOLD)).alias("kept"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shuffled shards of equal row counts."""
    rows = sharding.shuffled_shards(_table(spark, folder, "documents"), 16)
    text = F.coalesce("record.text", F.lit(""))
    return rows.select(
        "record.doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near duplicates and its number of links."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents")).select("doc_id", "class_id", "links")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log10 probability; a seventh of the documents is held out of training."""
    documents = _table(spark, folder, "documents")
    model = language_model.fit(documents.where(~held_out(7, 2)))
    rows = language_model.score_texts(documents, model)
    return rows.select("doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of 200 bytes that occur more than once."""
    rows = repeated_passages.remove_repeated(_table(spark, folder, "documents"), keep=["doc_id"])
    return rows.select(
        "doc_id",
        "passages.n_bytes",
        "passages.n_removed",
        F.size("passages.removed").cast("long").alias("n_spans"),
        "passages.kept_sha256",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words that repeat benchmark passages, and whether they are a twentieth of it."""
    rows = decontamination.find_benchmark(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), keep=["doc_id"])
    return rows.select(
        "doc_id",
        "benchmark.n_words",
        "benchmark.n_hit",
        F.size("benchmark.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("benchmark.items", ","), 256).alias("items_sha256"),
        decontamination.contaminated("benchmark").alias("contaminated"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it exceeds 2048 tokens."""
    path = _tokenizer("word_bpe_49k.json")
    rows = token_counts.count_tokens(_table(spark, folder, "documents"), path, keep=["doc_id"])
    return rows.select("doc_id", "tokens.*")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of power-of-two length into which all documents are packed."""
    path = _tokenizer("byte_bpe_50k.json")
    rows = packing.pack(_table(spark, folder, "documents"), path, with_ids=False, keep=["doc_id"])
    return rows.select("doc_id", "piece.start", "piece.length", "piece.ids_crc32", "piece.doc_tokens", "sequence_id", "offset")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's secrets: counts of the three plain kinds, their digest, and all reported spans."""
    rows = secrets.find_secrets(_table(spark, folder, "documents"), keep=["doc_id"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("secrets.spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets.spans", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    return rows.select(
        "doc_id",
        *[of(kind).alias(f"n_{kind}") for kind in secrets.BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets.spans")).alias("spans"),
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each 64-dimensional embedding's cluster among 40, with digests that tell whether two runs agree."""
    embeddings = _table(spark, folder, "embeddings")
    found = clustering.fit(embeddings, clusters=40, size=64)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids.tolist()]
    about = spark.createDataFrame(
        [(i, own, sum(found.inertia), digest) for i, (own, digest) in enumerate(zip(found.inertia, digests, strict=True))],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    rows = clustering.assign(embeddings, found, keep=["vec_id"]).select("vec_id", "nearest.*")
    return rows.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text that they decode to."""
    rows = piece_encoding.encode_pieces(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"), keep=["doc_id"])
    return rows.select(
        "doc_id",
        F.size("pieces.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("pieces.ids", ","), 256).alias("ids_sha256"),
        F.sha2("pieces.decoded", 256).alias("decoded_sha256"),
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 strongest whitened components of each embedding, one a row.

    Embeddings are taken in steps of 1/64 and moved far from zero, which shows
    that nothing is lost in centring them. A deviation that BIGINT can't hold is null.
    """
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000)
    vectors = _table(spark, folder, "embeddings").where(usable("embedding")).select("vec_id", steps.alias("steps"))
    found = whitening.whiten(vectors, 32, "steps")
    count, sums = F.lit(found.count).cast("long"), F.array(*[F.lit(s).cast("long") for s in found.sums]).cast("array<long>")
    apart = F.transform("steps", lambda x, i: F.try_subtract(F.try_multiply(x, count), F.get(sums, i)))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    rows = found.rows.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*map(F.lit, found.explained)).cast("array<double>")
    return rows.select(
        "vec_id",
        (F.col("place") + 1).cast("int").alias("component"),
        count.alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(found.identity_error).alias("identity_error"),
    )
