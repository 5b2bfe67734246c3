"""The corpus operators applied to the ``documents`` and ``labels`` tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaguecast.llm import (bpe, digests, exact_copies, language_model, mixing, near_copies, near_vectors, quality, repeats,
                            sharding, token_alignment, toxicity)

SHARDS = 8
GOOD_ENOUGH = 0.3
TOXIC = 0.5
#: Powers that even out the token shares of sources, languages and topics to train on.
MIXTURE = {"source": 0.85, "lang": 0.85, "topic": 0.85}


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def held_out(folds: int, remainder: int) -> Column:
    """Whether a document is kept from learning, by the checksum of its doc_id as text."""
    checksum = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8"))
    return F.coalesce(checksum % F.lit(folds) == F.lit(remainder), F.lit(False))


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """Labels that may be learned from: doc_id and label."""
    return labels.select("doc_id", F.col(label).alias("label")).where(~held_out(5, 0))


def tokenizer_path() -> str:
    """The byte-level tokenizer in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every text, with digests of its token ids and of the decoded text."""
    return encoding_digests(spark, documents(spark, root).select("doc_id", "text"))


def encoding_digests(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Encode and decode ``text``; return doc_id, n_tokens, ids_sha256 and decoded_sha256."""
    tokens = bpe.round_trip(spark, docs, tokenizer_path())
    ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                         F.sha2(ids, 256).alias("ids_sha256"),
                         F.sha2("decoded_text", 256).alias("decoded_sha256"))


def aligned_tokenizations(spark: SparkSession, root: str) -> DataFrame:
    """Overlaps of a byte-level tokenizer's tokens with a sentence-piece model's, per document."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_alignment.aligned_documents(documents(spark, root), tokenizer_path(), pieces)


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of vectors whose cosine is 0.9 or more."""
    return near_vectors.near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), 0.9)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document in one of eight shards, and its shard if there were nine."""
    tree = sharding.tree(SHARDS)
    return sharding.sharded(documents(spark, root), tree, sharding.with_shard(tree, SHARDS))


def exact_document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of identical texts with the one document of each group that stays."""
    return exact_copies.exact_copies(documents(spark, root))


def near_document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by SimHash fingerprints that differ in at most two bits."""
    return near_copies.near_copies(documents(spark, root), shingle=3, distance=2)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words left in each document once passages that occur earlier are removed."""
    return repeats.without_repeats(documents(spark, root), length=20).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digest of each document, compared with an edited version and with the next document."""
    return digests.compared_with_edits(documents(spark, root))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fold."""
    docs, labels = documents(spark, root), spark.read.parquet(f"{root}/labels.parquet")
    voters = quality.fit_voters(docs, known_labels(labels, "quality"))
    return docs.select("doc_id", held_out(5, 0).alias("held_out"),
                       quality.quality_scores(docs, voters).alias("score")).withColumn(
        "predicted", (F.col("score") >= F.lit(GOOD_ENOUGH)).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out fold."""
    docs, labels = documents(spark, root), spark.read.parquet(f"{root}/labels.parquet")
    model = toxicity.fit_toxicity(docs, known_labels(labels, "toxic"))
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score",
        (F.col("score") >= F.lit(TOXIC)).cast("int").alias("predicted"))


def document_language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Bigram and unigram log probability of every text, learned outside the held-out fold."""
    docs = documents(spark, root).select("doc_id", "text", (~held_out(7, 2)).alias("learned"))
    scores = language_model.language_scores(docs)
    return scores.select("doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its topic, its calibrated probability and whether it is drawn."""
    docs = documents(spark, root)
    topics = mixing.fit_topics(docs)
    return mixing.sampled(docs.withColumn("topic", mixing.topic(docs, topics)), MIXTURE).select(
        "doc_id", "source", "lang", "topic", "tokens", "probability", "selected")
