"""A corpus from raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, folder of tables) and returns what it keeps; all but the last
return the columns of ``documents``, and extra columns pass through unchanged whatever their
names.  :func:`run` writes every stage's result to the shared folder before the next one
reads it.

A null text counts as the empty text everywhere, and an empty table gives an empty result.
Rows may repeat, share a doc_id or have none: stages that keep one document of a group keep
exactly one row of it, and rows that are equal in every column meet the same decision elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaguecast.llm import bpe, exact_copies, mixing, near_copies, quality, queries
from plaguecast.llm.storage import numbered, stored

_ROW = "row of stage"
_MIXED_BY = ("doc_id", "text", "source", "lang")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; without known labels all stay."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    voters = quality.fit_voters(docs, queries.known_labels(labels, "quality"))
    return docs.where(quality.quality_scores(docs, voters) >= F.lit(queries.GOOD_ENOUGH))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest doc_id of each group of identical texts."""
    rows = numbered(docs, _ROW, "documents")
    copies = exact_copies.exact_copies(rows.select(F.col(_ROW).alias("doc_id"), "text"))
    return _kept(rows, copies.where("kept").select(F.col("doc_id").alias(_ROW)))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of linked SimHash fingerprints.

    Texts without words form one group.
    """
    rows = numbered(docs, _ROW, "documents")
    groups = near_copies.near_copies(rows.select(F.col(_ROW).alias("doc_id"), "text"), 3, 2)
    return _kept(rows, groups.where("doc_id = component_id").select(F.col("doc_id").alias(_ROW)))


def mixed_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that their tokens meet the target mixture.

    Nulls of source and language count as one value of their own.
    """
    inner = {name: name if name in _MIXED_BY else f"given {name}" for name in docs.columns}
    given = docs.withColumnsRenamed(inner)
    with_topic = given.withColumn("topic", mixing.topic(given, mixing.fit_topics(given)))
    drawn = mixing.sampled(with_topic, queries.MIXTURE).where("selected")
    return drawn.select(*inner.values()).toDF(*inner)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to the same text."""
    tokens = bpe.round_trip(spark, docs.select("doc_id", "source", "lang", "text"), queries.tokenizer_path())
    same = F.col("decoded_text") == F.coalesce("text", F.lit(""))
    return tokens.select("doc_id", "source", "lang", "token_ids", same.alias("decodes"))


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", without_exact_copies),
    ("SimHash near-dedup", without_near_copies),
    ("mixing to target weights", mixed_to_targets),
    ("BPE encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``, each read from its predecessor's files."""
    docs = queries.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs


def _kept(rows: DataFrame, kept: DataFrame) -> DataFrame:
    return rows.join(kept, _ROW, "left_semi").drop(_ROW)
