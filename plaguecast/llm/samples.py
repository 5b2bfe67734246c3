"""Bounded samples of documents, drawn by a hash of their ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drawn(docs: DataFrame, ids: DataFrame, size: int, salt: str) -> DataFrame:
    """The columns of ``docs`` and ``ids`` and the column ``draw``, for at most ``size`` documents.

    ``ids`` holds the doc_ids to draw from, in some order of chance that ``salt`` changes.
    The draw compares ids alone and its result is bounded by ``size``, so that of all texts
    only the drawn ones leave their scan.  Rows without a doc_id are never drawn; of rows
    that repeat a doc_id the smallest is taken.
    """
    chosen = ids.where("doc_id IS NOT NULL").withColumn(
        "draw", F.xxhash64("doc_id", F.lit(salt))).orderBy("draw").limit(size)
    found = docs.join(F.broadcast(chosen), "doc_id")
    others = [name for name in found.columns if name != "doc_id"]
    return found.groupBy("doc_id").agg(F.min(F.struct(*others)).alias("row")).select("doc_id", "row.*")
