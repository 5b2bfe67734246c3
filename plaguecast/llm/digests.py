"""Locality-sensitive document digests: quartile codes of hashed byte triplets.

A text's byte triplets are counted in 1,024 hashed buckets.  Each bucket is coded by the
number of quartiles of all counts that it exceeds, in two bits; one more byte codes the
length on a logarithmic scale.  Texts that share most of their passages share most codes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024
_BYTES = 1 + BUCKETS // 4
_AT_ONCE = 1 << 20
_LENGTH_STEPS = 16  # codes by which a length grows from n to e * n
_LENGTH_SHARE = 0.1  # of the difference score
_FARTHEST_LENGTHS = 32
_CODES = ((np.arange(256, dtype=np.uint8)[:, None] >> np.array([6, 4, 2, 0], dtype=np.uint8)) & 3
          ).astype(np.int8)


def digest(text: bytes) -> str:
    """Hexadecimal digest of a text: the length code, then the bucket codes."""
    data = np.frombuffer(text, dtype=np.uint8)
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for start in range(0, len(data) - 2, _AT_ONCE):
        part = data[start:start + _AT_ONCE + 2].astype(np.uint32)
        triplets = part[:-2] << np.uint32(16) | part[1:-1] << np.uint32(8) | part[2:]
        hashes = triplets * np.uint32(0x9E3779B1)
        hashes = (hashes ^ hashes >> np.uint32(15)) * np.uint32(0x85EBCA77)
        counts += np.bincount(hashes >> np.uint32(22), minlength=BUCKETS)
    quartiles = np.sort(counts)[[BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
    codes = (counts[:, None] > quartiles).sum(axis=1, dtype=np.uint8).reshape(-1, 4)
    body = codes[:, 0] << 6 | codes[:, 1] << 4 | codes[:, 2] << 2 | codes[:, 3]
    length = min(255, round(math.log1p(len(text)) * _LENGTH_STEPS))
    return bytes([length]).hex() + body.tobytes().hex()


def likeness(first: Sequence[str], second: Sequence[str]) -> np.ndarray:
    """1 less the bounded difference score of pairs of digests: 1 for equal ones, 0 at least."""
    left, right = (np.frombuffer(bytes.fromhex("".join(side)), dtype=np.uint8).reshape(-1, _BYTES)
                   for side in (first, second))
    lengths = np.abs(left[:, 0].astype(int) - right[:, 0]).clip(max=_FARTHEST_LENGTHS)
    codes = np.array([np.abs(_CODES[a] - _CODES[b]).mean() for a, b in zip(left[:, 1:], right[:, 1:])])
    return 1 - (1 - _LENGTH_SHARE) * codes / 3 - _LENGTH_SHARE * lengths / _FARTHEST_LENGTHS


def compared(text: Column, *others: Column) -> Column:
    """Digests of several text columns, and the likeness of the first to each of the others.

    Returns a structure of two arrays, ``digests`` (one for each column) and ``likenesses``
    (one less).  Null counts as the empty text.  A text that also stands in the row before is
    not digested again, so that comparing each row with the next one reads every text once.
    """
    @F.arrow_udf("struct<digests: array<string>, likenesses: array<double>>")
    def of(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        known: dict[bytes, str] = {}
        for columns in batches:
            rows = []
            for texts in zip(*(column.cast(pa.large_binary()) for column in columns)):
                row = [value.as_py() or b"" for value in texts]
                known = {value: known.get(value) or digest(value) for value in set(row)}
                rows.append([known[value] for value in row])
            first, *rest = zip(*rows) if rows else [()] * len(columns)
            near = np.array([likeness(first, other) for other in rest]).T
            yield pa.StructArray.from_arrays(
                [pa.array(rows, pa.list_(pa.string())), pa.array(near.tolist(), pa.list_(pa.float64()))],
                names=["digests", "likenesses"])

    return of(text, *others)


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add next_text: the text of the next document by descending doc_id, the first's for the last.

    Documents are dealt to ranges of doc_id, several for each shuffle partition, and every
    range also gets the first document of the next one; no window spans the table.  Nulls
    come last among ids and count as empty among texts; equal ids are ordered by a hash of
    their texts.  A single document is followed by itself.
    """
    # Large ids may share a place; places only deal rows out, the ids themselves order them.
    place = -F.coalesce(F.col("doc_id").cast("double"), F.lit(-math.inf))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), place.alias("place"))
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    firsts = sorted(set(texts.where(F.col("place") < math.inf).approxQuantile(
        "place", [k / ranges for k in range(ranges)], 0.1 / ranges))) or [math.inf]
    least = texts.agg(F.min("place")).first()[0]
    firsts[0] = math.inf if least is None else least
    cuts = [-math.inf, *firsts[1:], math.inf]
    dealt = Bucketizer(splits=cuts, inputCol="place", outputCol="range").transform(texts) \
        if len(firsts) > 1 else texts.withColumn("range", F.lit(0.0))
    before = F.when(F.col("range") == 0, F.lit(float(len(firsts) - 1))).otherwise(F.col("range") - 1)
    own = F.struct(F.col("range"), F.lit(False).alias("guest"))
    guest = F.struct(before.alias("range"), F.lit(True).alias("guest"))
    copies = F.when(F.col("place").isin(firsts), F.array(own, guest)).otherwise(F.array(own))
    rows = dealt.select("doc_id", "text", F.explode(copies).alias("in"))
    order = Window.partitionBy("in.range").orderBy("in.guest", F.desc_nulls_last("doc_id"), F.xxhash64("text"))
    return rows.withColumn("next_text", F.lead("text").over(order)).where(~F.col("in.guest")).select(
        "doc_id", "text", "next_text")


def compared_with_edits(docs: DataFrame) -> DataFrame:
    """Digest every text and an edited one, and compare both and the next document's.

    The edited text ends in the beginning of the next document (by descending doc_id)
    instead of its own last third.
    """
    rows = with_next_text(docs).withColumn("n_chars", F.length("text").cast("long"))
    cut = F.floor(F.col("n_chars") / F.lit(3)).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - cut),
                      F.substring("next_text", F.lit(1), cut))
    marked = rows.withColumn("edited", edited).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        compared(F.col("text"), F.col("edited"), F.col("next_text")).alias("of"))
    return marked.select(
        "doc_id", "n_chars", "edited_sha256", F.col("of.digests")[0].alias("fingerprint"),
        F.col("of.digests")[1].alias("edited_fingerprint"), F.col("of.likenesses")[0].alias("near_edited"),
        F.col("of.likenesses")[1].alias("near_next"))
