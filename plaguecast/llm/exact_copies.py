"""Exact deduplication by composable polynomial fingerprints.

A text's fingerprint is the value of its bytes as a polynomial, modulo a prime.  The
fingerprint of two joined parts follows from those of the parts, shifted by the length of
the second: ``f(ab) = f(a) * base ** len(b) + f(b)``.  Long texts are hashed in chunks that
combine by this rule.  Texts with equal length and fingerprint are then compared chunk by
chunk; a task holds one chunk of a group at a time, and each task sends on at most one
smallest and one largest version of a chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from plaguecast.llm.arrays import in_parts, text_bytes
from plaguecast.llm.storage import numbered, stored

_PRIME = (1 << 31) - 1
_BASES = (1_103_515_245, 1_664_525_013)
_CHUNK = 1 << 16


def _powers(base: int) -> np.ndarray:
    values = [1]
    for _ in range(_CHUNK - 1):
        values.append(values[-1] * base % _PRIME)
    return np.array(values[::-1], dtype=np.int64)


_WEIGHTS = tuple(map(_powers, _BASES))


def chunk_fingerprint(chunk: bytes) -> tuple[int, int]:
    """Fingerprint of at most 64 KiB, one value for each base."""
    data = np.frombuffer(chunk, dtype=np.uint8).astype(np.int64) + 1
    first, second = (int(data @ w[_CHUNK - len(data):]) % _PRIME for w in _WEIGHTS)
    return first, second


def combined(left: tuple[int, int], right: tuple[int, int], length: int) -> tuple[int, int]:
    """Fingerprint of two joined parts; ``length`` is the size of the right one in bytes."""
    first, second = ((a * pow(base, length, _PRIME) + b) % _PRIME
                     for a, b, base in zip(left, right, _BASES))
    return first, second


def fingerprint(text: bytes) -> int:
    """62-bit fingerprint of a text of any length, combined from those of its chunks."""
    total = (0, 0)
    for start in range(0, len(text), _CHUNK):
        chunk = text[start:start + _CHUNK]
        total = combined(total, chunk_fingerprint(chunk), len(chunk))
    return total[0] << 31 | total[1]


@F.arrow_udf(LongType())
def _fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in in_parts(batches):
        yield pa.array(map(fingerprint, text_bytes(texts)), pa.int64())


def exact_copies(docs: DataFrame, chunk_chars: int = 1 << 16) -> DataFrame:
    """Group identical texts; of each group the row with the largest doc_id stays.

    Returns one row per input row: doc_id, keep_id, group_size, kept and text_sha256.  Null
    counts as the empty text, a null doc_id as the smallest.  Among repeated rows with the
    largest doc_id exactly one is kept.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Never null for the planner either: a filter on nulls would compute all fingerprints once more,
    # in a second Python worker for each task.
    key = {"size": F.octet_length("text"), "fingerprint": F.coalesce(_fingerprints("text"), F.lit(0))}
    prints = numbered(texts.withColumns(key).select(
        "doc_id", "size", "fingerprint", F.sha2("text", 256).alias("text_sha256")),
        "row", "text-fingerprints")

    shared = stored(prints.groupBy("size", "fingerprint").agg(F.count("*").alias("rows")).where(
        "rows > 1").drop("rows"), "shared-fingerprints")
    chunks = texts.withColumns(key).join(shared, ["size", "fingerprint"], "left_semi").select(
        "size", "fingerprint", "text", F.explode(F.sequence(
            F.lit(0), F.floor(F.length("text") / F.lit(chunk_chars)).cast("int"))).alias("chunk"))
    part = F.substring("text", F.col("chunk") * F.lit(chunk_chars) + F.lit(1), F.lit(chunk_chars))
    differing = chunks.select("size", "fingerprint", "chunk", part.alias("part")).groupBy(
        "size", "fingerprint", "chunk").agg(F.min("part").alias("low"), F.max("part").alias("high")
        ).where("low != high").select("size", "fingerprint", F.lit(True).alias("differs")).distinct()

    # Texts that only share a fingerprint are told apart by their cryptographic digest.
    parted = prints.join(differing, ["size", "fingerprint"], "left").withColumn(
        "digest", F.when(F.col("differs"), F.col("text_sha256")).otherwise(F.lit("")))
    group = ["size", "fingerprint", "digest"]
    stays = parted.groupBy(group).agg(F.max(F.struct("doc_id", "row")).alias("stays"),
                                      F.count("*").alias("group_size"))
    return parted.join(stays, group).select(
        "doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("stays.row")).alias("kept"), "text_sha256")
