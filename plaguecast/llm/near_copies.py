"""Near-duplicate detection on SimHash fingerprints by a segment-popcount embedding.

A fingerprint's bits are cut into 32 segments of two bits; the counts of set bits in the
segments place it at a grid point.  The Manhattan distance of two points never exceeds the
number of differing bits.  The segments form ``distance + 3`` bands: fingerprints within
the distance agree exactly in at least three bands, so they share one of the cells that
three bands span.  Fingerprints alone in all their cells have no partner.

The others are verified exactly.  Two fingerprints differ in at most two bits if and only if
a third one lies within one bit of both; grouping by these midpoints finds every link, and
a midpoint has at most 65 fingerprints around it, however many near copies a group holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from plaguecast.llm.arrays import in_parts, text_bytes
from plaguecast.operators.components import components
from plaguecast.llm.storage import stored

_SEED = 42
_AT_ONCE = 1 << 16


def simhash(text: bytes, shingle: int) -> int:
    """64-bit SimHash of a text's shingles of words, as a signed number.

    A-Z are lower-cased.  A text with fewer words is one shingle; without words it is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(word) + 1 for word in words)]
    ends = starts[shingle:] or starts[-1:]
    set_bits = np.zeros(64, dtype=np.int64)
    for k in range(0, len(ends), _AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], _SEED) for a, b in
                           zip(starts[k:k + _AT_ONCE], ends[k:k + _AT_ONCE])], dtype=">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(ends)).view(">i8")[0])


def simhashes(text: Column, shingle: int) -> Column:
    """SimHash of a text column; null counts as the empty text."""
    @F.arrow_udf(LongType())
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in in_parts(batches):
            yield pa.array([simhash(t, shingle) for t in text_bytes(texts)], pa.int64())

    return fingerprints(text)


def _cells(fingerprint: Column, distance: int) -> Column:
    """Keys of the grid cells of a fingerprint, one for each choice of three bands."""
    right = F.lit(0x5555555555555555)  # the right bit of each segment
    left = F.shiftrightunsigned(fingerprint, 1)
    two = F.shiftleft(left.bitwiseAND(fingerprint).bitwiseAND(right), 1)
    one = left.bitwiseXOR(fingerprint).bitwiseAND(right)
    counts = two.bitwiseOR(one)  # set bits of all segments, each in two bits
    edges = np.linspace(0, 32, distance + 4).astype(int)
    bands = [sum(3 << (2 * s) for s in range(a, b)) for a, b in zip(edges, edges[1:])]
    keys = []
    for number, chosen in enumerate(combinations(bands, 3)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(number).alias("bands"),
                             counts.bitwiseAND(F.lit(signed)).alias("counts")))
    return F.array(*keys)


def close_fingerprints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links low < high that join all distinct fingerprints within ``distance`` bits.

    Every pair within the distance is joined, directly or through a third fingerprint that
    lies within the distance of both.  ``distance`` is 0 or 2.
    """
    if distance not in (0, 2):
        raise ValueError("fingerprints are linked at a distance of 0 or 2 bits")
    if distance == 0:
        return fingerprints.select(F.col("fingerprint").alias("low"),
                                   F.col("fingerprint").alias("high")).where("low < high")
    placed = fingerprints.select("fingerprint", F.explode(_cells(F.col("fingerprint"), distance))
                                 .alias("cell"))
    crowded = placed.groupBy("cell").agg(F.min("fingerprint").alias("low"),
                                         F.max("fingerprint").alias("high")).where("low < high")
    candidates = placed.join(crowded, "cell", "left_semi").select("fingerprint").distinct()
    flips = [F.lit(0).cast("long"), *(F.lit((1 << b) - (1 << 64) * (b == 63)) for b in range(64))]
    around = candidates.select("fingerprint", F.explode(F.transform(
        F.array(*flips), lambda bit: F.col("fingerprint").bitwiseXOR(bit))).alias("midpoint"))
    met = around.groupBy("midpoint").agg(F.collect_list("fingerprint").alias("around"))
    return met.where(F.size("around") > 1).select(
        F.array_min("around").alias("low"), F.explode("around").alias("high")).where("low < high")


def near_copies(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: doc_id, fingerprint (16 hexadecimal digits) and
    component_id, the smallest doc_id of the group (null only if no row has one).  Texts
    without words, null included, share the fingerprint 0.
    """
    prints = stored(docs.select("doc_id", simhashes(F.col("text"), shingle).alias("fingerprint")),
                    "simhashes")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")),
                     "simhash-classes")
    roots = components(close_fingerprints(classes.select("fingerprint"), distance))
    rooted = classes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
