"""Latent-semantic vectors of whole texts.

The terms are hashed byte triplets and a few signs of a text's make-up: repeated words
and word pairs, and words in capitals or with marks.  Term counts are damped, weighted by
rarity and projected on the leading singular vectors of the texts that the space is fitted on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from plaguecast.llm.arrays import text_bytes, words

_TRIPLETS = 2048
TOPIC_TERMS = 512  # hashed triplets of spaces that are fitted on a whole corpus
_SIGNS = 7
TERMS = _TRIPLETS + _SIGNS
_AT_ONCE = 1 << 20
_ROWS_AT_ONCE = 500
_SIGN_WEIGHT = 3.0
_BLOCKS = 16  # of the products of terms
_ADDED_AT_ONCE = 512  # tasks
_SUMS = pa.schema({"part": pa.int32(), "block": pa.int32(), "size": pa.int64(), "seen": pa.binary(),
                   "products": pa.binary()})
_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_MARK = (_BYTES > 0x20) & (_BYTES < 0x80) & ~_CAPITAL & ((_BYTES < 0x61) | (_BYTES > 0x7A))


def triplets(text: bytes, terms: int = _TRIPLETS) -> np.ndarray:
    """Damped counts of the byte triplets of one text, hashed to a power of two of terms.

    The counts form a unit vector.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    unused = np.uint32(33 - terms.bit_length())
    counts = np.zeros(terms, dtype=np.float32)
    for start in range(0, len(data) - 2, _AT_ONCE):
        part = data[start:start + _AT_ONCE + 2].astype(np.uint32)
        codes = part[:-2] << np.uint32(16) | part[1:-1] << np.uint32(8) | part[2:]
        hashes = codes * np.uint32(0x9E3779B1)
        hashes = (hashes ^ hashes >> np.uint32(15)) * np.uint32(0x85EBCA77)
        counts += np.bincount((hashes >> unused).astype(np.intp), minlength=terms)
    np.log1p(counts, out=counts)
    return counts / max(math.sqrt(counts @ counts), 1e-9)


def terms(text: bytes) -> np.ndarray:
    """Triplets and signs of one text, from its first to its last byte."""
    starts, ends, hashes = words(text)
    number, signs = len(hashes), np.zeros(_SIGNS, dtype=np.float32)
    if number:
        data = np.frombuffer(text, dtype=np.uint8)
        pairs = np.sort(hashes[1:] * np.uint64(31) + hashes[:-1])
        capital, mark = _CAPITAL[data], _MARK[data]
        signs[:] = [np.count_nonzero(hashes[1:] == hashes[:-1]) / number,
                    np.count_nonzero(pairs[1:] == pairs[:-1]) / number,
                    np.count_nonzero(capital[starts] & capital[ends - 1]) / number,
                    np.count_nonzero(mark[ends - 1]) / number,
                    np.count_nonzero(mark[starts]) / number,
                    min(1, 4 * np.count_nonzero(mark) / len(data)),
                    np.count_nonzero(capital) / len(data)]
    return np.concatenate([triplets(text), signs])


@dataclass(frozen=True)
class LatentSpace:
    """Term weights and projection of a fitted space."""

    weights: np.ndarray
    directions: np.ndarray

    def place(self, rows: np.ndarray) -> np.ndarray:
        """Unit vectors of rows of term counts; a row without terms stays zero."""
        vectors = (rows * self.weights) @ self.directions
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def fit_space(rows: np.ndarray, dimensions: int = 64) -> LatentSpace:
    """The leading singular directions of weighted term counts, one row for each text."""
    seen = (rows > 0).sum(axis=0)
    weights = _rarity(len(rows), seen)
    weights[_TRIPLETS:] = _SIGN_WEIGHT
    weighted = rows * weights
    return _leading(weights, (weighted.T @ weighted).astype(np.float64), dimensions)


def _leading(weights: np.ndarray, products: np.ndarray, dimensions: int) -> LatentSpace:
    _, vectors = np.linalg.eigh(products)
    return LatentSpace(weights, np.ascontiguousarray(vectors[:, ::-1][:, :dimensions], dtype=np.float32))


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over a task's texts: their number, those with each term, and products of terms.

    The products leave the task in blocks of terms.
    """
    size, seen = 0, np.zeros(TOPIC_TERMS, dtype=np.int64)
    products = np.zeros((TOPIC_TERMS, TOPIC_TERMS))
    for batch in batches:
        texts = text_bytes(batch.column("text"))
        for first in range(0, len(texts), _ROWS_AT_ONCE):
            rows = np.array([triplets(text, TOPIC_TERMS) for text in texts[first:first + _ROWS_AT_ONCE]])
            size, seen = size + len(rows), seen + (rows > 0).sum(axis=0)
            products += rows.T @ rows
    if size:
        part = TaskContext.get().partitionId() // _ADDED_AT_ONCE
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "block": k, "size": size, "seen": seen.tobytes(), "products": block.tobytes()}
             for k, block in enumerate(np.split(products, _BLOCKS))], _SUMS)


def _summed(group: pa.Table) -> pa.Table:
    """The sum of one block of products over several tasks."""
    seen = sum(np.frombuffer(row.as_py(), dtype=np.int64) for row in group["seen"])
    products = sum(np.frombuffer(row.as_py()) for row in group["products"])
    return pa.Table.from_pylist([{"part": 0, "block": group["block"][0].as_py(), "size": pc.sum(group["size"]).as_py(),
                                  "seen": seen.tobytes(), "products": products.tobytes()}], _SUMS)


def fit_triplet_space(docs: DataFrame, dimensions: int) -> LatentSpace | None:
    """The space of the triplets of all texts in column ``text``; None without texts.

    Term rarity and the products of terms are added up over the whole table.  Each task sends
    2 MB of sums; they are added in two steps, so that no group grows with the table.
    """
    schema = "part int, block int, size long, seen binary, products binary"
    sums = docs.select("text").mapInArrow(_products, schema)
    for keys in (["part", "block"], ["block"]):
        sums = sums.groupBy(*keys).applyInArrow(_summed, schema)
    blocks = sorted(sums.collect(), key=lambda row: row.block)
    if not blocks:
        return None
    weights = _rarity(blocks[0].size, np.frombuffer(blocks[0].seen, dtype=np.int64))
    products = np.concatenate([np.frombuffer(row.products) for row in blocks]).reshape(TOPIC_TERMS, -1)
    return _leading(weights, products * np.outer(weights, weights), dimensions)


def _rarity(size: int, seen: np.ndarray) -> np.ndarray:
    return np.log((1 + size) / (1 + seen)).astype(np.float32) + np.float32(0.1)
