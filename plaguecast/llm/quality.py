"""Quality scores by a vote of the nearest labelled documents.

A bounded sample of labelled documents is placed in a latent-semantic space and broadcast.
Every document's exact cosine similarity to all of them is computed in blocks; the labels of
the most similar ones count by their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from plaguecast.llm.arrays import in_parts, text_bytes
from plaguecast.llm.latent import TERMS, LatentSpace, fit_space, terms
from plaguecast.llm.samples import drawn

SAMPLE = 4000
_NEIGHBOURS = 15
_SHARPNESS = 8
_BLOCK = 512


@dataclass(frozen=True)
class Voters:
    """Labelled vectors in their space, and the score of a text that has no neighbours."""

    space: LatentSpace
    vectors: np.ndarray
    labels: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Share of label 1 among the neighbours of each text, weighted by similarity."""
        parts = []
        for start in range(0, len(texts), _BLOCK):
            rows = np.array([terms(text) for text in texts[start:start + _BLOCK]])
            near = np.maximum(self.space.place(rows) @ self.vectors.T, 0)
            count = min(_NEIGHBOURS, near.shape[1])
            best = np.argpartition(near, -count, axis=1)[:, -count:]
            weights = np.take_along_axis(near, best, axis=1) ** _SHARPNESS
            votes = (weights * self.labels[best]).sum(axis=1) + 1e-6 * self.labels.mean()
            parts.append(votes / (weights.sum(axis=1) + 1e-6))
        return np.concatenate(parts) if parts else np.zeros(0)


def term_rows(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Labels and term counts of a bounded table of texts, counted on the executors."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [terms(text).astype(np.float16).tobytes() for text in text_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())],
                                             names=["label", "terms"])

    rows = texts.select("label", "text").mapInArrow(count, "label int, terms binary").collect()
    counts = np.frombuffer(b"".join(row.terms for row in rows), dtype=np.float16).reshape(-1, TERMS)
    return np.array([row.label for row in rows], dtype=np.float32), counts.astype(np.float32)


def fit_voters(docs: DataFrame, known: DataFrame, sample: int = SAMPLE) -> Voters | None:
    """Fit on the texts of at most ``sample`` rows of ``known`` (doc_id, label), drawn by a hash.

    Rows without a label or a text are left out; None if no row remains.
    """
    ids = known.where("label IS NOT NULL").select("doc_id", F.col("label").cast("int").alias("label"))
    labels, rows = term_rows(drawn(docs.select("doc_id", "text"), ids, sample, "voter").where("text IS NOT NULL"))
    if not len(labels):
        return None
    space = fit_space(rows)
    return Voters(space, space.place(rows), labels)


def quality_scores(docs: DataFrame, voters: Voters | None) -> Column:
    """Score of column ``text`` between 0 and 1; null counts as the empty text.

    An empty text scores the sample's mean label, every text 0.5 if there are no voters.
    """
    if voters is None:
        return F.lit(0.5)
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    @F.arrow_udf(DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in in_parts(batches):
            yield pa.array(shared.value.scores(text_bytes(texts)).astype(np.float64), pa.float64())

    return score(F.col("text"))
