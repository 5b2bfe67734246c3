"""Toxicity scores by boosted trees over a few dense features, with isotonic calibration.

The lexicon is learned: word beginnings of 4 to 8 bytes that are several times as common in
toxic documents as in others, which also covers inflected forms.  The features are lexicon densities, closeness
of lexicon words to second-person pronouns, and rates of capitals, marks and obfuscation.
Lexicon, trees and calibration are learned on separate parts of a bounded sample.  Sample and
parts are drawn by class, so that rare toxic texts reach each of them; weights restore the
shares of the classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaguecast.llm.arrays import beginnings, text_bytes, words
from plaguecast.llm.samples import drawn
from plaguecast.llm.storage import stored

SAMPLE = 12_000
_LEXICON = 4096  # entries at most, the most telling first
_LENGTHS = (4, 6, 8)
_LEAST_DOCS, _LEAST_ODDS = 3, 4.0
_STRONG = 2.0  # log odds of entries that are also counted apart
_TREES, _DEPTH = 20, 3
#: Parts that the rows of a class are dealt to in turn: lexicon below 5, trees below 8, calibration.
_TURNS = (5, 8, 0, 1, 6, 2, 3, 9, 4, 7)
_RAW_SHARE = 0.01  # of the uncalibrated probability, which orders equally calibrated texts
_SECOND_PERSON = ("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta "
                  "tes vous votre vos tú ti tus usted ustedes vosotros").split()

_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
#: Digits and marks that stand for letters in disguised words.
_PLAIN = bytes.maketrans(b"01345789@$!", b"oieastbgasi")
_BYTES = np.arange(256)
_LETTER = ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
_CAPITAL = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_MARK = (_BYTES > 0x20) & (_BYTES < 0x80) & ~_LETTER & ~_CAPITAL
_YOU = np.sort([words(word.encode())[2][0] for word in _SECOND_PERSON])


@dataclass(frozen=True)
class Lexicon:
    """Hashes of telling word beginnings, in order, and the log odds of each."""

    stems: np.ndarray
    odds: np.ndarray

    def weights(self, hashes: np.ndarray) -> np.ndarray:
        """Log odds of each hash; 0 where the lexicon lacks it."""
        if not len(self.stems):
            return np.zeros(len(hashes))
        place = np.searchsorted(self.stems, hashes).clip(max=len(self.stems) - 1)
        return np.where(self.stems[place] == hashes, self.odds[place], 0.0)

    def word_weights(self, text: bytes) -> np.ndarray:
        return np.max([self.weights(stems) for stems in beginnings(text, _LENGTHS)], axis=0)

    def features(self, text: bytes) -> list[float]:
        """Dense features of a whole text; all zero without words."""
        lower = text.translate(_LOWER)
        starts, ends, hashes = words(lower)
        number = len(hashes)
        if not number:
            return [0.0] * 14
        data = np.frombuffer(text, dtype=np.uint8)
        weights = self.word_weights(lower)
        hits = np.flatnonzero(weights)
        place = np.searchsorted(_YOU, hashes).clip(max=len(_YOU) - 1)
        you = np.flatnonzero(_YOU[place] == hashes)
        closeness = 0.0
        if len(hits) and len(you):
            after = np.searchsorted(you, hits)
            gaps = np.minimum(np.abs(you[after.clip(max=len(you) - 1)] - hits),
                              np.abs(you[(after - 1).clip(min=0)] - hits))
            closeness = 1 / (1 + float(gaps.min()))
        letters = np.add.reduceat(_LETTER[np.frombuffer(lower, dtype=np.uint8)].astype(np.int32), starts)
        inner = _MARK[data]
        inner[ends - 1] = False  # a mark that ends a word is punctuation
        marks = np.add.reduceat(inner.astype(np.int32), starts)
        disguised = (letters > 0) & (marks > 0)
        hidden = np.count_nonzero(self.word_weights(lower.translate(_PLAIN))) - len(hits) \
            if disguised.any() else 0
        strong = np.count_nonzero(weights > _STRONG)
        return [len(hits) / number, float(np.log1p(len(hits))), float(weights.max()),
                float(weights.sum()) / number, float(np.log1p(strong)), strong / number,
                float(np.log1p(len(np.unique(hashes[hits])))), closeness, len(you) / number,
                np.count_nonzero(_CAPITAL[data]) / len(data), np.count_nonzero(_MARK[data]) / len(data),
                float(disguised.mean()), max(hidden, 0) / number, float(np.log1p(number))]


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Word beginnings that occur in several times as large a share of toxic documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column("text"))
            found = [np.unique(np.concatenate(beginnings(t.translate(_LOWER), _LENGTHS))) for t in texts]
            if found:
                toxic = np.repeat(batch.column("label").to_numpy(), [len(f) for f in found])
                stems, index = np.unique(np.concatenate(found), return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(stems.view(np.int64)), pa.array(np.bincount(index, toxic).astype(np.int64)),
                     pa.array(np.bincount(index).astype(np.int64))], names=["stem", "toxic", "docs"])

    size = labelled.agg(F.count("*").alias("docs"), F.sum("label").alias("toxic")).first()
    if not size.toxic or size.toxic == size.docs:
        return Lexicon(np.zeros(0, dtype=np.uint64), np.zeros(0))
    counts = labelled.select("label", "text").mapInArrow(count, "stem long, toxic long, docs long")
    share = (F.col("toxic") + 0.5) / F.lit(size.toxic + 1)
    others = (F.col("docs") - F.col("toxic") + 0.5) / F.lit(size.docs - size.toxic + 1)
    telling = counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs")).where(
        F.col("toxic") >= _LEAST_DOCS).withColumn("odds", share / others).select(
        "stem", "odds", (F.col("toxic") * F.ln("odds")).alias("weight")).where(
        F.col("odds") >= _LEAST_ODDS).orderBy(F.desc("weight"), "stem").limit(_LEXICON).collect()
    stems = np.array([row.stem for row in telling], dtype=np.int64).view(np.uint64)
    order = np.argsort(stems)
    return Lexicon(stems[order], np.log([telling[k].odds for k in order]))


def features(docs: DataFrame, lexicon: Lexicon) -> Column:
    """Feature array of column ``text``; null counts as the empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.arrow_udf("array<double>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([shared.value.features(t) for t in text_bytes(texts)], pa.list_(pa.float64()))

    return of(F.col("text"))


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel

    def raw(self, docs: DataFrame) -> DataFrame:
        """Add raw, the trees' probability, from an array column ``features``."""
        rows = docs.withColumn("features", array_to_vector("features"))
        scored = self.trees.transform(rows)
        return scored.withColumn("raw", vector_to_array("probability")[1]).drop(
            "features", "rawPrediction", "probability", "prediction")


def fit_toxicity(docs: DataFrame, known: DataFrame, sample: int = SAMPLE) -> ToxicityModel | None:
    """Fit on the texts of at most ``sample`` rows of ``known`` (doc_id, label), drawn by a hash.

    Up to half of them are toxic, or more if there are too few others.  Rows without a label or
    a text are left out.  None if the rest lacks a class.
    """
    ids = known.where("label IS NOT NULL").select("doc_id", F.col("label").cast("int").alias("label"))
    ids = ids.join(docs.where("text IS NOT NULL").select("doc_id"), "doc_id", "left_semi")
    sizes = {row.toxic: row["count"] for row in ids.groupBy((F.col("label") == 1).alias("toxic")).count().collect()}
    if len(sizes) < 2:
        return None
    toxic = min(sizes[True], max(sample // 2, sample - sizes[False]))
    by_chance = F.xxhash64("doc_id", F.lit("toxicity"))
    both = ids.where("label = 1").orderBy(by_chance).limit(toxic).unionByName(
        ids.where("label != 1").orderBy(by_chance).limit(sample - toxic))
    texts = stored(drawn(docs.select("doc_id", "text").where("text IS NOT NULL"), both, sample, "toxicity"),
                   "toxicity-sample")
    chosen = texts.join(F.broadcast(_parts(texts, sizes)), "doc_id")
    lexicon = learn_lexicon(chosen.where("part < 5"))
    rows = stored(chosen.where("part >= 5").select(
        "part", "label", "weight", features(chosen, lexicon).alias("features")), "toxicity-features")
    for part in ("part < 8", "part >= 8"):
        if rows.where(part).select("label").distinct().count() < 2:
            return None
    trees = GBTClassifier(maxIter=_TREES, maxDepth=_DEPTH, stepSize=0.2, seed=7, weightCol="weight").fit(
        rows.where("part < 8").select("label", "weight", array_to_vector("features").alias("features")))
    model = ToxicityModel(lexicon, trees, None)
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", weightCol="weight").fit(
        model.raw(rows.where("part >= 8")))
    return ToxicityModel(lexicon, trees, calibration)


def _parts(texts: DataFrame, sizes: dict[bool, int]) -> DataFrame:
    """Part and weight of each row of the sample; the only row of a class is in both last parts."""
    rows, dealt = texts.select("doc_id", "label", "draw").orderBy("draw").collect(), []
    for toxic, size in sizes.items():
        ids = [row.doc_id for row in rows if (row.label == 1) == toxic]
        weight = size / max(len(ids), 1) * len(rows) / sum(sizes.values())
        turns = ids * 2 if len(ids) == 1 else ids
        dealt += [(doc_id, _TURNS[k % len(_TURNS)], weight) for k, doc_id in enumerate(turns)]
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.sparkSession.createDataFrame(dealt, f"doc_id {kind}, part int, weight double")


def toxicity_scores(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Score every document between 0 and 1: doc_id and score; without a model all score 0."""
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    raw = model.raw(docs.select("doc_id", features(docs, model.lexicon).alias("features")))
    calibrated = model.calibration.transform(raw)
    return calibrated.select("doc_id", (F.col("prediction") * F.lit(1 - _RAW_SHARE)
                                        + F.col("raw") * F.lit(_RAW_SHARE)).alias("score"))
