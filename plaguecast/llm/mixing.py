"""Sampling of documents so that their tokens meet target shares by source, language and topic.

The token weights of all combinations are raked: scaled to the target shares of one column
after the other until all hold.  A document is drawn with a probability in proportion to what
its combination was scaled by.  Every value counts, however many there are: tables of many
combinations are raked by Spark, smaller ones in memory, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from plaguecast.llm.arrays import in_parts, text_bytes
from plaguecast.llm.latent import TOPIC_TERMS, LatentSpace, fit_triplet_space, triplets
from plaguecast.llm.storage import stored

_OTHER = "(other)"  # values without a target of their own, and nulls
_DIMENSIONS = 32
_PLACED = "lang string, place array<float>"
_ROUNDS = 200
_SETTLED = 1e-9
_TINY = 1e-300
_STEPS = 1 << 53
_IN_MEMORY = 100_000  # combinations


@dataclass(frozen=True)
class Topics:
    """Topic centres in a latent space, after what texts of one language share is removed."""

    space: LatentSpace
    means: Mapping[str | None, np.ndarray]
    centres: np.ndarray

    def of(self, texts: list[bytes], langs: list[str | None]) -> np.ndarray:
        """Nearest centre of each text."""
        if not texts:
            return np.zeros(0, dtype=np.int32)
        places = self.space.place(np.array([triplets(text, TOPIC_TERMS) for text in texts]))
        none = np.zeros(places.shape[1], dtype=np.float32)
        places = _unit(places - np.array([self.means.get(lang, none) for lang in langs]))
        return np.argmax(places @ self.centres.T - (self.centres ** 2).sum(axis=1) / 2, axis=1).astype(np.int32)


def fit_topics(docs: DataFrame, topics: int = 4) -> Topics | None:
    """Centres of ``topics`` groups of all texts; None without texts.

    Texts that cannot be told apart, or fewer texts than topics, give fewer groups.
    """
    texts = docs.where("text IS NOT NULL").select("text", F.col("lang").cast("string").alias("lang"))
    space = fit_triplet_space(texts, _DIMENSIONS)
    if space is None:
        return None
    shared = docs.sparkSession.sparkContext.broadcast(space)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = np.array([triplets(text, TOPIC_TERMS) for text in text_bytes(batch.column("text"))])
                yield _placed(batch.column("lang"), shared.value.place(rows))

    placed = stored(texts.mapInArrow(place, _PLACED), "text-places")
    means = {row.lang: row.mean.toArray().astype(np.float32) for row in placed.groupBy("lang").agg(
        Summarizer.mean(array_to_vector("place")).alias("mean")).collect()}
    shared_means = docs.sparkSession.sparkContext.broadcast(means)

    def centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = batch.column("place").flatten().to_numpy().reshape(-1, _DIMENSIONS)
                langs = batch.column("lang")
                yield _placed(langs, _unit(rows - np.array([shared_means.value[x] for x in langs.to_pylist()])))

    centred = stored(placed.mapInArrow(centre, _PLACED), "centred-places")
    groups = BisectingKMeans(k=topics, maxIter=25, seed=7, featuresCol="place").fit(
        centred.select(array_to_vector("place").alias("place")))
    return Topics(space, means, np.array(groups.clusterCenters(), dtype=np.float32))


def _placed(langs: pa.Array, places: np.ndarray) -> pa.RecordBatch:
    edges = pa.array(np.arange(0, places.size + 1, _DIMENSIONS), pa.int32())
    lists = pa.ListArray.from_arrays(edges, pa.array(places.reshape(-1), pa.float32()))
    return pa.RecordBatch.from_arrays([langs, lists], names=["lang", "place"])


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def topic(docs: DataFrame, topics: Topics | None) -> Column:
    """Topic number of columns ``text`` and ``lang``; null counts as the empty text."""
    if topics is None:
        return F.lit(0)
    shared = docs.sparkSession.sparkContext.broadcast(topics)

    def nearest(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, langs in in_parts(batches):
            yield pa.array(shared.value.of(text_bytes(texts), langs.to_pylist()), pa.int32())

    return F.arrow_udf(nearest, IntegerType())(F.col("text"), F.col("lang").cast("string"))


def rake(cells: np.ndarray, tokens: np.ndarray, targets: list[dict[str, float]]) -> list[dict[str, float]]:
    """A factor for each value of each column that brings token shares to the targets.

    ``cells`` has a row of values for each combination.  Values without tokens are left out
    and the other targets of their column scaled up.
    """
    columns = [np.unique(column, return_inverse=True) for column in cells.T]
    wanted = [np.array([target.get(value, 0.0) for value in values])
              for (values, _), target in zip(columns, targets)]
    factors = [np.ones(len(values)) for values, _ in columns]
    weights = tokens / tokens.sum()
    for _ in range(_ROUNDS):
        moved = 0.0
        for (_, index), want, factor in zip(columns, wanted, factors):
            ratio = want / max(want.sum(), _TINY) / np.maximum(np.bincount(index, weights), _TINY)
            weights = weights * ratio[index]
            factor *= ratio
            moved = max(moved, np.abs(ratio - 1).max())
        if moved < _SETTLED:
            break
    return [dict(zip(values, factor.tolist())) for (values, _), factor in zip(columns, factors)]


def _raked_in_memory(cells: DataFrame, targets: Mapping[str, Mapping[str, float] | float]) -> DataFrame:
    """The combinations with the column ``ratio``, what each was scaled by."""
    rows = cells.select(*targets, "tokens").collect()
    keys, tokens = np.array([row[:-1] for row in rows], dtype=object), np.array([float(row[-1]) for row in rows])
    factors = rake(keys, tokens, [_shares(target, keys[:, k], tokens) for k, target in enumerate(targets.values())])
    ratios = [float(reduce(mul, (f[v] for f, v in zip(factors, key)))) for key in keys]
    columns = [*(pa.array(column, pa.string()) for column in keys.T), pa.array(ratios, pa.float64())]
    # An Arrow table needs no Python workers to become rows.
    return cells.sparkSession.createDataFrame(pa.table(columns, names=[*targets, "ratio"]))


def _raked_by_spark(cells: DataFrame, targets: Mapping[str, Mapping[str, float] | float]) -> DataFrame:
    """As :func:`_raked_in_memory`, with grouped sums for any number of combinations."""
    total = cells.agg(F.sum("tokens")).first()[0]
    cells = cells.withColumn("weight", F.col("tokens") / F.lit(float(total)))
    wanted = {}
    for name, target in targets.items():
        present = cells.groupBy(name).agg(F.sum("weight").alias("share"))
        if isinstance(target, float):
            share = F.pow("share", F.lit(target))
        else:
            pairs = [F.lit(x) for pair in _with_rest(target).items() for x in pair]
            share = F.element_at(F.create_map(*pairs), F.col(name))
        wanted[name] = stored(present.select(name, share.alias("wanted")), "token-targets")
        whole = wanted[name].agg(F.sum("wanted")).first()[0]
        wanted[name] = wanted[name].withColumn("wanted", F.col("wanted") / F.lit(max(whole, _TINY)))
    for _ in range(_ROUNDS):
        cells = cells.withColumn("moved", F.lit(0.0))
        for name in targets:
            here = F.greatest(F.sum("weight"), F.lit(_TINY)).alias("here")
            ratios = cells.groupBy(name).agg(here).join(wanted[name], name).select(
                name, (F.col("wanted") / F.col("here")).alias("by"))
            cells = cells.join(ratios, name).withColumns({
                "weight": F.col("weight") * F.col("by"),
                "moved": F.greatest("moved", F.abs(F.col("by") - 1))}).drop("by")
        cells = stored(cells, "raked-cells")
        if cells.agg(F.max("moved")).first()[0] < _SETTLED:
            break
    return cells.select(*targets, (F.col("weight") / F.col("tokens")).alias("ratio"))


def sampled(docs: DataFrame, targets: Mapping[str, Mapping[str, float] | float]) -> DataFrame:
    """Add tokens, probability and selected to every document of a table with column ``text``.

    ``targets`` gives the token shares of the values of some columns; what they leave to 1
    goes to all other values together, null included.  A number instead of shares raises the
    present share of each value to that power, which evens them out.
    No document is repeated: the scarcest combination is taken whole, which gives the largest
    sample that meets all targets.  Tokens are estimated from the text's bytes.  Rows with equal
    doc_id and text share their draw.
    """
    size = F.greatest(F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / F.lit(4)), F.lit(1))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit("mix")), 11) / F.lit(float(_STEPS))
    by_value = {f"value of {name}": target for name, target in targets.items()}
    weighed = docs.withColumns({"tokens": size.cast("long"), "draw of row": draw} | {
        f"value of {name}": _value(name, target) for name, target in targets.items()})
    cells = stored(weighed.groupBy(*by_value).agg(F.sum("tokens").alias("tokens")), "token-cells")
    number = cells.count()
    if not number:
        return docs.withColumns({"tokens": size.cast("long"), "probability": F.lit(1.0), "selected": F.lit(True)})
    rake_cells = _raked_in_memory if number <= _IN_MEMORY else _raked_by_spark
    raked = stored(rake_cells(cells, by_value), "token-ratios")
    most = max(raked.agg(F.max("ratio")).first()[0] or 0.0, _TINY)
    return weighed.join(raked.withColumnRenamed("ratio", "ratio of row"), list(by_value)).withColumn(
        "probability", F.least(F.col("ratio of row") / F.lit(most), F.lit(1.0))).withColumn(
        "selected", F.col("draw of row") < F.col("probability")).drop("draw of row", "ratio of row", *by_value)


def _value(name: str, target: Mapping[str, float] | float) -> Column:
    """The value that a row counts for."""
    plain = F.coalesce(F.col(name).cast("string"), F.lit(_OTHER))
    return plain if isinstance(target, float) else F.when(plain.isin(list(target)), plain).otherwise(F.lit(_OTHER))


def _with_rest(target: Mapping[str, float]) -> dict[str, float]:
    return {**target, _OTHER: max(0.0, 1 - sum(target.values()))}


def _shares(target: Mapping[str, float] | float, column: np.ndarray, tokens: np.ndarray) -> dict[str, float]:
    if not isinstance(target, float):
        return _with_rest(target)
    values, index = np.unique(column, return_inverse=True)
    present = np.bincount(index, tokens) ** target
    return dict(zip(values, (present / present.sum()).tolist()))
