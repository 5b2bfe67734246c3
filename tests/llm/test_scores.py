import math
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plaguecast.llm import digests, language_model, mixing, quality, queries, samples, sharding, toxicity
from plaguecast.llm.arrays import packed


def _area(scores, labels):
    order = np.argsort(np.argsort(scores))
    good = np.array(labels) == 1
    return (order[good].sum() - good.sum() * (good.sum() - 1) / 2) / (good.sum() * (~good).sum())


@pytest.mark.parametrize("query, label, least", [
    (queries.document_quality, "quality", 0.98), (queries.document_toxicity, "toxic", 0.95)])
def test_classifiers_on_held_out_labels(spark, data_dir, query, label, least):
    root = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = query(spark, root).where("held_out").join(labels, "doc_id").select("score", label).collect()
    assert _area([r.score for r in rows], [r[label] for r in rows]) > least


def test_classifiers_without_labels_still_score_every_row(odd_docs):
    none = odd_docs.select("doc_id", F.lit(None).cast("int").alias("label"))
    assert quality.fit_voters(odd_docs, none) is None and toxicity.fit_toxicity(odd_docs, none) is None
    assert odd_docs.select(quality.quality_scores(odd_docs, None)).count() == odd_docs.count()
    assert toxicity.toxicity_scores(odd_docs, None).count() == odd_docs.count()


def test_samples_are_bounded_and_count_repeated_ids_once(odd_docs):
    ids = odd_docs.select("doc_id", F.lit(1).alias("label")).distinct()
    every = samples.drawn(odd_docs.select("doc_id", "text"), ids, 100, "salt").collect()
    assert sorted(r.doc_id for r in every) == [1, 2, 4, 5, 7, 8, 9]
    first = min(every, key=lambda r: r.draw)
    assert samples.drawn(odd_docs.select("doc_id", "text"), ids, 1, "salt").collect() == [first]


def test_language_model_counts(spark, no_docs):
    docs = spark.createDataFrame([(1, "A b a", True), (2, None, True), (3, "b c", False), (3, "b c", None)],
                                 "doc_id long, text string, learned boolean")
    rows = {r.doc_id: r for r in language_model.language_scores(docs).collect()}
    total = 5 + 3 + 1  # tokens a b a end end; a, b and the end are known
    assert math.isclose(rows[3].base_score, sum(map(math.log10, (2 / total, 1 / total, 3 / total))))
    assert (rows[3].n_tokens, rows[3].n_known, rows[2].n_tokens, rows[1].train_tokens) == (3, 2, 1, 5)
    assert rows[1].score > rows[1].base_score
    assert language_model.language_scores(no_docs.withColumn("learned", F.lit(True))).count() == 0


@pytest.mark.parametrize("seen, error", [(1, 1e-9), (2, 1e-9), (3, 0.03), (5, 0.03), (8, 1e-9), (1000, 0.03)])
def test_chances_of_all_next_words_add_up_to_one(seen, error):
    words, followers = 1000, 600
    levels = np.zeros(words, dtype=np.int64)
    levels[:followers] = language_model._levels_of(np.arange(followers, dtype=np.uint32), np.full(followers, float(seen)))
    chances = language_model._next_word_chance(levels, np.full(words, float(seen * followers)), np.full(words, 1 / words))
    assert math.isclose(chances.sum(), 1, abs_tol=error)


def test_very_common_bigrams_keep_their_level():
    bigrams = np.arange(1, 201, dtype=np.uint64)
    counts = np.where(bigrams == 7, 3_000_000_000, 1).astype(np.uint32)
    group = pa.table({"part": pa.array([0], pa.int32()), "hashes": [packed(bigrams.astype(np.uint32))],
                      "counts": [packed(counts)]})
    bits = language_model._filter(group)["bits"][0].as_py()
    sizes = np.array([8 * len(bits)], dtype=np.uint64)
    found = language_model.BigramFilter(bits, np.zeros(1, dtype=np.uint64), sizes).levels(bigrams)
    assert found[6] == 32 and np.median(found) == 1


def test_one_more_shard_takes_rows_only_into_itself(spark, odd_docs, no_docs):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    for shards in (1, 3, 8):
        tree = sharding.tree(shards)
        rows = sharding.sharded(docs, tree, sharding.with_shard(tree, shards), buckets=16)
        assert rows.where(f"shard != grown_shard and grown_shard != {shards}").isEmpty()
        for r in rows.groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("last"),
                                           F.countDistinct("slot").alias("slots")).collect():
            assert r.n == r.slots == r.last + 1 and abs(r.n - 4000 / shards) < 150
    assert sharding.sharded(odd_docs, tree, tree).count() == odd_docs.count()
    assert sharding.sharded(no_docs, tree, tree).count() == 0


def test_digests_tell_edits_from_other_texts(spark, odd_docs, no_docs):
    rows = digests.compared_with_edits(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.near_next <= 1 for r in rows)
    assert len({r.fingerprint for r in rows if r.doc_id in (2, 4)}) == 1
    assert digests.likeness([digests.digest(b"abc")], [digests.digest(b"abc")])[0] == 1
    assert digests.compared_with_edits(no_docs).count() == 0


def test_raking_meets_all_targets():
    cells = np.array([("a", "x"), ("a", "y"), ("b", "x"), ("b", "y")], dtype=object)
    tokens, targets = np.array([60.0, 10, 5, 25]), [{"a": 0.5, "b": 0.5}, {"x": 0.3, "y": 0.7}]
    factors = mixing.rake(cells, tokens, targets)
    weights = np.array([t / 100 * factors[0][a] * factors[1][b] for t, (a, b) in zip(tokens, cells)])
    assert np.allclose([weights[:2].sum(), weights[::2].sum()], [0.5, 0.3])


def test_ratios_become_rows_without_python_workers(spark, capsys):
    cells = spark.createDataFrame([("a", "x", 3), ("b", "x", 1)], "source string, `value of lang` string, tokens long")
    raked = mixing._raked_in_memory(cells, {"source": {"a": 0.5, "b": 0.5}, "value of lang": 0.5})
    assert {(r.source, r["value of lang"]): round(r.ratio, 6) for r in raked.collect()} == {
        ("a", "x"): 0.666667, ("b", "x"): 2.0}
    raked.explain()
    assert "LocalTableScan" in capsys.readouterr().out


def test_mixture_of_odd_rows(odd_docs, no_docs):
    rows = mixing.sampled(odd_docs, {"source": {"a": 0.5}, "lang": 0.5}).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.probability <= 1 for r in rows)
    assert mixing.sampled(no_docs, {"lang": 0.5}).count() == 0
    assert mixing.fit_topics(no_docs) is None


def _expected_shares(rows, column):
    """Token share of each value among the documents that are drawn on average."""
    drawn = {}
    for r in rows:
        drawn[r[column]] = drawn.get(r[column], 0) + r.tokens * r.probability
    return {value: tokens / sum(drawn.values()) for value, tokens in drawn.items()}


def test_scarce_values_meet_their_target(spark):
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"),
                                    F.when(F.col("id") < 1, "rare").otherwise("common").alias("source"))
    rows = mixing.sampled(docs, {"source": {"rare": 0.04}}).collect()
    assert math.isclose(_expected_shares(rows, "source")["rare"], 0.04, rel_tol=1e-6)


@pytest.mark.parametrize("in_memory", [100_000, 0])
def test_each_of_many_small_values_has_its_own_target(spark, monkeypatch, in_memory):
    monkeypatch.setattr(mixing, "_IN_MEMORY", in_memory)
    docs = spark.range(1200).select(
        F.col("id").alias("doc_id"), F.lit("some text").alias("text"), F.when(F.col("id") % 7 < 3, "x").alias("lang"),
        F.when(F.col("id") < 400, "hot").otherwise((F.col("id") % 200).cast("string")).alias("source"))
    rows = mixing.sampled(docs, {"source": 0.85, "lang": {"x": 0.5}}).collect()
    hot, small = (1 / 3) ** 0.85, (1 / 300) ** 0.85
    shares = _expected_shares(rows, "source")
    assert len(rows) == 1200 and math.isclose(shares["hot"], hot / (hot + 200 * small), rel_tol=1e-6)
    assert math.isclose(shares["7"], small / (hot + 200 * small), rel_tol=1e-6)
    assert math.isclose(_expected_shares(rows, "lang")["x"], 0.5, rel_tol=1e-6)


def test_topics_are_fitted_on_every_text(spark):
    # Made-up texts on two subjects, in one common and 40 very rare languages.
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 100 == 0, F.col("id").cast("string")).alias("lang"),
        F.when(F.col("id") % 2 == 0, "rain wind cloud storm").otherwise("goal match team score").alias("text"))
    fitted = mixing.fit_topics(docs, topics=2)
    assert len(fitted.means) == 41 and len(fitted.centres) == 2
    found = docs.where("lang IS NULL").select("text", mixing.topic(docs, fitted).alias("topic")).distinct().collect()
    assert len(found) == len({r.topic for r in found}) == 2


@pytest.mark.parametrize("toxic", [1, 3])
def test_very_rare_toxic_labels_still_give_a_model(spark, toxic):
    # Made-up texts; the toxic ones are fewer than the sample would hold by chance.
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.when(
        F.col("id") < toxic, "YOU are a vile vile fool!!").otherwise("a calm note on the weather").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") < toxic).cast("int").alias("label"))
    model = toxicity.fit_toxicity(docs, labels, sample=100)
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, model).collect()}
    assert len(scores) == 600 and scores[0] > scores[599]
