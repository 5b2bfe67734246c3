import math

import pytest

from plaguecast.plans.metrics import classification_metrics, fold_summary

SCORES = "record_id string, target_rainy_year int, fold int, y int, p double"
EXAMPLE = [(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)]


@pytest.fixture
def example(spark):
    return spark.createDataFrame(EXAMPLE, "p double, y int")


def test_ranking_and_threshold_metrics(example):
    r = classification_metrics(example, (), 0.5).first()
    assert math.isclose(r["average_precision"], 0.833333, abs_tol=1e-6)
    assert math.isclose(r["roc_auc"], 0.75)
    assert math.isclose(r["brier_score"], 0.158125)
    assert r["precision"] == 1.0 and r["recall"] == 0.5
    assert math.isclose(r["f1"], 0.666667, abs_tol=1e-6)
    assert math.isclose(r["f2"], 0.555556, abs_tol=1e-6)
    assert r["accuracy_diagnostic_only"] == 0.75 and r["alert_rate"] == 0.25


def test_metrics_match_brute_force_with_ties(spark):
    # Made-up scores with many ties, checked against pairwise counting.
    rows = [(round((i * 37 % 11) / 10, 1), (i * 7) % 3 == 0) for i in range(60)]
    df = spark.createDataFrame([(p, int(y)) for p, y in rows], "p double, y int")
    r = classification_metrics(df).first()
    pos = [p for p, y in rows if y]
    neg = [p for p, y in rows if not y]
    pairs = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    assert math.isclose(r["roc_auc"], pairs / (len(pos) * len(neg)))
    ap = 0.0
    for s in sorted({p for p, _ in rows}, reverse=True):
        tp = sum(1 for p, y in rows if y and p >= s)
        fp = sum(1 for p, y in rows if not y and p >= s)
        ap += sum(1 for p, y in rows if y and p == s) / len(pos) * tp / (tp + fp)
    assert math.isclose(r["average_precision"], ap)


def test_one_class_gives_null_auc(spark):
    df = spark.createDataFrame([(0.2, 0), (0.3, 0)], "p double, y int")
    r = classification_metrics(df).first()
    assert r["roc_auc"] is None and r["average_precision"] is None


def test_fold_summary_population_std(spark):
    m = spark.createDataFrame([(1, 0.5), (2, 1.0), (3, None)], "fold int, roc_auc double")
    r = fold_summary(m, 0.5, ["roc_auc"]).first()
    assert r["mean"] == 0.75 and r["std"] == 0.25 and r["folds"] == 3
    assert r["objective"] == 0.75 - 0.5 * 0.25
