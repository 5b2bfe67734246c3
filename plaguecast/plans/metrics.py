"""Classification metrics of scored rows: threshold metrics, ranking metrics, fold summaries.

All metrics come from one aggregation over per-(group, score) counts with cumulative
sums (:mod:`plaguecast.operators.score_curve`), so the cost is one shuffle of distinct
scores, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaguecast.functions.columns import safe_ratio, zero_ratio
from plaguecast.operators.score_curve import cumulative_counts, score_counts

THRESHOLD_COLUMNS = ("threshold", "precision", "recall", "f1", "f2", "accuracy_diagnostic_only",
                     "alert_rate")
SUMMARY_METRICS = ("positive_rate", "average_precision", "roc_auc", "brier_score", "threshold",
                   "precision", "recall", "f1", "f2", "accuracy_diagnostic_only", "alert_rate")


def holdout_scores(saved: DataFrame) -> DataFrame:
    """Saved holdout scores, one row per record_id, without NULL or NaN scores."""
    p = F.col("predicted_probability")
    return (saved.dropDuplicates(["record_id"])
            .where(p.isNotNull() & ~F.isnan(p))
            .withColumn("y", F.col("actual_target").cast("int"))
            .withColumn("p", p.cast("double")))


def confusion_rates(tp: Column, fp: Column, fn: Column, tn: Column) -> list[Column]:
    """Precision, recall, F1, F2, accuracy and alert rate; a zero denominator gives 0."""
    tp, fp, fn, tn = (c.cast("double") for c in (tp, fp, fn, tn))
    rows = tp + fp + fn + tn
    return [
        zero_ratio(tp, tp + fp).alias("precision"),
        zero_ratio(tp, tp + fn).alias("recall"),
        zero_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        zero_ratio(5 * tp, 5 * tp + 4 * fn + fp).alias("f2"),
        zero_ratio(tp + tn, rows).alias("accuracy_diagnostic_only"),
        zero_ratio(tp + fp, rows).alias("alert_rate"),
    ]


def classification_metrics(scores: DataFrame, group_cols: Sequence[str] = (),
                           threshold: float = 0.5, score: str = "p",
                           label: str = "y") -> DataFrame:
    """Rows, positives, positive rate, average precision, ROC AUC, Brier score and the
    threshold metrics at ``threshold`` (a row is predicted 1 when its score >= threshold)."""
    g = list(group_cols)
    cum = cumulative_counts(score_counts(scores, g, score, label), g, score)
    s = F.col(score)
    # As doubles: products of counts outgrow integers when billions of rows share a score.
    pos, neg = F.col("pos").cast("double"), F.col("neg").cast("double")
    tp_ge = F.col("total_pos") - F.col("pos_below")
    fp_ge = F.col("total_neg") - F.col("neg_below")
    at = s >= F.lit(threshold)
    agg = cum.groupBy(*g).agg(
        F.first("total_pos").alias("_P"), F.first("total_neg").alias("_N"),
        F.sum(F.when(pos > 0, pos * tp_ge / (tp_ge + fp_ge))).alias("_ap_sum"),
        F.sum(pos * (F.col("neg_below") + 0.5 * neg)).alias("_auc_sum"),
        F.sum(pos * F.pow(1.0 - s, 2) + neg * F.pow(s, 2)).alias("_sq_sum"),
        F.coalesce(F.sum(F.when(at, F.col("pos"))), F.lit(0)).alias("_tp"),
        F.coalesce(F.sum(F.when(at, F.col("neg"))), F.lit(0)).alias("_fp"))
    P, N = F.col("_P"), F.col("_N")
    rows = P + N
    both = (P > 0) & (N > 0)
    return agg.select(
        *g,
        rows.cast("bigint").alias("rows"), P.cast("bigint").alias("positives"),
        safe_ratio(P, rows).alias("positive_rate"),
        F.when(P > 0, F.col("_ap_sum") / P).alias("average_precision"),
        F.when(both, F.col("_auc_sum") / (P.cast("double") * N)).alias("roc_auc"),
        safe_ratio(F.col("_sq_sum"), rows).alias("brier_score"),
        F.lit(float(threshold)).alias("threshold"),
        *confusion_rates(F.col("_tp"), F.col("_fp"), P - F.col("_tp"), N - F.col("_fp")))


def threshold_metrics(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Threshold metrics over all scores at one decision threshold."""
    alert, positive = F.col("p") >= F.lit(threshold), F.col("y") == 1
    counts = scores.agg(F.count_if(alert & positive).alias("tp"), F.count_if(alert & ~positive).alias("fp"),
                        F.count_if(~alert & positive).alias("fn"), F.count_if(~alert & ~positive).alias("tn"))
    return counts.select(F.lit(float(threshold)).alias("threshold"),
                         *confusion_rates(*map(F.col, ("tp", "fp", "fn", "tn"))))


def probability_metrics(scores: DataFrame) -> DataFrame:
    """Average precision, ROC AUC and Brier score over all scores."""
    return classification_metrics(scores).select("average_precision", "roc_auc", "brier_score")


def fold_metrics(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The full metric set per fold; the fold's validation period is its target year."""
    m = classification_metrics(scores, ("fold", "target_rainy_year"), threshold)
    return m.select("fold", F.col("target_rainy_year").alias("validation_period"),
                    *[c for c in m.columns if c not in ("fold", "target_rainy_year")])


def fold_summary(metrics: DataFrame, penalty: float = 0.0,
                 metric_names: Sequence[str] = SUMMARY_METRICS) -> DataFrame:
    """Mean and population standard deviation of each metric over folds, and the
    objective mean - penalty x std."""
    long = metrics.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in metric_names])).alias("m")).select("m.metric", "m.value")
    return (long.groupBy("metric")
            .agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"),
                 F.count(F.lit(1)).alias("folds"))
            .withColumn("objective", F.col("mean") - F.lit(penalty) * F.col("std")))
