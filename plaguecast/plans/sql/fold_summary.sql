-- uses: fm=fold_metrics
-- Mean and population standard deviation of each fold metric; objective with penalty 0.
SELECT metric, avg(value) AS mean, stddev_pop(value) AS std, count(*) AS folds,
       avg(value) - 0 * stddev_pop(value) AS objective
FROM (SELECT positive_rate, average_precision, roc_auc, brier_score, threshold, "precision",
             recall, f1, f2, accuracy_diagnostic_only, alert_rate FROM fm)
UNPIVOT INCLUDE NULLS (value FOR metric IN (positive_rate, average_precision, roc_auc,
    brier_score, threshold, "precision", recall, f1, f2, accuracy_diagnostic_only, alert_rate))
GROUP BY metric
