-- Threshold metrics of the saved scores at 0.5 (one row per record id, no missing scores).
WITH s AS (
    SELECT DISTINCT ON (record_id) record_id, actual_target AS y, predicted_probability AS p
    FROM saved_scores WHERE predicted_probability IS NOT NULL AND NOT isnan(predicted_probability)
), c AS (
    SELECT count(*) FILTER (WHERE p >= 0.5 AND y = 1) AS tp,
           count(*) FILTER (WHERE p >= 0.5 AND y = 0) AS fp,
           count(*) FILTER (WHERE p < 0.5 AND y = 1) AS fn,
           count(*) FILTER (WHERE p < 0.5 AND y = 0) AS tn
    FROM s
)
SELECT 0.5 AS threshold,
       CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS "precision",
       CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
       CASE WHEN 5 * tp + 4 * fn + fp = 0 THEN 0 ELSE 5 * tp / (5 * tp + 4 * fn + fp) END AS f2,
       CASE WHEN tp + fp + fn + tn = 0 THEN 0 ELSE (tp + tn) / (tp + fp + fn + tn) END
           AS accuracy_diagnostic_only,
       CASE WHEN tp + fp + fn + tn = 0 THEN 0 ELSE (tp + fp) / (tp + fp + fn + tn) END AS alert_rate
FROM c
