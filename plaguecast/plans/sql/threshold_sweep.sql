-- uses: s=holdout_scores
-- Threshold metrics on the selection period at every grid value and distinct score.
WITH last_period AS (
    SELECT target_rainy_year FROM s GROUP BY target_rainy_year
    ORDER BY min(fold) DESC, target_rainy_year DESC LIMIT 1
), sel AS (
    SELECT y, p FROM s WHERE target_rainy_year = (SELECT target_rainy_year FROM last_period)
), thresholds AS (
    SELECT CAST(0.01 AS DOUBLE) + CAST(i AS DOUBLE)
           * ((CAST(0.99 AS DOUBLE) - CAST(0.01 AS DOUBLE)) / CAST(98 AS DOUBLE)) AS threshold
    FROM range(99) AS g(i)
    UNION
    SELECT p FROM sel
), c AS (
    SELECT t.threshold,
           count(*) FILTER (WHERE sel.p >= t.threshold AND sel.y = 1) AS tp,
           count(*) FILTER (WHERE sel.p >= t.threshold AND sel.y = 0) AS fp,
           count(*) FILTER (WHERE sel.p < t.threshold AND sel.y = 1) AS fn,
           count(*) FILTER (WHERE sel.p < t.threshold AND sel.y = 0) AS tn
    FROM thresholds t, sel GROUP BY t.threshold
)
SELECT threshold,
       CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS "precision",
       CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
       CASE WHEN 5 * tp + 4 * fn + fp = 0 THEN 0 ELSE 5 * tp / (5 * tp + 4 * fn + fp) END AS f2,
       (tp + tn) / (tp + fp + fn + tn) AS accuracy_diagnostic_only,
       (tp + fp) / (tp + fp + fn + tn) AS alert_rate
FROM c
