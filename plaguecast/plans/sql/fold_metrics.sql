-- The full metric set per fold of the saved scores (pairwise AUC, step-sum precision).
WITH s AS (
    SELECT DISTINCT ON (record_id) record_id, fold, target_rainy_year, actual_target AS y,
           predicted_probability AS p
    FROM saved_scores WHERE predicted_probability IS NOT NULL AND NOT isnan(predicted_probability)
), t AS (
    SELECT fold, target_rainy_year, count(*) AS n, sum(y) AS npos, count(*) - sum(y) AS nneg,
           avg((p - y) * (p - y)) AS brier,
           count(*) FILTER (WHERE p >= 0.5 AND y = 1) AS tp,
           count(*) FILTER (WHERE p >= 0.5 AND y = 0) AS fp
    FROM s GROUP BY fold, target_rainy_year
), ap AS (
    SELECT l.fold, sum(l.pos_here * (SELECT count(*) FROM s x WHERE x.fold = l.fold AND x.p >= l.p AND x.y = 1)
                       / (SELECT count(*) FROM s x WHERE x.fold = l.fold AND x.p >= l.p)) AS ap_sum
    FROM (SELECT fold, p, count(*) FILTER (WHERE y = 1) AS pos_here FROM s GROUP BY fold, p) l
    GROUP BY l.fold
), auc AS (
    SELECT a.fold, sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0 END) AS pairs
    FROM s a JOIN s b ON a.fold = b.fold AND a.y = 1 AND b.y = 0
    GROUP BY a.fold
)
SELECT t.fold, t.target_rainy_year AS validation_period, t.n AS "rows",
       CAST(t.npos AS BIGINT) AS positives, t.npos / t.n AS positive_rate,
       CASE WHEN t.npos > 0 THEN ap.ap_sum / t.npos END AS average_precision,
       CASE WHEN t.npos > 0 AND t.nneg > 0 THEN auc.pairs / (t.npos * t.nneg) END AS roc_auc,
       t.brier AS brier_score, 0.5 AS threshold,
       CASE WHEN t.tp + t.fp = 0 THEN 0 ELSE t.tp / (t.tp + t.fp) END AS "precision",
       CASE WHEN t.npos = 0 THEN 0 ELSE t.tp / t.npos END AS recall,
       CASE WHEN t.tp + t.npos + t.fp = 0 THEN 0 ELSE 2 * t.tp / (t.tp + t.npos + t.fp) END AS f1,
       CASE WHEN 5 * t.tp + 4 * (t.npos - t.tp) + t.fp = 0 THEN 0
            ELSE 5 * t.tp / (5 * t.tp + 4 * (t.npos - t.tp) + t.fp) END AS f2,
       (t.tp + (t.nneg - t.fp)) / t.n AS accuracy_diagnostic_only,
       (t.tp + t.fp) / t.n AS alert_rate
FROM t LEFT JOIN ap USING (fold) LEFT JOIN auc USING (fold)
