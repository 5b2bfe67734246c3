-- Average precision, ROC AUC (pairwise, ties one half) and Brier score of the saved scores.
WITH s AS (
    SELECT DISTINCT ON (record_id) record_id, actual_target AS y, predicted_probability AS p
    FROM saved_scores WHERE predicted_probability IS NOT NULL AND NOT isnan(predicted_probability)
), totals AS (SELECT sum(y) AS npos, count(*) - sum(y) AS nneg FROM s),
levels AS (
    SELECT DISTINCT p FROM s
), curve AS (
    SELECT l.p,
           (SELECT count(*) FROM s WHERE s.p >= l.p AND s.y = 1) AS tp,
           (SELECT count(*) FROM s WHERE s.p >= l.p AND s.y = 0) AS fp,
           (SELECT count(*) FROM s WHERE s.p = l.p AND s.y = 1) AS pos_here
    FROM levels l
)
SELECT (SELECT CASE WHEN max(npos) > 0 THEN sum(pos_here * tp / (tp + fp)) / max(npos) END
        FROM curve, totals) AS average_precision,
       (SELECT CASE WHEN max(npos) > 0 AND max(nneg) > 0 THEN
                   sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0 END)
                   / (max(npos) * max(nneg)) END
        FROM s a JOIN s b ON a.y = 1 AND b.y = 0, totals) AS roc_auc,
       (SELECT avg((p - y) * (p - y)) FROM s) AS brier_score
