-- Saved holdout scores: one row per record id, scores present and not NaN.
SELECT DISTINCT ON (record_id) record_id, lot_key, target_rainy_year, fold,
       actual_target AS y, predicted_probability AS p
FROM saved_scores
WHERE predicted_probability IS NOT NULL AND NOT isnan(predicted_probability)
ORDER BY record_id
