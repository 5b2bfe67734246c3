-- uses: s=holdout_scores
-- Roles of the saved scores: the last validation period selects the threshold, earlier
-- periods fit the calibrator.
WITH last_period AS (
    SELECT target_rainy_year FROM s GROUP BY target_rainy_year
    ORDER BY min(fold) DESC, target_rainy_year DESC LIMIT 1
)
SELECT record_id, target_rainy_year, fold,
       CASE WHEN target_rainy_year = (SELECT target_rainy_year FROM last_period)
            THEN 'threshold_selection' ELSE 'calibration_fit' END AS postprocessing_role
FROM s
