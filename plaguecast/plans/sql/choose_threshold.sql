-- uses: sweep=threshold_sweep
-- The threshold each strategy picks from the sweep.
SELECT 'fixed' AS strategy, CAST(0.5 AS DOUBLE) AS threshold
UNION ALL
SELECT 'f2', (SELECT threshold FROM sweep ORDER BY f2 DESC, "precision" DESC, threshold ASC LIMIT 1)
UNION ALL
SELECT 'recall_constraint', coalesce(
    (SELECT threshold FROM sweep WHERE recall >= 0.85
     ORDER BY "precision" DESC, threshold DESC LIMIT 1),
    (SELECT threshold FROM sweep ORDER BY recall DESC, threshold ASC LIMIT 1))
