-- uses: audit=audit_season_labels
-- Audited lot-years needing review, one row per slice.
SELECT 'multiple_plague_zafras' AS slice, lot_key, target_rainy_year FROM audit
WHERE plague_zafras LIKE '%,%'
UNION ALL
SELECT 'edge_month_observations', lot_key, target_rainy_year FROM audit
WHERE n_edge_month_observations > 0
UNION ALL
SELECT 'sampling_error_changes_target', lot_key, target_rainy_year FROM audit
WHERE coalesce(target_plague_gt_050_raw, 0) <> coalesce(target_plague_gt_050_clean, 0)
