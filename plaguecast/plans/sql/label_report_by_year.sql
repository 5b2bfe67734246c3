-- uses: audit=audit_season_labels
-- Per target year label, status and coverage counts of the audit.
SELECT target_rainy_year, count(*) AS "rows", count(DISTINCT lot_key) AS lots,
       count(*) FILTER (WHERE target_trainable) AS trainable_rows,
       CAST(coalesce(sum(target_plague_gt_050_raw), 0) AS BIGINT) AS positives_raw,
       CAST(coalesce(sum(target_plague_gt_050_clean), 0) AS BIGINT) AS positives_clean,
       count(*) FILTER (WHERE target_status = 'unknown_no_valid_nymph_observation') AS unknown_targets,
       count(*) FILTER (WHERE target_status = 'clean_negative_with_suspicious_measurement')
           AS clean_negative_with_suspicious_measurement,
       CAST(coalesce(sum(n_possible_sampling_error), 0) AS BIGINT) AS possible_sampling_error_rows,
       CAST(coalesce(sum(n_edge_month_observations), 0) AS BIGINT) AS edge_month_rows,
       count(*) FILTER (WHERE has_core_enso_forecast) AS has_core_enso_forecast,
       count(*) FILTER (WHERE has_prior_rainy_climate_history) AS has_prior_rainy_climate_history,
       count(*) FILTER (WHERE has_target_year_rainy_climate) AS has_target_year_rainy_climate,
       count(*) FILTER (WHERE has_any_productividad) AS has_any_productividad,
       count(*) FILTER (WHERE has_same_label_productividad) AS has_same_label_productividad,
       count(*) FILTER (WHERE has_any_spatial) AS has_any_spatial,
       count(*) FILTER (WHERE has_same_year_spatial) AS has_same_year_spatial,
       coalesce(sum(target_plague_gt_050_raw), 0) / count(*) AS positive_rate_raw,
       CASE WHEN count(*) FILTER (WHERE target_trainable) = 0 THEN NULL
            ELSE coalesce(sum(target_plague_gt_050_clean), 0)
                 / count(*) FILTER (WHERE target_trainable) END AS positive_rate_clean_trainable,
       CAST(coalesce(sum(target_plague_gt_050_raw), 0) - coalesce(sum(target_plague_gt_050_clean), 0)
            AS BIGINT) AS target_delta
FROM audit
GROUP BY target_rainy_year
