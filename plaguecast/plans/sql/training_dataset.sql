-- uses: spine=label_spine, enso=enso_features, clim=climate_history_features, hist=infestation_history_features, prod=production_features, shp=shape_features
-- The 89-column training dataset: trainable lot-years with the five feature families.
SELECT s.lot_key || '__' || CAST(s.target_rainy_year AS VARCHAR) AS record_id,
       s.lot_key, s.productivity_lot_key, s.target_rainy_year, s.plague_zafras, s.ingenio,
       s.mill_name, s.first_visit, s.last_visit, s.n_observations, s.n_core_rainy_observations,
       s.n_edge_month_observations, s.n_nymph_observations_raw, s.n_valid_nymph_observations,
       s.target_max_ninfas_raw, s.target_max_valid_ninfas, s.target_plague_gt_050_raw,
       s.target_plague_gt_050_clean AS target, s.target_status, s.n_possible_sampling_error,
       s.n_extreme_ninfas, s.n_ninfas_outlier, s.target_year_rules,
       e.* EXCLUDE (lot_key, target_rainy_year, enso_has_core_forecast_windows),
       c.* EXCLUDE (lot_key, target_rainy_year),
       h.* EXCLUDE (lot_key, target_rainy_year),
       p.* EXCLUDE (lot_key, target_rainy_year),
       g.* EXCLUDE (lot_key, target_rainy_year)
FROM spine s
JOIN enso e USING (lot_key, target_rainy_year)
JOIN clim c USING (lot_key, target_rainy_year)
JOIN hist h USING (lot_key, target_rainy_year)
JOIN prod p USING (lot_key, target_rainy_year)
JOIN shp g USING (lot_key, target_rainy_year)
WHERE s.target_trainable
