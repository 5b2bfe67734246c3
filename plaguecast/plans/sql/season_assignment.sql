-- Target rainy year and month rule of every eligible sample.
SELECT record_id,
       environmental_lot_key AS lot_key,
       CAST(extract(year FROM fecha) AS INTEGER) AS target_rainy_year,
       CAST(extract(month FROM fecha) AS INTEGER) AS visit_month,
       CASE WHEN fecha IS NULL THEN 'missing_date'
            WHEN extract(month FROM fecha) IN (5, 6, 7, 8, 9, 10) THEN 'rainy_core_may_oct'
            WHEN extract(month FROM fecha) IN (11, 12) THEN 'late_nov_dec_review'
            ELSE 'early_jan_apr_review' END AS target_year_rule
FROM pest_samples
WHERE environmental_lot_key IS NOT NULL AND productivity_lot_key IS NOT NULL
  AND zafra IS NOT NULL AND flag_duplicado_exacto = FALSE
