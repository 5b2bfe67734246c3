-- uses: spine=label_spine_all_years, cover=source_coverage
-- Audit rows: every lot-year's label columns with ENSO availability and source coverage.
WITH enso AS (
    SELECT s.lot_key, s.target_rainy_year,
           coalesce(count(f.forecast_year) = 5, FALSE) AS has_core_enso_forecast,
           max(m.oni) AS enso_oni_january, max(m.nino34) AS enso_nino34_january,
           max(m.soi) AS enso_soi_january, max(m.mei) AS enso_mei_january
    FROM spine s
    LEFT JOIN enso_outlook f ON f.forecast_year = s.target_rainy_year
         AND f.target_season IN ('AMJ', 'MJJ', 'JJA', 'JAS', 'ASO')
    LEFT JOIN enso_monthly m ON m.year = s.target_rainy_year AND m.month = 1
    GROUP BY s.lot_key, s.target_rainy_year
)
SELECT s.*, e.has_core_enso_forecast, e.enso_oni_january, e.enso_nino34_january,
       e.enso_soi_january, e.enso_mei_january, c.climate_zafra_for_target,
       c.has_target_year_rainy_climate, c.has_prior_rainy_climate_history,
       c.has_any_productividad, c.has_same_label_productividad, c.has_any_spatial,
       c.has_same_year_spatial
FROM spine s
JOIN enso e USING (lot_key, target_rainy_year)
JOIN cover c USING (lot_key, target_rainy_year)
