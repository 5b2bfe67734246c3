-- uses: spine=label_spine, fp=forecast_pivot
-- Target year's January forecast and January indices per spine lot-year, joined row-wise.
SELECT s.lot_key, s.target_rainy_year,
       max(p.enso_amj_la_nina_pct) AS enso_amj_la_nina_pct,
       max(p.enso_amj_neutral_pct) AS enso_amj_neutral_pct,
       max(p.enso_amj_el_nino_pct) AS enso_amj_el_nino_pct,
       max(p.enso_mjj_la_nina_pct) AS enso_mjj_la_nina_pct,
       max(p.enso_mjj_neutral_pct) AS enso_mjj_neutral_pct,
       max(p.enso_mjj_el_nino_pct) AS enso_mjj_el_nino_pct,
       max(p.enso_jja_la_nina_pct) AS enso_jja_la_nina_pct,
       max(p.enso_jja_neutral_pct) AS enso_jja_neutral_pct,
       max(p.enso_jja_el_nino_pct) AS enso_jja_el_nino_pct,
       max(p.enso_jas_la_nina_pct) AS enso_jas_la_nina_pct,
       max(p.enso_jas_neutral_pct) AS enso_jas_neutral_pct,
       max(p.enso_jas_el_nino_pct) AS enso_jas_el_nino_pct,
       max(p.enso_aso_la_nina_pct) AS enso_aso_la_nina_pct,
       max(p.enso_aso_neutral_pct) AS enso_aso_neutral_pct,
       max(p.enso_aso_el_nino_pct) AS enso_aso_el_nino_pct,
       max(m.oni) AS enso_jan_oni, max(m.nino34) AS enso_jan_nino34, max(m.soi) AS enso_jan_soi,
       max(m.mei) AS enso_jan_mei, max(m.pdo) AS enso_jan_pdo, max(m.amo) AS enso_jan_amo,
       coalesce(count(f.forecast_year) = 5, FALSE) AS enso_has_core_forecast_windows
FROM spine s
LEFT JOIN fp p ON p.forecast_year = s.target_rainy_year
LEFT JOIN enso_outlook f ON f.forecast_year = s.target_rainy_year
     AND f.target_season IN ('AMJ', 'MJJ', 'JJA', 'JAS', 'ASO')
LEFT JOIN enso_monthly m ON m.year = s.target_rainy_year AND m.month = 1
GROUP BY s.lot_key, s.target_rainy_year
