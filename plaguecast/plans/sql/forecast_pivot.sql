-- January ENSO bulletin pivoted to the five core rainy-season windows.
SELECT forecast_year,
       max(la_nina_pct) FILTER (WHERE target_season = 'AMJ') AS enso_amj_la_nina_pct,
       max(neutral_pct) FILTER (WHERE target_season = 'AMJ') AS enso_amj_neutral_pct,
       max(el_nino_pct) FILTER (WHERE target_season = 'AMJ') AS enso_amj_el_nino_pct,
       max(la_nina_pct) FILTER (WHERE target_season = 'MJJ') AS enso_mjj_la_nina_pct,
       max(neutral_pct) FILTER (WHERE target_season = 'MJJ') AS enso_mjj_neutral_pct,
       max(el_nino_pct) FILTER (WHERE target_season = 'MJJ') AS enso_mjj_el_nino_pct,
       max(la_nina_pct) FILTER (WHERE target_season = 'JJA') AS enso_jja_la_nina_pct,
       max(neutral_pct) FILTER (WHERE target_season = 'JJA') AS enso_jja_neutral_pct,
       max(el_nino_pct) FILTER (WHERE target_season = 'JJA') AS enso_jja_el_nino_pct,
       max(la_nina_pct) FILTER (WHERE target_season = 'JAS') AS enso_jas_la_nina_pct,
       max(neutral_pct) FILTER (WHERE target_season = 'JAS') AS enso_jas_neutral_pct,
       max(el_nino_pct) FILTER (WHERE target_season = 'JAS') AS enso_jas_el_nino_pct,
       max(la_nina_pct) FILTER (WHERE target_season = 'ASO') AS enso_aso_la_nina_pct,
       max(neutral_pct) FILTER (WHERE target_season = 'ASO') AS enso_aso_neutral_pct,
       max(el_nino_pct) FILTER (WHERE target_season = 'ASO') AS enso_aso_el_nino_pct,
       count(*) FILTER (WHERE target_season IN ('AMJ', 'MJJ', 'JJA', 'JAS', 'ASO')) = 5
           AS has_core_forecast_windows
FROM enso_outlook
GROUP BY forecast_year
