-- uses: spine=label_spine
-- Sugar of the harvest after each rainy season, infested beside clean lots of one variety.
WITH harvest AS (
  SELECT lote, zafra, avg(sugar) AS sugar, avg(area) AS area, min(code) AS variety
  FROM (SELECT *, toneladas_cana_ha * rendimiento_kg_azucar_t / 1000 AS sugar,
               nullif(regexp_replace(upper(strip_accents(variedad)), '[^A-Z0-9]', '', 'g'), '') AS code
        FROM (SELECT DISTINCT * REPLACE (
                nullif(area, 'nan'::DOUBLE) AS area,
                nullif(toneladas_cana_ha, 'nan'::DOUBLE) AS toneladas_cana_ha,
                nullif(rendimiento_kg_azucar_t, 'nan'::DOUBLE) AS rendimiento_kg_azucar_t)
              FROM lot_production))
  WHERE sugar IS NOT NULL
  GROUP BY ALL),
sides AS (
  SELECT target_rainy_year, variety,
         count(*) FILTER (target_plague_gt_050_clean = 1) AS infested_lots,
         count(*) FILTER (target_plague_gt_050_clean = 0) AS clean_lots,
         avg(sugar) FILTER (target_plague_gt_050_clean = 1) AS infested_sugar_t_ha,
         avg(sugar) FILTER (target_plague_gt_050_clean = 0) AS clean_sugar_t_ha,
         sum(area) FILTER (target_plague_gt_050_clean = 1) AS infested_area_ha
  FROM spine JOIN harvest
    ON lote = productivity_lot_key AND zafra = target_rainy_year || '-' || (target_rainy_year + 1)
  WHERE target_trainable
  GROUP BY ALL)
SELECT target_rainy_year, variety, infested_lots, clean_lots, infested_sugar_t_ha, clean_sugar_t_ha,
       clean_sugar_t_ha - infested_sugar_t_ha AS loss_t_ha, infested_area_ha,
       (clean_sugar_t_ha - infested_sugar_t_ha) * infested_area_ha AS lost_sugar_t
FROM sides
