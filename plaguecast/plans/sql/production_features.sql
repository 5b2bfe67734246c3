-- uses: spine=label_spine
-- Latest production record closed by 31 January of the target year, by correlated lookup.
WITH records AS (
    SELECT *
    FROM (SELECT p.*,
                 CASE WHEN regexp_full_match(cierre, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                           AND try_strptime(cierre, '%Y-%m-%d') >= TIMESTAMP '2000-01-01'
                      THEN CAST(try_strptime(cierre, '%Y-%m-%d') AS DATE) END AS cierre_date
          FROM lot_production p)
    WHERE cierre_date IS NOT NULL
),
best AS (
    SELECT s.lot_key, s.target_rainy_year, s.productivity_lot_key,
           (SELECT max(r.cierre_date) FROM records r
             WHERE r.lote = s.productivity_lot_key
               AND r.cierre_date <= make_date(s.target_rainy_year, 1, 31)) AS prod_cierre_date
    FROM spine s
)
SELECT b.lot_key, b.target_rainy_year, r.zafra AS prod_source_zafra, b.prod_cierre_date,
       CAST(b.prod_cierre_date + INTERVAL 1 DAY AS DATE) AS crop_start_date,
       CAST(date_diff('day', CAST(b.prod_cierre_date + INTERVAL 1 DAY AS DATE), make_date(b.target_rainy_year, 6, 1)) AS INTEGER) AS crop_age_days_jun_01,
       CAST(date_diff('day', CAST(b.prod_cierre_date + INTERVAL 1 DAY AS DATE), make_date(b.target_rainy_year, 7, 1)) AS INTEGER) AS crop_age_days_jul_01,
       CAST(date_diff('day', CAST(b.prod_cierre_date + INTERVAL 1 DAY AS DATE), make_date(b.target_rainy_year, 8, 1)) AS INTEGER) AS crop_age_days_aug_01,
       CAST(date_diff('day', CAST(b.prod_cierre_date + INTERVAL 1 DAY AS DATE), make_date(b.target_rainy_year, 9, 1)) AS INTEGER) AS crop_age_days_sep_01,
       CAST(date_diff('day', CAST(b.prod_cierre_date + INTERVAL 1 DAY AS DATE), make_date(b.target_rainy_year, 10, 1)) AS INTEGER) AS crop_age_days_oct_01,
       r.variedad AS prod_variedad, r.grupo_de_suelo AS prod_grupo_de_suelo,
       r.familia_de_suelo AS prod_familia_de_suelo, r.grupo_de_humedad AS prod_grupo_de_humedad,
       r.area AS prod_area_ha, r.no_corte AS prod_no_corte, r.codigo_zae AS prod_codigo_zae,
       r.estrato AS prod_estrato,
       b.prod_cierre_date IS NOT NULL AS prod_has_record_by_jan31
FROM best b
LEFT JOIN (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY lote, cierre_date
                               ORDER BY variedad DESC NULLS LAST, grupo_de_suelo DESC NULLS LAST,
                                        familia_de_suelo DESC NULLS LAST,
                                        grupo_de_humedad DESC NULLS LAST, area DESC NULLS LAST,
                                        no_corte DESC NULLS LAST, codigo_zae DESC NULLS LAST,
                                        estrato DESC NULLS LAST, zafra DESC NULLS LAST) = 1
) r ON r.lote = b.productivity_lot_key AND r.cierre_date = b.prod_cierre_date
