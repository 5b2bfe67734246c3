-- uses: ds=training_dataset
-- Balanced class weights per fold fit and the final fit, from fitting rows only.
WITH periods AS (
    SELECT * FROM (VALUES (1, '2015'), (2, '2016'), (3, '2017'), (4, '2018'), (5, '2019'),
                          (6, '2020'), (7, '2022'), (8, '2023')) AS t(pos, period)
), fits AS (
    SELECT 'fold_' || CAST(v.pos - 1 AS VARCHAR) AS fit, p.period
    FROM periods v JOIN periods p ON p.pos < v.pos WHERE v.pos >= 2
    UNION ALL
    SELECT 'final', period FROM periods
), counts AS (
    SELECT f.fit, count(*) FILTER (WHERE d.target = 0) AS neg,
           count(*) FILTER (WHERE d.target = 1) AS pos
    FROM fits f JOIN ds d ON CAST(d.target_rainy_year AS VARCHAR) = f.period
    GROUP BY f.fit
)
SELECT fit, 0 AS label_class, neg AS "rows", (pos + neg) / (2.0 * neg) AS weight
FROM counts WHERE pos > 0 AND neg > 0
UNION ALL
SELECT fit, 1, pos, (pos + neg) / (2.0 * pos) FROM counts WHERE pos > 0 AND neg > 0
