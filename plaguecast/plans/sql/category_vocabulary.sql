-- uses: cv=categorical_values
-- Distinct levels (NULL as __MISSING__) per fit over its fitting and scored periods.
WITH periods AS (
    SELECT * FROM (VALUES (1, '2015'), (2, '2016'), (3, '2017'), (4, '2018'), (5, '2019'),
                          (6, '2020'), (7, '2022'), (8, '2023')) AS t(pos, period)
), fits AS (
    SELECT 'fold_' || CAST(v.pos - 1 AS VARCHAR) AS fit, p.period
    FROM periods v JOIN periods p ON p.pos <= v.pos WHERE v.pos >= 2
    UNION ALL
    SELECT 'final', period FROM periods
    UNION ALL
    SELECT 'final', period FROM (VALUES ('2024'), ('2025')) AS e(period)
)
SELECT DISTINCT f.fit, c."column" AS feature, coalesce(c.value, '__MISSING__') AS level
FROM fits f JOIN cv c ON CAST(c.target_rainy_year AS VARCHAR) = f.period
