-- uses: ds=training_dataset
-- Rows, positives and class viability of each walk-forward fold side.
WITH periods AS (
    SELECT * FROM (VALUES (1, '2015'), (2, '2016'), (3, '2017'), (4, '2018'), (5, '2019'),
                          (6, '2020'), (7, '2022'), (8, '2023')) AS t(pos, period)
), sides AS (
    SELECT v.pos - 1 AS fold, p.period, p.pos,
           CASE WHEN p.pos = v.pos THEN 'validation' ELSE 'train' END AS role
    FROM periods v JOIN periods p ON p.pos <= v.pos WHERE v.pos >= 2
), stats AS (
    SELECT s.fold, s.role, count(d.target) AS n, count(*) FILTER (WHERE d.target = 1) AS pos,
           count(*) FILTER (WHERE d.target = 0) AS neg
    FROM sides s LEFT JOIN ds d ON CAST(d.target_rainy_year AS VARCHAR) = s.period
    GROUP BY 1, 2
)
SELECT CAST(f.fold AS INTEGER) AS fold,
       (SELECT string_agg(period, ',' ORDER BY pos) FROM sides x
         WHERE x.fold = f.fold AND x.role = 'train') AS train_periods,
       (SELECT period FROM sides x WHERE x.fold = f.fold AND x.role = 'validation')
           AS validation_period,
       t.n AS train_rows, t.pos AS train_positives,
       CASE WHEN t.n > 0 THEN t.pos / t.n END AS train_positive_rate,
       v.n AS validation_rows, v.pos AS validation_positives,
       CASE WHEN v.n > 0 THEN v.pos / v.n END AS validation_positive_rate,
       t.pos > 0 AND t.neg > 0 AS viable_two_class_train,
       v.pos > 0 AND v.neg > 0 AS viable_two_class_validation
FROM (SELECT DISTINCT fold FROM sides) f
JOIN stats t ON t.fold = f.fold AND t.role = 'train'
JOIN stats v ON v.fold = f.fold AND v.role = 'validation'
