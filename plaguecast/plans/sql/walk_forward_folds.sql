-- uses: ds=training_dataset
-- Expanding-window folds over the training periods in list order, with row counts.
WITH periods AS (
    SELECT * FROM (VALUES (1, '2015'), (2, '2016'), (3, '2017'), (4, '2018'), (5, '2019'),
                          (6, '2020'), (7, '2022'), (8, '2023')) AS t(pos, period)
), folds AS (
    SELECT v.pos - 1 AS fold, p.period, CASE WHEN p.pos = v.pos THEN 'validation' ELSE 'train' END AS role
    FROM periods v JOIN periods p ON p.pos <= v.pos
    WHERE v.pos >= 2
)
SELECT CAST(f.fold AS INTEGER) AS fold, f.period, f.role,
       (SELECT count(*) FROM ds WHERE CAST(ds.target_rainy_year AS VARCHAR) = f.period) AS "rows"
FROM folds f
