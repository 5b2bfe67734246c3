-- uses: cv=categorical_values
-- Level counts of each categorical feature on the training periods (missing is a level).
WITH tr AS (
    SELECT "column" AS feature, coalesce(value, '__MISSING__') AS level FROM cv
    WHERE CAST(target_rainy_year AS VARCHAR) IN ('2015', '2016', '2017', '2018', '2019', '2020', '2022', '2023')
), counts AS (
    SELECT feature, level, count(*) AS n, sum(count(*)) OVER (PARTITION BY feature) AS total
    FROM tr GROUP BY 1, 2
)
SELECT feature, count(*) AS categories,
       count(*) FILTER (WHERE n / total < 0.01) AS rare_categories_below_1pct,
       max(n) / max(total) AS most_common_rate
FROM counts GROUP BY feature
