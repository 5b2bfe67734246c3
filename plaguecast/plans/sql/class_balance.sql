-- uses: ds=training_dataset
-- Rows, positives and positive rate per training period.
SELECT CAST(target_rainy_year AS VARCHAR) AS period, count(*) AS "rows",
       CAST(coalesce(sum(target), 0) AS BIGINT) AS positives,
       coalesce(sum(target), 0) / count(*) AS positive_rate
FROM ds
WHERE CAST(target_rainy_year AS VARCHAR) IN ('2015', '2016', '2017', '2018', '2019', '2020', '2022', '2023')
GROUP BY 1
