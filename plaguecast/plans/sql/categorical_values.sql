-- uses: ds=training_dataset
-- The seven categorical features of the dataset as (column, value, year) text rows.
SELECT target_rainy_year, "column", value FROM (
    SELECT target_rainy_year,
           prod_variedad, prod_grupo_de_suelo, prod_familia_de_suelo, prod_grupo_de_humedad,
           prod_codigo_zae, CAST(prod_no_corte AS VARCHAR) AS prod_no_corte, prod_estrato
    FROM ds)
UNPIVOT INCLUDE NULLS (value FOR "column" IN (prod_variedad, prod_grupo_de_suelo,
    prod_familia_de_suelo, prod_grupo_de_humedad, prod_codigo_zae, prod_no_corte, prod_estrato))
