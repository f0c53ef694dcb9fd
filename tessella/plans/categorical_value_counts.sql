-- Value frequencies of the categorical columns per year.
WITH s AS (
    UNPIVOT (SELECT ano, sexo, raca_cor, tipo_vinculo, grau_instrucao_apos_2005, nacionalidade, tipo_estabelecimento FROM jobs_raw)
    ON sexo, raca_cor, tipo_vinculo, grau_instrucao_apos_2005, nacionalidade, tipo_estabelecimento
    INTO NAME "column" VALUE value
), nulls AS (
    SELECT 'sexo' AS "column", ano, count(*) FILTER (WHERE sexo IS NULL) AS n_null FROM jobs_raw GROUP BY ano
    UNION ALL SELECT 'raca_cor', ano, count(*) FILTER (WHERE raca_cor IS NULL) FROM jobs_raw GROUP BY ano
    UNION ALL SELECT 'tipo_vinculo', ano, count(*) FILTER (WHERE tipo_vinculo IS NULL) FROM jobs_raw GROUP BY ano
    UNION ALL SELECT 'grau_instrucao_apos_2005', ano, count(*) FILTER (WHERE grau_instrucao_apos_2005 IS NULL) FROM jobs_raw GROUP BY ano
    UNION ALL SELECT 'nacionalidade', ano, count(*) FILTER (WHERE nacionalidade IS NULL) FROM jobs_raw GROUP BY ano
    UNION ALL SELECT 'tipo_estabelecimento', ano, count(*) FILTER (WHERE tipo_estabelecimento IS NULL) FROM jobs_raw GROUP BY ano
), c AS (SELECT "column", ano, value, count(*) AS n_rows FROM s GROUP BY ALL)
SELECT c."column", CAST(c.ano AS INTEGER) AS year, c.value, c.n_rows,
       count(*) OVER (PARTITION BY c."column", c.ano) AS n_distinct, n.n_null
FROM c JOIN nulls n ON c."column" = n."column" AND c.ano = n.ano
