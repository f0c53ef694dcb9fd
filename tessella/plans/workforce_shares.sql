-- Workforce shares per year and state over non-NULL values.
SELECT CAST(ano AS INTEGER) AS year, sigla_uf AS state,
       avg(CASE WHEN sexo IS NULL THEN NULL WHEN sexo IN ('F', 'Feminino', 'feminino', '2') THEN 1.0 ELSE 0.0 END) AS share_women,
       avg(CASE WHEN raca_cor IS NULL THEN NULL WHEN raca_cor IN ('preta', 'parda', 'Preta', 'Parda', '2', '4') THEN 1.0 ELSE 0.0 END) AS share_black_mixed,
       avg(CASE WHEN tipo_vinculo IS NULL THEN NULL WHEN tipo_vinculo IN ('10', '15', '20', '25') THEN 1.0 ELSE 0.0 END) AS share_standard_contract,
       avg(CAST(indicador_trabalho_intermitente AS DOUBLE)) AS share_intermittent,
       avg(CAST(indicador_trabalho_parcial AS DOUBLE)) AS share_part_time
FROM jobs_raw GROUP BY 1, 2
