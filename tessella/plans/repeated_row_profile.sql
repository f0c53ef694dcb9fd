-- Distribution of identical job rows per year.
WITH r AS (
    SELECT ano, count(*) AS m FROM jobs_raw
    GROUP BY ano, sigla_uf, id_municipio, id_municipio_trabalho, cnae_2_subclasse, cbo_2002, idade, quantidade_horas_contratadas, sexo, raca_cor, tipo_vinculo, valor_remuneracao_media, valor_remuneracao_dezembro, valor_salario_contratual, tempo_emprego, mes_admissao, mes_desligamento, indicador_trabalho_intermitente, indicador_trabalho_parcial, indicador_simples, indicador_portador_deficiencia, vinculo_ativo_3112, grau_instrucao_apos_2005, nacionalidade, tipo_salario, tipo_admissao, motivo_desligamento, causa_desligamento_1, tamanho_estabelecimento, tipo_estabelecimento, natureza_juridica
)
SELECT CAST(ano AS INTEGER) AS year, m AS multiplicity, count(*) AS n_records, m * count(*) AS n_rows
FROM r GROUP BY 1, 2
