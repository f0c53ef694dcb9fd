-- One state per municipality code with its row count and year span.
WITH p AS (
    SELECT id_municipio, sigla_uf, count(*) AS n, min(ano) AS f, max(ano) AS l
    FROM jobs_raw WHERE id_municipio IS NOT NULL GROUP BY ALL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY id_municipio ORDER BY n DESC, sigla_uf) AS rk
    FROM p WHERE sigla_uf <> 'IGNORADO'
)
SELECT p.id_municipio AS municipality, max(CASE WHEN r.rk = 1 THEN r.sigla_uf END) AS state,
       (SELECT count(*) FROM p p2 WHERE p2.id_municipio = p.id_municipio AND p2.sigla_uf <> 'IGNORADO') AS n_states,
       CAST(sum(p.n) AS BIGINT) AS n_rows, CAST(min(p.f) AS INTEGER) AS first_year, CAST(max(p.l) AS INTEGER) AS last_year
FROM p LEFT JOIN r ON p.id_municipio = r.id_municipio AND p.sigla_uf = r.sigla_uf
GROUP BY p.id_municipio
