-- uses: staging_build
WITH totals AS (
    SELECT
        turno, codigo_municipio, zona, secao, codigo_cargo, sum(quantidade_votos)::BIGINT AS votes
    FROM staging_build
    WHERE COLUMNS(['turno', 'codigo_municipio', 'zona', 'secao']) IS NOT NULL
    GROUP BY ALL
)
SELECT
    turno, codigo_municipio, zona, secao,
    max(votes) FILTER (codigo_cargo = 1) AS votos_presidente,
    max(votes) FILTER (codigo_cargo = 3) AS votos_governador,
    max(votes) FILTER (codigo_cargo = 5) AS votos_senador,
    max(votes) - min(votes) AS gap
FROM totals
GROUP BY ALL
HAVING gap > 0
