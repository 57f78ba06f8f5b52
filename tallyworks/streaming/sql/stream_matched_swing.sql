-- uses: staging_build
WITH matched AS (
    SELECT
        uf, codigo_municipio, zona, secao, numero_candidato,
        sum(quantidade_votos) FILTER (turno = 1) AS opening,
        sum(quantidade_votos) FILTER (turno = 2) AS runoff
    FROM staging_build
    WHERE codigo_cargo = 1 AND numero_candidato NOT IN (95, 96)
        AND codigo_municipio IS NOT NULL AND zona IS NOT NULL AND secao IS NOT NULL
    GROUP BY ALL
    HAVING opening > 0 AND runoff > 0
)
SELECT
    uf, numero_candidato,
    count(*) AS matched_sections,
    sum(opening)::BIGINT AS votos_1,
    sum(runoff)::BIGINT AS votos_2,
    votos_2 / votos_1 AS growth
FROM matched
GROUP BY uf, numero_candidato
