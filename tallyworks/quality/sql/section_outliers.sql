-- uses: staging_build
WITH runoff AS (
    SELECT * FROM staging_build
    WHERE codigo_cargo = 1 AND turno = 2 AND numero_candidato NOT IN (95, 96)
        AND codigo_municipio IS NOT NULL AND zona IS NOT NULL AND secao IS NOT NULL
), leader AS (
    SELECT numero_candidato FROM runoff
    GROUP BY ALL
    ORDER BY sum(quantidade_votos) DESC, numero_candidato
    LIMIT 1
), sections AS (
    SELECT
        codigo_municipio, zona, secao,
        sum(if(numero_candidato = (FROM leader), quantidade_votos, 0)) / sum(quantidade_votos)
            AS share
    FROM runoff
    GROUP BY ALL
    HAVING sum(quantidade_votos) >= 50
), centred AS (
    SELECT *, median(share) OVER place AS median_share
    FROM sections
    WINDOW place AS (PARTITION BY codigo_municipio)
    QUALIFY count(*) OVER place >= 5
)
SELECT *, 0.6745 * (share - median_share)
    / nullif(median(abs(share - median_share)) OVER (PARTITION BY codigo_municipio), 0) AS score
FROM centred
QUALIFY abs(score) > 3.5
