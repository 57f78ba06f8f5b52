-- uses: staging_build
WITH totals AS (
    SELECT
        turno, nome_cargo, codigo_municipio, numero_candidato,
        sum(quantidade_votos)::BIGINT AS votes
    FROM staging_build
    WHERE turno IS NOT NULL AND codigo_municipio IS NOT NULL AND numero_candidato NOT IN (95, 96)
    GROUP BY ALL
), contests AS (
    SELECT
        turno, nome_cargo, codigo_municipio,
        list(numero_candidato ORDER BY votes DESC, numero_candidato) AS numbers,
        list(votes ORDER BY votes DESC) AS counts
    FROM totals
    GROUP BY ALL
)
SELECT
    turno, nome_cargo, codigo_municipio,
    numbers[1] AS numero_primeiro, numbers[2] AS numero_segundo,
    counts[1] - coalesce(counts[2], 0) AS margem_votos,
    100 * margem_votos / list_sum(counts) AS margem_pontos,
    row_number() OVER (PARTITION BY turno, nome_cargo ORDER BY margem_votos, codigo_municipio)
        AS closeness_rank
FROM contests
