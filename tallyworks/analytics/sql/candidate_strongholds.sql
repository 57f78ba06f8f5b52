-- uses: staging_build
WITH totals AS (
    SELECT
        turno, uf, nome_cargo, numero_candidato, codigo_municipio,
        sum(quantidade_votos)::BIGINT AS total_votos
    FROM staging_build
    WHERE turno IS NOT NULL AND codigo_municipio IS NOT NULL AND numero_candidato NOT IN (95, 96)
    GROUP BY ALL
), shares AS (
    SELECT
        *,
        sum(total_votos) OVER (PARTITION BY turno, uf, nome_cargo, codigo_municipio) AS size,
        total_votos / size AS share,
        sum(total_votos) OVER (PARTITION BY turno, uf, nome_cargo, numero_candidato)
            / sum(total_votos) OVER (PARTITION BY turno, uf, nome_cargo) AS state_share
    FROM totals
)
SELECT
    turno, uf, nome_cargo, numero_candidato,
    (row_number() OVER (
        PARTITION BY turno, uf, nome_cargo, numero_candidato ORDER BY share DESC, codigo_municipio
    ))::INTEGER AS position,
    codigo_municipio, total_votos, share, share / state_share AS lift
FROM shares
WHERE size >= 200
QUALIFY position <= 5
