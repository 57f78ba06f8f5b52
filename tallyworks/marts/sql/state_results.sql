-- uses: staging_build
SELECT
    turno, uf, nome_cargo,
    row_number() OVER (
        contest ORDER BY sum(quantidade_votos) DESC, numero_candidato, nome_candidato
    ) AS ranking_no_estado,
    numero_candidato, nome_candidato, tipo_voto,
    sum(quantidade_votos)::BIGINT AS total_votos_estado,
    ((20000 * sum(quantidade_votos) // sum(sum(quantidade_votos)) OVER contest + 1) // 2) / 100
        AS percentual_no_estado,
    count(DISTINCT codigo_municipio) AS municipios_com_votos,
    ((2 * sum(quantidade_votos) // count(*) + 1) // 2)::DOUBLE AS media_votos_por_municipio
FROM staging_build
WHERE codigo_cargo IN (1, 3)
GROUP BY turno, uf, nome_cargo, numero_candidato, nome_candidato, tipo_voto
WINDOW contest AS (PARTITION BY turno, uf, nome_cargo)
