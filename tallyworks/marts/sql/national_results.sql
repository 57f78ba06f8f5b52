-- uses: staging_build
SELECT
    turno,
    row_number() OVER (
        contest ORDER BY sum(quantidade_votos) DESC, numero_candidato, nome_candidato
    ) AS ranking_nacional,
    numero_candidato, nome_candidato, tipo_voto,
    sum(quantidade_votos)::BIGINT AS total_votos,
    ((20000 * sum(quantidade_votos) // sum(sum(quantidade_votos)) OVER contest + 1) // 2) / 100
        AS percentual_nacional,
    count(DISTINCT codigo_municipio) AS municipios_com_votos,
    count(DISTINCT uf) AS estados_com_votos
FROM staging_build
WHERE codigo_cargo = 1
GROUP BY turno, numero_candidato, nome_candidato, tipo_voto
WINDOW contest AS (PARTITION BY turno)
