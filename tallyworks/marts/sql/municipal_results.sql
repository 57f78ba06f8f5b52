-- uses: staging_build
SELECT
    turno, uf, codigo_municipio, nome_municipio, nome_cargo,
    row_number() OVER (
        contest
        ORDER BY sum(quantidade_votos) DESC, numero_candidato, nome_candidato, uf, nome_municipio
    ) AS ranking_no_municipio,
    numero_candidato, nome_candidato, tipo_voto,
    sum(quantidade_votos)::BIGINT AS total_votos_municipio,
    ((20000 * sum(quantidade_votos) // sum(sum(quantidade_votos)) OVER contest + 1) // 2) / 100
        AS percentual_no_municipio,
    ranking_no_municipio = 1 AND tipo_voto = 'Nominal' AS vencedor_municipio,
    count(DISTINCT zona) AS total_zonas,
    count(DISTINCT secao) AS total_secoes,
    ((20 * sum(quantidade_votos) // count(*) + 1) // 2) / 10 AS media_votos_por_secao,
    min(quantidade_votos) AS min_votos_secao,
    max(quantidade_votos) AS max_votos_secao
FROM staging_build
GROUP BY
    turno, uf, codigo_municipio, nome_municipio, nome_cargo,
    numero_candidato, nome_candidato, tipo_voto
WINDOW contest AS (PARTITION BY turno, codigo_municipio, nome_cargo)
