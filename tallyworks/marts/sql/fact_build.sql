-- uses: staging_build
SELECT
    turno, uf, codigo_municipio, nome_municipio, zona, secao, codigo_cargo, nome_cargo,
    numero_candidato, nome_candidato, tipo_voto, quantidade_votos, codigo_eleicao, created_at,
    ((20000::HUGEINT * quantidade_votos // sum(quantidade_votos) OVER contest + 1) // 2) / 100
        AS percentual_votos_municipio,
    row_number() OVER (
        contest ORDER BY quantidade_votos DESC,
        numero_candidato, nome_candidato, zona, secao, codigo_eleicao, nome_municipio, created_at
    ) AS ranking_municipio
FROM staging_build
WINDOW contest AS (PARTITION BY uf, codigo_municipio, nome_cargo, turno)
