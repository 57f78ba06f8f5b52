-- uses: staging_build
WITH places AS (
    SELECT
        turno, nome_cargo, uf, codigo_municipio,
        sum(if(tipo_voto = 'Nominal', quantidade_votos, 0))::BIGINT AS votos_nominais,
        sum(if(tipo_voto = 'Branco', quantidade_votos, 0))::BIGINT AS votos_brancos,
        sum(if(tipo_voto = 'Nulo', quantidade_votos, 0))::BIGINT AS votos_nulos,
        sum(quantidade_votos) AS votes
    FROM staging_build
    GROUP BY ALL
)
SELECT
    * EXCLUDE (votes),
    (votos_brancos + votos_nulos) / votes AS taxa,
    sum(votos_brancos + votos_nulos) OVER state / sum(votes) OVER state AS taxa_estado
FROM places
WINDOW state AS (PARTITION BY turno, nome_cargo, uf)
