-- uses: staging_build
WITH daily AS (
    SELECT
        turno, codigo_municipio, nome_cargo, numero_candidato,
        created_at::DATE AS loaded_on, sum(quantidade_votos) AS votes
    FROM staging_build
    WHERE COLUMNS(['turno', 'codigo_municipio', 'numero_candidato', 'created_at']) IS NOT NULL
    GROUP BY ALL
), leaders AS (
    SELECT
        turno, codigo_municipio, nome_cargo, valid_from, numero_candidato,
        sum(votes)::BIGINT AS votos_inicio
    FROM (SELECT DISTINCT turno, codigo_municipio, nome_cargo, loaded_on AS valid_from FROM daily)
    JOIN daily USING (turno, codigo_municipio, nome_cargo)
    WHERE loaded_on <= valid_from
    GROUP BY turno, codigo_municipio, nome_cargo, valid_from, numero_candidato
    QUALIFY 1 = row_number() OVER (
        PARTITION BY turno, codigo_municipio, nome_cargo, valid_from
        ORDER BY votos_inicio DESC, numero_candidato
    )
), spells AS (
    SELECT * FROM leaders
    QUALIFY numero_candidato IS DISTINCT FROM lag(numero_candidato) OVER (
        PARTITION BY turno, codigo_municipio, nome_cargo ORDER BY valid_from
    )
)
SELECT
    turno, codigo_municipio, nome_cargo, valid_from,
    lead(valid_from) OVER (PARTITION BY turno, codigo_municipio, nome_cargo ORDER BY valid_from)
        AS valid_to,
    numero_candidato, votos_inicio
FROM spells
