-- uses: staging_build
WITH standings AS (
    SELECT
        turno, uf, codigo_municipio, nome_cargo, numero_candidato,
        sum(quantidade_votos)::BIGINT AS votes,
        100 * votes / sum(votes) OVER contest AS share,
        row_number() OVER (contest ORDER BY votes DESC, numero_candidato) = 1 AS leads
    FROM staging_build
    WHERE codigo_municipio IS NOT NULL AND numero_candidato NOT IN (95, 96)
    GROUP BY turno, uf, codigo_municipio, nome_cargo, numero_candidato
    WINDOW contest AS (PARTITION BY turno, uf, codigo_municipio, nome_cargo)
), opening AS (
    FROM standings WHERE turno = 1
), runoff AS (
    FROM standings SEMI JOIN opening USING (uf, codigo_municipio, nome_cargo) WHERE turno = 2
)
SELECT
    uf, codigo_municipio, nome_cargo, numero_candidato,
    coalesce(opening.votes, 0) AS votos_1, runoff.votes AS votos_2,
    coalesce(opening.share, 0) AS percentual_1, runoff.share AS percentual_2,
    percentual_2 - percentual_1 AS swing,
    runoff.leads AND opening.leads IS NOT true AS flipped
FROM runoff LEFT JOIN opening USING (uf, codigo_municipio, nome_cargo, numero_candidato)
