-- uses: latest_votes, vote_upsert
WITH tallies AS (
    SELECT * EXCLUDE (versions), false AS merged FROM latest_votes
    UNION ALL SELECT * EXCLUDE (action), true FROM vote_upsert
), leaders AS (
    SELECT
        merged, nr_turno, cd_municipio, cd_cargo, nr_votavel,
        sum(qt_votos)::BIGINT AS votes,
        coalesce(nr_votavel, 0) NOT IN (95, 96) AS wins
    FROM tallies
    WHERE qt_votos > 0 AND cd_cargo IN (1, 3, 5) AND sg_uf IS NOT NULL AND nm_municipio IS NOT NULL
        AND nr_turno IS NOT NULL AND cd_municipio IS NOT NULL
    GROUP BY
        merged, nr_turno, cd_municipio, cd_cargo, nr_votavel,
        trim(nm_votavel, ' '), sg_uf, trim(nm_municipio, ' ')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY merged, nr_turno, cd_municipio, cd_cargo ORDER BY votes DESC, nr_votavel
    )
)
SELECT
    nr_turno AS turno,
    cd_municipio AS codigo_municipio,
    CASE cd_cargo WHEN 1 THEN 'Presidente' WHEN 3 THEN 'Governador' ELSE 'Senador' END
        AS nome_cargo,
    max(nr_votavel) FILTER (NOT merged) AS numero_antes,
    max(votes) FILTER (NOT merged) AS votos_antes,
    max(nr_votavel) FILTER (merged) AS numero_depois,
    max(votes) FILTER (merged) AS votos_depois
FROM leaders
WHERE wins
GROUP BY ALL
HAVING numero_antes IS DISTINCT FROM numero_depois
