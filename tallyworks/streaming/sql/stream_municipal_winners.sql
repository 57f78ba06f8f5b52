WITH current_versions AS (
    SELECT * FROM (FROM raw_votes UNION ALL FROM incoming_votes)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY
            nr_turno, cd_eleicao, upper(trim(sg_uf, ' ')), cd_municipio, nu_zona, nu_secao,
            cd_cargo, nr_votavel
        ORDER BY created_at DESC, qt_votos DESC, nm_municipio
    )
), totals AS (
    SELECT
        nr_turno AS turno,
        cd_municipio AS codigo_municipio,
        CASE cd_cargo WHEN 1 THEN 'Presidente' WHEN 3 THEN 'Governador' ELSE 'Senador' END
            AS nome_cargo,
        nr_votavel,
        sum(qt_votos)::BIGINT AS votes
    FROM current_versions
    WHERE qt_votos > 0 AND cd_cargo IN (1, 3, 5) AND sg_uf IS NOT NULL AND nm_municipio IS NOT NULL
        AND nr_turno IS NOT NULL AND cd_municipio IS NOT NULL AND nr_votavel IS NOT NULL
    GROUP BY ALL
)
SELECT
    turno, codigo_municipio, nome_cargo,
    first(nr_votavel ORDER BY votes DESC, nr_votavel) AS numero_candidato,
    max(votes) AS votos_lider,
    sum(votes)::BIGINT AS total_votos,
    numero_candidato NOT IN (95, 96) AS vencedor
FROM totals
GROUP BY turno, codigo_municipio, nome_cargo
