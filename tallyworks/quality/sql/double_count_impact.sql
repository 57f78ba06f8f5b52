-- uses: staging_build
WITH counts AS (
    SELECT
        turno, codigo_eleicao, uf, codigo_municipio, zona, secao, nome_cargo, numero_candidato,
        list(quantidade_votos ORDER BY created_at DESC, quantidade_votos DESC) AS versions
    FROM staging_build
    GROUP BY ALL
)
SELECT
    turno, uf, nome_cargo, numero_candidato,
    count(*) AS tallies,
    count(*) FILTER (len(versions) > 1) AS repeated_tallies,
    count(*) FILTER (list_unique(versions) > 1) AS conflicting_tallies,
    sum(list_sum(versions))::BIGINT AS votes_loaded,
    sum(versions[1])::BIGINT AS votes_current,
    votes_loaded - votes_current AS excess_votes
FROM counts
GROUP BY turno, uf, nome_cargo, numero_candidato
