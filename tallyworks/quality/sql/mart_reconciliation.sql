-- uses: staging_build, national_results, state_results, municipal_results
WITH votes (table_name, turno, nome_cargo, uf, in_fact, in_mart) AS (
    SELECT 'national', turno, nome_cargo, NULL, quantidade_votos, 0
    FROM staging_build WHERE codigo_cargo = 1
    UNION ALL SELECT 'state', turno, nome_cargo, uf, quantidade_votos, 0
    FROM staging_build WHERE codigo_cargo IN (1, 3)
    UNION ALL SELECT 'municipal', turno, nome_cargo, uf, quantidade_votos, 0 FROM staging_build
    UNION ALL SELECT unnest(['raw', 'staging']), turno, nome_cargo, uf,
        quantidade_votos, quantidade_votos
    FROM staging_build
    UNION ALL SELECT 'national', turno, 'Presidente', NULL, 0, total_votos FROM national_results
    UNION ALL SELECT 'state', turno, nome_cargo, uf, 0, total_votos_estado FROM state_results
    UNION ALL SELECT 'municipal', turno, nome_cargo, uf, 0, total_votos_municipio
    FROM municipal_results
)
SELECT
    table_name, turno, nome_cargo, uf,
    sum(in_fact)::BIGINT AS fact_votes,
    sum(in_mart)::BIGINT AS mart_votes,
    fact_votes = mart_votes AS agrees
FROM votes
GROUP BY table_name, turno, nome_cargo, uf
