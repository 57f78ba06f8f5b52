-- uses: staging_build, fact_build, national_results, state_results, municipal_results
WITH written (table_name, turno, votes, ranking) AS (
    SELECT 'staging', turno, quantidade_votos, NULL::BIGINT FROM staging_build
    UNION ALL SELECT 'fact', turno, quantidade_votos, ranking_municipio FROM fact_build
    UNION ALL SELECT 'national', turno, total_votos, ranking_nacional FROM national_results
    UNION ALL SELECT 'state', turno, total_votos_estado, ranking_no_estado FROM state_results
    UNION ALL
    SELECT 'municipal', turno, total_votos_municipio, ranking_no_municipio FROM municipal_results
)
SELECT
    table_name, turno,
    count(*) AS row_count, sum(votes)::BIGINT AS total_votos, max(ranking) AS max_ranking
FROM written
GROUP BY ALL
