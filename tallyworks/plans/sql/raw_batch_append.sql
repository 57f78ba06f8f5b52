SELECT
    nr_turno,
    created_at::DATE AS load_date,
    count(*) FILTER (was_stored) AS rows_before,
    count(*) AS rows_after,
    sum(qt_votos)::BIGINT AS votes_after
FROM (SELECT *, true AS was_stored FROM raw_votes UNION ALL SELECT *, false FROM incoming_votes)
GROUP BY ALL
