WITH states AS (
    SELECT
        'lote_' || coalesce(upper(trim(sg_uf, ' ')), '??') AS dag_id,
        count(qt_votos) AS counted,
        count(*) AS delivered
    FROM incoming_votes
    GROUP BY ALL
)
SELECT
    (SELECT coalesce(max(id), 0) FROM run_log) + row_number() OVER (ORDER BY dag_id) AS id,
    dag_id,
    'load' AS task_id,
    if(counted < delivered, 'failed', 'success') AS status,
    counted::INTEGER AS records_processed,
    if(counted < delivered, 'missing votes', NULL) AS error_message
FROM states
