SELECT
    dag_id, execution_date, task_id, id AS last_id, status, records_processed,
    count(*) OVER task AS events,
    count(*) FILTER (status = 'failed') OVER task AS failures
FROM (SELECT * REPLACE (lower(trim(status, ' ')) AS status) FROM run_log)
WHERE dag_id IS NOT NULL AND execution_date IS NOT NULL AND task_id IS NOT NULL
WINDOW task AS (PARTITION BY dag_id, execution_date, task_id)
QUALIFY row_number() OVER (task ORDER BY start_time DESC, end_time DESC, id DESC) = 1
