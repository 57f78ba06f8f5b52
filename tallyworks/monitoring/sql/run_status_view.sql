SELECT
    id, dag_id, task_id, execution_date, status, records_processed,
    (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_seconds,
    error_message
FROM run_log
ORDER BY execution_date DESC NULLS FIRST, id DESC
LIMIT 100
