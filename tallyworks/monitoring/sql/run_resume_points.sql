WITH steps AS (
    SELECT
        dag_id, execution_date,
        unnest(['download', 'load', 'staging', 'marts', 'checks']) AS task_id,
        unnest(range(5)) AS step
    FROM (SELECT DISTINCT dag_id, execution_date FROM run_log)
    WHERE dag_id IS NOT NULL AND execution_date IS NOT NULL
), tasks AS (
    SELECT
        dag_id, execution_date, task_id, step,
        count(*) FILTER (lower(trim(status, ' ')) = 'success') > 0 AS done,
        count(*) FILTER (lower(trim(status, ' ')) = 'failed') AS failures,
        first(lower(trim(status, ' ')) ORDER BY id DESC) AS last_status,
        first(error_message ORDER BY id DESC) AS last_error
    FROM steps LEFT JOIN run_log USING (dag_id, execution_date, task_id)
    GROUP BY ALL
)
SELECT
    dag_id, execution_date,
    task_id AS resume_task,
    (count(*) FILTER (done) OVER run)::INTEGER AS tasks_done,
    failures, last_status, last_error
FROM tasks
WINDOW run AS (PARTITION BY dag_id, execution_date)
QUALIFY step = min(step) FILTER (NOT done) OVER run
