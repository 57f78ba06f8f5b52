WITH loads AS (
    SELECT dag_id, execution_date, arg_max(records_processed, id) AS records_processed
    FROM run_log
    WHERE task_id = 'load' AND lower(trim(status, ' ')) = 'success'
        AND dag_id IS NOT NULL AND execution_date IS NOT NULL AND records_processed IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, avg(records_processed) OVER (
        PARTITION BY dag_id ORDER BY execution_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
    ) AS baseline
    FROM loads
)
SELECT *, if(records_processed < baseline, 'low', 'high') AS alert
FROM compared
WHERE baseline > 0 AND (records_processed <= baseline / 2 OR records_processed >= baseline * 2)
