WITH entries AS (
    SELECT
        task_id,
        date_trunc('week', execution_date)::DATE AS week_start,
        lower(trim(status, ' ')) AS outcome,
        (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration
    FROM run_log
    WHERE task_id IS NOT NULL AND execution_date IS NOT NULL
)
SELECT
    task_id, week_start,
    count(*) AS entries,
    count(*) FILTER (outcome = 'success') AS successes,
    count(*) FILTER (outcome = 'failed') AS failures,
    failures / nullif(successes + failures, 0) AS failure_rate,
    median(duration) FILTER (outcome = 'success' AND duration >= 0) AS median_seconds,
    max(duration) FILTER (outcome = 'success' AND duration >= 0) AS max_seconds
FROM entries
GROUP BY task_id, week_start
