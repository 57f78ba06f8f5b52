WITH numbers AS (
    SELECT * FROM (
        SELECT COLUMNS('^(nr|cd|nu|qt)_')::BIGINT FROM raw_votes
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
), texts AS (
    SELECT * FROM (
        SELECT COLUMNS('^(sg|nm|ds)_') FROM raw_votes
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
)
SELECT
    column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count, min(cell) AS min_value, max(cell) AS max_value,
    NULL::INTEGER AS max_length, NULL::BIGINT AS padded_count
FROM numbers GROUP BY column_name
UNION ALL
SELECT
    column_name, count(*), count(*) - count(cell), count(DISTINCT cell), NULL, NULL,
    max(length(cell))::INTEGER, count(*) FILTER (cell <> trim(cell, ' '))
FROM texts GROUP BY column_name
UNION ALL
SELECT
    'created_at', count(*), count(*) - count(created_at), count(DISTINCT created_at),
    NULL, NULL, NULL, NULL
FROM raw_votes
