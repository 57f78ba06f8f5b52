WITH marked AS (
    SELECT
        time_bucket(INTERVAL 15 MINUTE, created_at) AS window_start,
        upper(trim(sg_uf, ' ')) AS uf,
        qt_votos,
        sg_uf IS NULL OR nm_municipio IS NULL OR cd_cargo IS NULL OR coalesce(qt_votos, 0) <= 0
            AS bad
    FROM raw_votes
    WHERE created_at IS NOT NULL
)
SELECT
    window_start, uf,
    count(*) AS row_count,
    count(*) FILTER (bad) AS bad_rows,
    sum(if(bad, 0, qt_votos))::BIGINT AS total_votos,
    100 * bad_rows > row_count AS alert
FROM marked
GROUP BY window_start, uf
