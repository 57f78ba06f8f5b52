WITH outcomes AS (
    SELECT
        upper(trim(sg_uf, ' ')) AS uf,
        CASE
            WHEN qt_votos IS NULL THEN 'null_votes'
            WHEN qt_votos <= 0 THEN 'not_positive'
            WHEN sg_uf IS NULL OR nm_municipio IS NULL THEN 'missing_place'
            WHEN cd_cargo IS NULL THEN 'null_office'
            WHEN cd_cargo NOT IN (1, 3, 5) THEN 'other_office'
            ELSE 'staged'
        END AS outcome,
        count(*) AS row_count,
        coalesce(sum(qt_votos), 0)::BIGINT AS total_votos
    FROM raw_votes
    GROUP BY ALL
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY uf) AS row_share FROM outcomes
