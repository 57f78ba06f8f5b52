WITH versions AS (
    SELECT * REPLACE (upper(trim(sg_uf, ' ')) AS sg_uf)
    FROM (SELECT *, false AS in_batch FROM raw_votes UNION ALL SELECT *, true FROM incoming_votes)
)
SELECT
    * EXCLUDE (in_batch),
    CASE
        WHEN bool_and(in_batch) OVER tally THEN 'inserted'
        WHEN in_batch THEN 'updated'
        ELSE 'kept'
    END AS action
FROM versions
WINDOW tally AS (
    PARTITION BY nr_turno, cd_eleicao, sg_uf, cd_municipio, nu_zona, nu_secao, cd_cargo, nr_votavel
)
QUALIFY 1 = row_number() OVER (
    tally
    ORDER BY created_at DESC, in_batch, qt_votos DESC, nm_municipio, ds_cargo_pergunta, nm_votavel
)
