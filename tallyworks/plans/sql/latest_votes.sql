SELECT *, count(*) OVER tally AS versions
FROM (SELECT * REPLACE (upper(trim(sg_uf, ' ')) AS sg_uf) FROM raw_votes)
WINDOW tally AS (
    PARTITION BY nr_turno, cd_eleicao, sg_uf, cd_municipio, nu_zona, nu_secao, cd_cargo, nr_votavel
)
QUALIFY 1 = row_number() OVER (
    tally ORDER BY created_at DESC, qt_votos DESC, nm_municipio, ds_cargo_pergunta, nm_votavel
)
