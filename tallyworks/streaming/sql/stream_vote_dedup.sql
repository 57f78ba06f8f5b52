SELECT DISTINCT
    nr_turno, cd_eleicao, upper(trim(sg_uf, ' ')) AS sg_uf, cd_municipio, nu_zona, nu_secao,
    cd_cargo, nr_votavel, qt_votos
FROM raw_votes
WHERE qt_votos > 0
