-- The staged rows of every office, before the office list is applied.
SELECT
    nr_turno AS turno,
    cd_eleicao AS codigo_eleicao,
    upper(trim(sg_uf, ' ')) AS uf,
    cd_municipio AS codigo_municipio,
    trim(nm_municipio, ' ') AS nome_municipio,
    nu_zona AS zona,
    nu_secao AS secao,
    cd_cargo AS codigo_cargo,
    trim(ds_cargo_pergunta, ' ') AS cargo,
    nr_votavel AS numero_candidato,
    trim(nm_votavel, ' ') AS nome_candidato,
    qt_votos AS quantidade_votos,
    created_at,
    coalesce(kinds.label, 'Nominal') AS tipo_voto,
    coalesce(offices.label, 'Outro') AS nome_cargo
FROM raw_votes
LEFT JOIN (VALUES (95, 'Branco'), (96, 'Nulo')) AS kinds (nr_votavel, label) USING (nr_votavel)
LEFT JOIN (VALUES (1, 'Presidente'), (3, 'Governador'), (5, 'Senador'))
    AS offices (cd_cargo, label) USING (cd_cargo)
WHERE qt_votos > 0 AND sg_uf IS NOT NULL AND nm_municipio IS NOT NULL
