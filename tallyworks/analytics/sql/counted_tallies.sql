-- uses: latest_votes
SELECT
    nr_turno AS turno, CASE WHEN cd_cargo <> 1 THEN sg_uf END AS uf,
    cd_municipio AS codigo_municipio, nu_zona AS zona, nu_secao AS secao, cd_cargo AS codigo_cargo,
    CASE cd_cargo WHEN 1 THEN 'Presidente' WHEN 3 THEN 'Governador' WHEN 5 THEN 'Senador' END
        AS nome_cargo,
    nr_votavel AS numero, qt_votos AS votos
FROM latest_votes
WHERE qt_votos > 0 AND sg_uf IS NOT NULL AND nm_municipio IS NOT NULL
    AND nr_turno IN (1, 2) AND cd_cargo IN (1, 3, 5, 6, 7)
