-- uses: vote_upsert
SELECT
    nr_turno AS turno,
    nr_votavel AS numero_candidato,
    CASE nr_votavel WHEN 95 THEN 'Branco' WHEN 96 THEN 'Nulo' ELSE 'Nominal' END AS tipo_voto,
    sum(qt_votos)::BIGINT AS total_votos,
    ((20000 * sum(qt_votos) // sum(sum(qt_votos)) OVER contest + 1) // 2) / 100 AS percentual,
    row_number() OVER (contest ORDER BY sum(qt_votos) DESC, nr_votavel) AS ranking
FROM vote_upsert
WHERE cd_cargo = 1 AND qt_votos > 0 AND sg_uf IS NOT NULL AND nm_municipio IS NOT NULL
GROUP BY nr_turno, nr_votavel
WINDOW contest AS (PARTITION BY nr_turno)
