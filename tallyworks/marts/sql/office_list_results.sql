-- uses: staged_rows
SELECT
    turno, uf, codigo_cargo, numero_candidato, nome_cargo, tipo_voto,
    sum(quantidade_votos)::BIGINT AS total_votos,
    ((20000 * sum(quantidade_votos) // sum(sum(quantidade_votos)) OVER contest + 1) // 2) / 100
        AS percentual,
    row_number() OVER (contest ORDER BY sum(quantidade_votos) DESC, numero_candidato) AS ranking
FROM staged_rows
WHERE codigo_cargo IN (1, 3, 5, 6, 7)
GROUP BY turno, uf, codigo_cargo, numero_candidato, nome_cargo, tipo_voto
WINDOW contest AS (PARTITION BY turno, uf, codigo_cargo)
