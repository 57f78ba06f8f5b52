-- uses: staged_rows
WITH places AS (
    SELECT
        uf, codigo_cargo, numero_candidato, codigo_municipio,
        sum(quantidade_votos) AS votes,
        sum(votes) OVER candidate AS total,
        sum(votes) OVER (candidate ORDER BY votes DESC, codigo_municipio) - votes AS earlier
    FROM staged_rows
    WHERE turno = 1 AND codigo_cargo IN (6, 7)
        AND numero_candidato >= 100 AND codigo_municipio IS NOT NULL
    GROUP BY uf, codigo_cargo, numero_candidato, codigo_municipio
    WINDOW candidate AS (PARTITION BY uf, codigo_cargo, numero_candidato)
)
SELECT
    uf, codigo_cargo AS cd_cargo, numero_candidato AS nr_votavel,
    sum(votes)::BIGINT AS total_votos,
    count(*) AS municipios,
    sum((votes / total) ** 2) AS concentration,
    count(*) FILTER (2 * earlier < total) AS municipios_metade,
    arg_min(codigo_municipio, earlier) AS principal_municipio
FROM places
GROUP BY ALL
