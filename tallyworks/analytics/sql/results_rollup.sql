-- uses: staging_build
WITH totals AS (
    SELECT
        CASE grouping(uf, codigo_municipio, zona)
            WHEN 0 THEN 'zone' WHEN 1 THEN 'municipality' WHEN 3 THEN 'state' ELSE 'nation'
        END AS level,
        turno, uf, codigo_municipio, zona, numero_candidato,
        sum(quantidade_votos)::BIGINT AS total_votos
    FROM staging_build
    WHERE codigo_cargo = 1
    GROUP BY turno, numero_candidato, ROLLUP (uf, codigo_municipio, zona)
)
SELECT
    *,
    ((20000::HUGEINT * total_votos // sum(total_votos) OVER contest + 1) // 2) / 100 AS percentual,
    row_number() OVER (contest ORDER BY total_votos DESC, numero_candidato) AS ranking
FROM totals
WINDOW contest AS (PARTITION BY level, turno, uf, codigo_municipio, zona)
