-- uses: staging_build
WITH filed AS (
    SELECT codigo_municipio, uf, count(*) AS row_count, sum(quantidade_votos)::BIGINT AS votos
    FROM staging_build
    GROUP BY ALL
), homes AS (
    SELECT codigo_municipio, first(uf ORDER BY row_count DESC, uf) AS home_uf
    FROM filed
    GROUP BY ALL
)
SELECT * FROM filed JOIN homes USING (codigo_municipio) WHERE uf <> home_uf
