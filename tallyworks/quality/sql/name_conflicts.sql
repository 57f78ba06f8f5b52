-- uses: staging_build
WITH mentions (entity, codigo_cargo, uf, code, name) AS (
    SELECT 'municipality', NULL, NULL, codigo_municipio, nome_municipio FROM staging_build
    UNION ALL
    SELECT
        'candidate', codigo_cargo, if(codigo_cargo = 1, NULL, uf), numero_candidato, nome_candidato
    FROM staging_build
), spellings AS (
    SELECT *, count(*) AS row_count
    FROM mentions
    WHERE code IS NOT NULL AND name IS NOT NULL
    GROUP BY ALL
)
SELECT *, first_value(name) OVER (same ORDER BY row_count DESC, name) AS preferred_name
FROM spellings
WINDOW same AS (PARTITION BY entity, codigo_cargo, uf, code)
QUALIFY count(*) OVER same > 1
