-- uses: staging_build
WITH expected AS (
    SELECT *, unnest([1, 2]) AS turno
    FROM (SELECT DISTINCT codigo_municipio, zona, secao FROM staging_build)
    WHERE COLUMNS(['codigo_municipio', 'zona', 'secao']) IS NOT NULL
), reported AS (
    SELECT codigo_municipio, zona, secao, turno, sum(quantidade_votos)::BIGINT AS votos_outro_turno
    FROM staging_build
    WHERE codigo_cargo = 1 AND turno IN (1, 2)
    GROUP BY ALL
)
SELECT *
FROM expected
ANTI JOIN reported USING (codigo_municipio, zona, secao, turno)
LEFT JOIN (SELECT * REPLACE (3 - turno AS turno) FROM reported)
    USING (codigo_municipio, zona, secao, turno)
