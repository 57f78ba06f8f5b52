-- uses: staging_build
WITH RECURSIVE members AS (
    SELECT DISTINCT codigo_municipio, uf, zona FROM staging_build WHERE codigo_municipio IS NOT NULL
), links AS (
    SELECT DISTINCT one.codigo_municipio AS reached, other.codigo_municipio AS neighbour
    FROM members AS one JOIN members AS other USING (uf, zona)
), reach (origin, reached) AS (
    SELECT codigo_municipio, codigo_municipio FROM members
    UNION
    SELECT origin, neighbour FROM reach JOIN links USING (reached)
)
SELECT
    origin AS codigo_municipio,
    min(reached) AS area_id,
    count(DISTINCT reached) AS area_municipios,
    count(DISTINCT (uf, zona)) FILTER (zona IS NOT NULL) AS area_zonas
FROM reach JOIN members ON members.codigo_municipio = reached
GROUP BY origin
