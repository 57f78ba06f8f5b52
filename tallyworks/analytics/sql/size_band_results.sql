-- uses: staging_build
WITH votes AS (
    SELECT * FROM staging_build
    WHERE codigo_cargo = 1
        AND turno IS NOT NULL AND codigo_municipio IS NOT NULL AND numero_candidato IS NOT NULL
), places AS (
    SELECT
        turno, codigo_municipio,
        sum(quantidade_votos)::BIGINT AS size,
        (10 * (row_number() OVER (PARTITION BY turno ORDER BY size, codigo_municipio) - 1)
            // count(*) OVER (PARTITION BY turno) + 1)::INTEGER AS band
    FROM votes
    GROUP BY turno, codigo_municipio
), bands AS (
    SELECT
        turno, band, count(*) AS municipios,
        min(size) AS min_size, max(size) AS max_size, sum(size) AS band_votes
    FROM places
    GROUP BY ALL
)
SELECT
    turno, band, numero_candidato, municipios, min_size, max_size,
    sum(quantidade_votos)::BIGINT AS total_votos,
    100 * sum(quantidade_votos) / max(band_votes) AS percentual
FROM votes JOIN places USING (turno, codigo_municipio) JOIN bands USING (turno, band)
GROUP BY ALL
