-- uses: staging_build
SELECT *, concat_ws(
    ',',
    if(turno IS NULL, 'turno_null', NULL),
    if(turno NOT IN (1, 2), 'turno_invalid', NULL),
    if(codigo_municipio IS NULL, 'municipio_null', NULL),
    if(numero_candidato IS NULL, 'candidato_null', NULL)
) AS failed_checks
FROM staging_build
WHERE failed_checks <> ''
