-- uses: counted_tallies, voter_register
SELECT
    turno, codigo_municipio, zona, secao, codigo_cargo,
    sum(votos)::BIGINT AS total_votos,
    aptos,
    total_votos - aptos AS excess,
    if(aptos IS NULL, 'unregistered', 'excess_votes') AS finding
FROM counted_tallies LEFT JOIN voter_register USING (codigo_municipio, zona, secao)
WHERE codigo_municipio IS NOT NULL AND zona IS NOT NULL AND secao IS NOT NULL
GROUP BY turno, codigo_municipio, zona, secao, codigo_cargo, aptos
HAVING aptos IS NULL OR sum(votos) > aptos
