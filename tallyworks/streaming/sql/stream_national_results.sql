-- uses: national_results
SELECT * EXCLUDE (municipios_com_votos, estados_com_votos) FROM national_results
