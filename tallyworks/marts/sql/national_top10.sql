-- uses: national_results
SELECT ranking_nacional, nome_candidato, total_votos, percentual_nacional
FROM national_results
WHERE turno = 2 AND tipo_voto = 'Nominal'
ORDER BY ranking_nacional
LIMIT 10
