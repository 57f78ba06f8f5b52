-- uses: state_results
SELECT uf, ranking_no_estado, nome_candidato, total_votos_estado, percentual_no_estado
FROM state_results
WHERE nome_cargo = 'Presidente' AND turno = 2
ORDER BY uf, ranking_no_estado
