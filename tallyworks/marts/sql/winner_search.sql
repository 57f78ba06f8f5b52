-- uses: municipal_results
SELECT
    turno, codigo_municipio, nome_cargo, uf, nome_municipio, nome_candidato, total_votos_municipio
FROM municipal_results
WHERE vencedor_municipio AND contains(nome_candidato, 'TOLUMBR')
