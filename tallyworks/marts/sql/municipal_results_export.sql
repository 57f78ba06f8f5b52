-- uses: municipal_results
SELECT
    row_number() OVER (
        ORDER BY turno, uf, nome_municipio, nome_cargo, ranking_no_municipio, codigo_municipio
    ) AS line_number,
    turno, uf, nome_municipio, codigo_municipio, nome_cargo, ranking_no_municipio,
    numero_candidato, nome_candidato,
    total_votos_municipio, percentual_no_municipio, vencedor_municipio
FROM municipal_results
