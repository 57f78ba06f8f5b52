-- uses: municipal_results
SELECT
    turno, uf, nome_cargo, numero_candidato,
    count(*) AS municipios_vencidos,
    count(*) FILTER (percentual_no_municipio > 50) AS com_maioria,
    sum(total_votos_municipio)::BIGINT AS votos_nas_vitorias,
    first(codigo_municipio ORDER BY total_votos_municipio DESC, codigo_municipio) AS maior_vitoria
FROM municipal_results
WHERE vencedor_municipio AND codigo_municipio IS NOT NULL
GROUP BY ALL
