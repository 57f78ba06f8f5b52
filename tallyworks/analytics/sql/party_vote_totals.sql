-- uses: staged_rows
SELECT
    uf,
    codigo_municipio AS cd_municipio,
    left(numero_candidato::VARCHAR, 2)::INTEGER AS partido,
    sum(if(codigo_cargo = 1, quantidade_votos, 0))::BIGINT AS votos_presidente,
    sum(if(codigo_cargo = 3, quantidade_votos, 0))::BIGINT AS votos_governador,
    sum(if(codigo_cargo = 5, quantidade_votos, 0))::BIGINT AS votos_senador,
    sum(if(codigo_cargo = 6, quantidade_votos, 0))::BIGINT AS votos_deputado_federal,
    sum(if(codigo_cargo = 7, quantidade_votos, 0))::BIGINT AS votos_deputado_estadual
FROM staged_rows
WHERE turno = 1 AND codigo_cargo IN (1, 3, 5, 6, 7)
    AND numero_candidato >= 10 AND numero_candidato NOT IN (95, 96)
GROUP BY ALL
