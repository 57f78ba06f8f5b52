-- uses: staging_build
WITH totals AS (
    SELECT
        turno, nome_cargo, if(codigo_cargo = 1, NULL, uf) AS state, numero_candidato,
        sum(quantidade_votos)::BIGINT AS votes
    FROM staging_build
    WHERE turno IN (1, 2) AND numero_candidato NOT IN (95, 96)
    GROUP BY ALL
), races AS (
    SELECT
        turno, nome_cargo, state AS uf,
        sum(votes)::BIGINT AS votos_validos,
        list(numero_candidato ORDER BY votes DESC, numero_candidato) AS numbers,
        list(votes ORDER BY votes DESC) AS counts
    FROM totals
    GROUP BY ALL
)
SELECT
    turno, nome_cargo, uf, votos_validos,
    numbers[1] AS numero_primeiro, counts[1] AS votos_primeiro,
    numbers[2] AS numero_segundo, counts[2] AS votos_segundo,
    100 * counts[1] / votos_validos AS percentual_validos,
    if(nome_cargo = 'Senador' OR turno = 2 OR 2 * counts[1] > votos_validos, 'elected', 'runoff')
        AS outcome
FROM races
