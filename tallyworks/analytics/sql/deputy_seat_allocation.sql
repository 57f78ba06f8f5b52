-- uses: staged_rows
WITH parties AS (
    SELECT
        uf, left(numero_candidato::VARCHAR, 2)::INTEGER AS partido,
        sum(quantidade_votos)::BIGINT AS total_votos
    FROM staged_rows
    WHERE turno = 1 AND codigo_cargo = 6
        AND numero_candidato >= 10 AND numero_candidato NOT IN (95, 96)
    GROUP BY ALL
), claims AS (
    -- Every divisor up to 20 divides 232792560, so these quotients are exact.
    SELECT *, row_number() OVER (
        PARTITION BY uf
        ORDER BY total_votos::HUGEINT * (232792560 // divisor) DESC, total_votos DESC, partido
    ) AS claim
    FROM (SELECT *, unnest(range(1, 21)) AS divisor FROM parties)
)
SELECT uf, partido, total_votos, (count(*) FILTER (claim <= 20))::INTEGER AS seats
FROM claims
GROUP BY ALL
