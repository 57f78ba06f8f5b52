-- uses: staged_rows, deputy_seat_allocation
WITH candidates AS (
    SELECT
        uf, left(numero_candidato::VARCHAR, 2)::INTEGER AS partido, numero_candidato,
        sum(quantidade_votos)::BIGINT AS votes
    FROM staged_rows
    WHERE turno = 1 AND codigo_cargo = 6 AND numero_candidato >= 100
    GROUP BY ALL
), lists AS (
    SELECT
        uf, partido, numero_candidato, votes AS total_votos,
        row_number() OVER (PARTITION BY uf, partido ORDER BY votes DESC, numero_candidato)
            AS list_position
    FROM candidates
), seats AS (
    SELECT uf, partido, seats, unnest(generate_series(1, seats)) AS list_position
    FROM deputy_seat_allocation
)
SELECT
    uf, partido, list_position::INTEGER AS list_position, numero_candidato, total_votos,
    seats AS party_seats
FROM seats LEFT JOIN lists USING (uf, partido, list_position)
