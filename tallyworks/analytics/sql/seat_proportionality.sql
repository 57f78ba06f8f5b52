-- uses: deputy_seat_allocation
WITH shares AS (
    SELECT *, total_votos / sum(total_votos) OVER (PARTITION BY uf) AS vote_share
    FROM deputy_seat_allocation
)
SELECT
    uf,
    count(*) AS parties,
    count(*) FILTER (seats > 0) AS parties_with_seats,
    1 / sum(vote_share ** 2) AS effective_parties_by_votes,
    400 / sum(seats * seats) AS effective_parties_by_seats,
    sqrt(sum((100 * vote_share - 5 * seats) ** 2) / 2) AS disproportionality,
    sum(if(seats = 0, total_votos, 0))::BIGINT AS unrepresented_votes
FROM shares
GROUP BY uf
