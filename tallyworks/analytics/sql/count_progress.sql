-- uses: staging_build
WITH hourly AS (
    SELECT
        turno, date_trunc('hour', created_at) AS hora, numero_candidato,
        sum(quantidade_votos) AS votes
    FROM staging_build
    WHERE codigo_cargo = 1 AND numero_candidato NOT IN (95, 96)
        AND turno IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
), running AS (
    SELECT
        turno, hora, numero_candidato,
        coalesce(votes, 0)::BIGINT AS votos_hora,
        (sum(votos_hora) OVER (PARTITION BY turno, numero_candidato ORDER BY hora))::BIGINT
            AS votos_acumulados
    FROM (SELECT DISTINCT turno, hora FROM hourly)
    JOIN (SELECT DISTINCT turno, numero_candidato FROM hourly) USING (turno)
    LEFT JOIN hourly USING (turno, hora, numero_candidato)
)
SELECT
    *,
    100 * votos_acumulados / sum(votos_acumulados) OVER moment AS percentual,
    100 * sum(votos_acumulados) OVER moment / sum(votos_hora) OVER (PARTITION BY turno)
        AS percentual_apurado,
    row_number() OVER (moment ORDER BY votos_acumulados DESC, numero_candidato) = 1 AS leads
FROM running
WINDOW moment AS (PARTITION BY turno, hora)
