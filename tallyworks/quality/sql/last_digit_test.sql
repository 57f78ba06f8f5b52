-- uses: staging_build
WITH observed AS (
    SELECT turno, uf, nome_cargo, list(quantidade_votos % 10) AS digits
    FROM staging_build
    WHERE turno IS NOT NULL AND secao IS NOT NULL
        AND tipo_voto = 'Nominal' AND quantidade_votos >= 50
    GROUP BY ALL
), counted AS (
    SELECT
        turno, uf, nome_cargo,
        len(digits) AS observations,
        [len([seen FOR seen IN digits IF seen = digit]) FOR digit IN range(10)] AS digit_counts
    FROM observed
)
SELECT
    *,
    list_sum([(n - observations / 10) ** 2 / (observations / 10) FOR n IN digit_counts])
        AS chi_square,
    observations >= 50 AND chi_square > 16.919 AS uneven
FROM counted
