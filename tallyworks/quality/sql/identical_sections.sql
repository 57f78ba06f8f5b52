-- uses: staged_rows
WITH results AS (
    SELECT
        turno, codigo_municipio, zona, secao,
        list_sort(list(DISTINCT [codigo_cargo, numero_candidato, quantidade_votos])) AS counts
    FROM staged_rows
    WHERE COLUMNS(['turno', 'codigo_municipio', 'zona', 'secao']) IS NOT NULL
        AND codigo_cargo IN (1, 3, 5, 6, 7)
    GROUP BY turno, codigo_municipio, zona, secao
)
SELECT
    turno, codigo_municipio, zona, secao,
    len(counts) AS options,
    list_sum([tally[3] FOR tally IN counts])::BIGINT AS total_votos,
    count(*) OVER alike AS sections_alike,
    first_value(codigo_municipio) OVER ordered AS first_codigo_municipio,
    first_value(zona) OVER ordered AS first_zona,
    first_value(secao) OVER ordered AS first_secao
FROM results
WINDOW
    alike AS (PARTITION BY turno, counts),
    ordered AS (PARTITION BY turno, counts ORDER BY codigo_municipio, zona, secao)
QUALIFY sections_alike > 1
