-- uses: counted_tallies, voter_register
WITH votes AS (FROM counted_tallies WHERE codigo_cargo = 1 AND codigo_municipio IS NOT NULL),
figures AS (
    SELECT
        turno, codigo_municipio,
        (SELECT count(*) FROM voter_register r WHERE r.codigo_municipio = m.codigo_municipio)
            AS secoes,
        (
            SELECT count(DISTINCT (zona, secao)) FROM votes v NATURAL JOIN voter_register
            WHERE v.codigo_municipio = m.codigo_municipio AND v.turno = m.turno
        ) AS secoes_apuradas,
        (SELECT sum(aptos) FROM voter_register r WHERE r.codigo_municipio = m.codigo_municipio)
            ::BIGINT AS aptos,
        (
            SELECT coalesce(sum(votos), 0) FROM votes v
            WHERE v.codigo_municipio = m.codigo_municipio AND v.turno = m.turno
        )::BIGINT AS comparecimento
    FROM (
        SELECT unnest([1, 2]) AS turno, codigo_municipio
        FROM (SELECT codigo_municipio FROM votes UNION SELECT codigo_municipio FROM voter_register)
    ) m
)
SELECT
    *,
    aptos - comparecimento AS abstencoes,
    comparecimento / nullif(aptos, 0) AS taxa_comparecimento,
    abstencoes / nullif(aptos, 0) AS taxa_abstencao
FROM figures
