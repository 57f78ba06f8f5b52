-- uses: counted_tallies, voter_register
WITH races AS (
    SELECT
        turno, nome_cargo, uf,
        first(numero ORDER BY total DESC, numero) AS numero_primeiro,
        sum(total)::BIGINT AS votos_validos,
        max(total) AS votos_primeiro,
        coalesce(list(total ORDER BY total DESC)[2], 0) AS votos_segundo
    FROM (
        SELECT turno, nome_cargo, uf, numero, sum(votos)::BIGINT AS total
        FROM counted_tallies WHERE codigo_cargo <= 5 AND numero NOT IN (95, 96) GROUP BY ALL
    )
    GROUP BY ALL
),
zones AS (
    SELECT turno, nome_cargo, uf, codigo_municipio, zona, list_distinct(list(secao)) AS named
    FROM counted_tallies GROUP BY ALL
),
sections AS (
    SELECT
        races.*, aptos,
        aptos IS NOT NULL AND (len(named) = 0 OR list_contains(named, secao)) IS NOT TRUE AS pending
    FROM races
    LEFT JOIN voter_register r ON races.nome_cargo = 'Presidente' OR r.state = races.uf
    LEFT JOIN zones z ON z.turno = races.turno AND z.nome_cargo = races.nome_cargo
        AND z.uf IS NOT DISTINCT FROM races.uf
        AND z.codigo_municipio = r.codigo_municipio AND z.zona = r.zona
),
figures AS (
    SELECT
        * EXCLUDE (aptos, pending),
        count(aptos) AS secoes,
        count(*) FILTER (pending) AS secoes_pendentes,
        coalesce(sum(aptos) FILTER (pending), 0)::BIGINT AS aptos_pendentes
    FROM sections GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN nome_cargo = 'Senador' OR turno = 2
            THEN if(votos_primeiro - votos_segundo > aptos_pendentes, 'elected', 'open')
        WHEN 2 * votos_primeiro > votos_validos + aptos_pendentes THEN 'elected'
        WHEN 2 * votos_primeiro + aptos_pendentes <= votos_validos THEN 'runoff'
        ELSE 'open'
    END AS outcome
FROM figures
