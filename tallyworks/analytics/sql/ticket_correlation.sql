-- uses: staging_build
WITH shares AS (
    SELECT
        uf, codigo_municipio, zona, secao, codigo_cargo, numero_candidato,
        sum(quantidade_votos) / sum(sum(quantidade_votos)) OVER (
            PARTITION BY uf, codigo_municipio, zona, secao, codigo_cargo
        ) AS share
    FROM staging_build
    WHERE turno = 1 AND codigo_cargo IN (1, 3) AND numero_candidato NOT IN (95, 96)
        AND codigo_municipio IS NOT NULL AND zona IS NOT NULL AND secao IS NOT NULL
    GROUP BY uf, codigo_municipio, zona, secao, codigo_cargo, numero_candidato
    QUALIFY count(DISTINCT codigo_cargo) OVER (PARTITION BY uf, codigo_municipio, zona, secao) = 2
), filled AS (
    SELECT * REPLACE (coalesce(share, 0) AS share)
    FROM (SELECT DISTINCT uf, codigo_municipio, zona, secao FROM shares)
    JOIN (SELECT DISTINCT uf, codigo_cargo, numero_candidato FROM shares) USING (uf)
    LEFT JOIN shares USING (uf, codigo_municipio, zona, secao, codigo_cargo, numero_candidato)
)
SELECT
    uf,
    p.numero_candidato AS numero_presidente,
    g.numero_candidato AS numero_governador,
    count(*) AS sections,
    if(min(p.share) < max(p.share) AND min(g.share) < max(g.share), corr(p.share, g.share), NULL)
        AS correlation
FROM filled AS p JOIN filled AS g USING (uf, codigo_municipio, zona, secao)
WHERE p.codigo_cargo = 1 AND g.codigo_cargo = 3
GROUP BY ALL
