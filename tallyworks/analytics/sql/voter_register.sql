-- The entry of the voter register that counts for each section.
SELECT
    cd_municipio AS codigo_municipio, nu_zona AS zona, nu_secao AS secao,
    upper(trim(sg_uf, ' ')) AS state, qt_aptos AS aptos
FROM section_electorate
WHERE qt_aptos >= 0 AND COLUMNS(['cd_municipio', 'nu_zona', 'nu_secao']) IS NOT NULL
QUALIFY entry_id = max(entry_id) OVER (PARTITION BY cd_municipio, nu_zona, nu_secao)
