-- uses: staging_build, fact_build, national_results, state_results, municipal_results
WITH nulls AS (
    SELECT 'raw', * FROM (
        SELECT count(*) - count(qt_votos) AS qt_votos FROM raw_votes
    ) UNPIVOT (failing FOR name IN (*))
    UNION ALL SELECT 'staging', * FROM (
        SELECT count(*) - count(COLUMNS([
            'turno', 'uf', 'nome_municipio', 'codigo_cargo', 'numero_candidato',
            'quantidade_votos', 'tipo_voto'
        ])) FROM staging_build
    ) UNPIVOT (failing FOR name IN (*))
    UNION ALL SELECT 'fact', * FROM (
        SELECT count(*) - count(COLUMNS([
            'turno', 'uf', 'codigo_municipio', 'nome_cargo', 'quantidade_votos',
            'percentual_votos_municipio', 'ranking_municipio'
        ])) FROM fact_build
    ) UNPIVOT (failing FOR name IN (*))
    UNION ALL SELECT 'national', * FROM (
        SELECT count(*) - count(COLUMNS([
            'turno', 'ranking_nacional', 'total_votos', 'percentual_nacional'
        ])) FROM national_results
    ) UNPIVOT (failing FOR name IN (*))
    UNION ALL SELECT 'state', * FROM (
        SELECT count(*) - count(COLUMNS([
            'uf', 'nome_cargo', 'total_votos_estado', 'percentual_no_estado'
        ])) FROM state_results
    ) UNPIVOT (failing FOR name IN (*))
    UNION ALL SELECT 'municipal', * FROM (
        SELECT count(*) - count(COLUMNS([
            'codigo_municipio', 'nome_municipio', 'total_votos_municipio', 'vencedor_municipio'
        ])) FROM municipal_results
    ) UNPIVOT (failing FOR name IN (*))
), strangers AS (
    SELECT 'staging', 'turno', count(*) FROM staging_build WHERE turno NOT IN (1, 2)
    UNION ALL SELECT 'fact', 'turno', count(*) FROM fact_build WHERE turno NOT IN (1, 2)
    UNION ALL SELECT 'national', 'turno', count(*) FROM national_results WHERE turno NOT IN (1, 2)
    UNION ALL SELECT 'staging', 'codigo_cargo', count(*) FROM staging_build
    WHERE codigo_cargo NOT IN (1, 3, 5)
    UNION ALL SELECT 'staging', 'tipo_voto', count(*) FROM staging_build
    WHERE tipo_voto NOT IN ('Nominal', 'Branco', 'Nulo')
    UNION ALL SELECT 'fact', 'nome_cargo', count(*) FROM fact_build
    WHERE nome_cargo NOT IN ('Presidente', 'Governador', 'Senador')
    UNION ALL SELECT 'state', 'nome_cargo', count(*) FROM state_results
    WHERE nome_cargo NOT IN ('Presidente', 'Governador')
    UNION ALL SELECT 'municipal', 'vencedor_municipio', count(*) FROM municipal_results
    WHERE vencedor_municipio NOT IN (true, false)
), checks (table_name, column_name, failing_rows, check_name) AS (
    SELECT *, 'not_null' FROM nulls UNION ALL SELECT *, 'accepted_values' FROM strangers
)
SELECT table_name, column_name, check_name, failing_rows, failing_rows = 0 AS passed FROM checks
