"""Declared schemas of the input tables and of the warehouse's main tables.

Column names are the Portuguese ones that analysts query: turno is the round, uf the state, cargo
the office, zona and secao the electoral zone and polling section, vencedor the winner.
"""

RAW_VOTES = """
    nr_turno int, cd_eleicao int, sg_uf string, cd_municipio bigint, nm_municipio string,
    nu_zona int, nu_secao int, cd_cargo int, ds_cargo_pergunta string,
    nr_votavel int, nm_votavel string, qt_votos int, created_at timestamp_ntz
"""

LOADED_VOTES = f"file_path string, {RAW_VOTES}"

TALLY_KEY = """
    nr_turno int, cd_eleicao int, sg_uf string, cd_municipio bigint, nu_zona int, nu_secao int,
    cd_cargo int, nr_votavel int
"""

VOTE_FILES = "file_path string, modified_at timestamp_ntz, content binary"

FILE_FORMAT = "encoding string, separator string, header array<string>"

# Reasons for rejecting a record at load time, in priority order. The first match is reported.
REJECTION_REASONS = ("too_many_fields", "missing_place", "bad_votes", "not_positive")

VOTE_ARCHIVES = (
    "archive_id bigint, archive_name string, fetched_at timestamp_ntz, content binary"
)

RUN_LOG = """
    id bigint, dag_id string, task_id string, execution_date timestamp_ntz, status string,
    records_processed int, start_time timestamp_ntz, end_time timestamp_ntz, error_message string
"""

SECTION_ELECTORATE = """
    entry_id bigint, sg_uf string, cd_municipio bigint, nu_zona int, nu_secao int, qt_aptos int
"""

STAGING = """
    turno int, codigo_eleicao int, uf string, codigo_municipio bigint, nome_municipio string,
    zona int, secao int, codigo_cargo int, cargo string,
    numero_candidato int, nome_candidato string, quantidade_votos int,
    created_at timestamp_ntz, tipo_voto string, nome_cargo string
"""

FACT = """
    turno int, uf string, codigo_municipio bigint, nome_municipio string, zona int, secao int,
    codigo_cargo int, nome_cargo string, numero_candidato int, nome_candidato string,
    tipo_voto string, quantidade_votos int, codigo_eleicao int,
    created_at timestamp_ntz, updated_at timestamp,
    percentual_votos_municipio double, ranking_municipio bigint
"""

NATIONAL_MART = """
    turno int, ranking_nacional bigint, numero_candidato int, nome_candidato string,
    tipo_voto string, total_votos bigint, percentual_nacional double,
    municipios_com_votos bigint, estados_com_votos bigint, updated_at timestamp
"""

STATE_MART = """
    turno int, uf string, nome_cargo string, ranking_no_estado bigint,
    numero_candidato int, nome_candidato string, tipo_voto string,
    total_votos_estado bigint, percentual_no_estado double,
    municipios_com_votos bigint, media_votos_por_municipio double, updated_at timestamp
"""

MUNICIPAL_MART = """
    turno int, uf string, codigo_municipio bigint, nome_municipio string, nome_cargo string,
    ranking_no_municipio bigint, numero_candidato int, nome_candidato string, tipo_voto string,
    total_votos_municipio bigint, percentual_no_municipio double, vencedor_municipio boolean,
    total_zonas bigint, total_secoes bigint,
    media_votos_por_secao double, min_votos_secao int, max_votos_secao int, updated_at timestamp
"""

CHECK_RESULTS = """
    table_name string, column_name string, check_name string, failing_rows bigint, passed boolean
"""


def get_column_types(schema: str) -> dict[str, str]:
    """Parse a flat DDL schema into an ordered mapping of column name to data type."""
    return dict(column.split() for column in schema.split(","))


def extend_schema(schema: str, column_types: dict[str, str]) -> str:
    """Add columns to a flat DDL schema. Existing columns keep their position with the new type."""
    return ", ".join(
        f"{name} {dtype}"
        for name, dtype in (get_column_types(schema) | column_types).items()
    )


def get_column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema, in order."""
    return list(get_column_types(schema))
