"""Table and column descriptions published to the catalog for analysts."""

TABLE_DESCRIPTIONS = {
    "raw": "Loaded vote records as they were published, with repeats and bad values.",
    "staging": "The raw rows that count, renamed, trimmed and classified.",
    "fact": "Every staged row with its share and rank in its municipal contest.",
    "national": "Presidential results per round and candidate.",
    "state": "Results for president and governor per round, state and candidate.",
    "municipal": "Results and winners per round, municipality, office and candidate.",
    "audit_log": "Every start and end of an attempt at a task, in the order logged.",
    "run_status": "The 100 latest entries of the audit log, with their durations.",
}

# Each key is a space-separated list of columns that share a description.
_GROUPED_COLUMN_DESCRIPTIONS = {
    "nr_turno turno": "The round: 1, or 2 for the runoff.",
    "cd_eleicao codigo_eleicao": "The authority's code for the election.",
    "sg_uf": "The state, as the file spelt it.",
    "uf": "The state, in upper case and without outer spaces.",
    "cd_municipio codigo_municipio": "The municipality's code.",
    "nm_municipio nome_municipio": "The municipality's name. Spellings vary, and names repeat.",
    "nu_zona zona": "The electoral zone, numbered within its state.",
    "nu_secao secao": "The polling section, numbered within its zone; null in a zone's total.",
    "cd_cargo codigo_cargo": "The office: 1 president, 3 governor, 5 senator, 6 and 7 deputies.",
    "ds_cargo_pergunta cargo": "The office, as the file labelled it.",
    "nome_cargo": "The office by its code: Presidente, Governador, Senador or Outro.",
    "nr_votavel numero_candidato": "The ballot number; 95 is a blank vote and 96 a void one.",
    "nm_votavel nome_candidato": "The name on the ballot. Each spelling is a row of its own.",
    "qt_votos quantidade_votos": "The votes in this record.",
    "tipo_voto": "Nominal for a candidate, Branco for a blank vote, Nulo for a void one.",
    "created_at": "When the record was loaded.",
    "updated_at": "When the row was last built.",
    "percentual_votos_municipio": "The row's percentage of all votes in its municipal contest.",
    "ranking_municipio": "The row's place among the rows, not the candidates, of that contest.",
    "total_votos": "The candidate's votes in the whole country.",
    "total_votos_estado": "The candidate's votes in the state.",
    "total_votos_municipio": "The candidate's votes in the municipality.",
    "percentual_nacional percentual_no_estado percentual_no_municipio": (
        "The percentage of the contest's votes, blank and void included, to two places."
    ),
    "ranking_nacional ranking_no_estado ranking_no_municipio": (
        "The place in the contest by votes, from 1. A tie goes to the lower ballot number."
    ),
    "municipios_com_votos": "In how many municipalities the candidate has votes.",
    "estados_com_votos": "In how many states the candidate has votes.",
    "media_votos_por_municipio": "Mean votes per fact row, despite the name, as a whole number.",
    "vencedor_municipio": "Whether the row comes first and is neither blank nor void.",
    "total_zonas": "How many zone numbers the votes come from.",
    "total_secoes": "How many section numbers the votes come from, whatever their zones.",
    "media_votos_por_secao": "Mean votes per fact row, to one place.",
    "min_votos_secao": "The fewest votes in any of the candidate's fact rows.",
    "max_votos_secao": "The most votes in any of the candidate's fact rows.",
    "id": "The entry's number, which rises in the order written.",
    "dag_id": "The workflow.",
    "task_id": "The task: download, load, staging, marts or checks.",
    "execution_date": "The planned time of the run, shared by all its tasks.",
    "status": "running, success or failed.",
    "records_processed": "How many rows or files the attempt handled.",
    "start_time": "When the attempt began.",
    "end_time": "When the attempt ended; null while it runs.",
    "duration_seconds": "The seconds from start to end; null without either.",
    "error_message": "Why the attempt failed.",
}
COLUMN_DESCRIPTIONS = {
    name: description
    for names, description in _GROUPED_COLUMN_DESCRIPTIONS.items()
    for name in names.split()
}
