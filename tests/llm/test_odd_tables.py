"""Contract tests for all operators: edge-case rows, extra columns and empty tables."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyworks.llm.corpus import deduplicate_by_doc_id, read_documents
from tallyworks.llm.decontamination import flag_contaminated
from tallyworks.llm.languages import identify_languages, train_language_filters
from tallyworks.llm.licenses import scan_licenses, train_license_model
from tallyworks.llm.line_quality import apply_quality_rules
from tallyworks.llm.markov import TrainingConfig
from tallyworks.llm.near_duplicates import group_near_duplicates
from tallyworks.llm.packing import pack_documents
from tallyworks.llm.scoring import score_documents
from tallyworks.llm.secrets import find_secrets
from tallyworks.llm.substrings import remove_repeated_passages
from tallyworks.llm.token_files import read_token_files, write_token_files
from tallyworks.workspace import make_unique_path
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    collect_by_doc_id,
    make_edge_case_rows,
    get_texts_by_id,
)
from tests.test_retries import fail_first_task_attempts


def through_token_files(docs: DataFrame) -> DataFrame:
    path = make_unique_path(docs.sparkSession, "tokens")
    write_token_files(docs, path)
    return read_token_files(docs.sparkSession, path)


def against_one_of_its_own(docs: DataFrame) -> DataFrame:
    return flag_contaminated(
        docs, docs.where("doc_id = 6").withColumn("item_id", col("doc_id"))
    )


OPERATORS = {
    "token files": through_token_files,
    "languages": lambda docs: identify_languages(docs, train_language_filters(docs)),
    "decontamination": against_one_of_its_own,
    "packing": lambda docs: pack_documents(docs).where("start = 0"),
    "scoring": lambda docs: score_documents(docs, training=TrainingConfig(passes=1)),
    "licenses": lambda docs: scan_licenses(
        docs, train_license_model(docs, examples_per_family=30)
    ),
    "quality": apply_quality_rules,
    "near duplicates": group_near_duplicates,
    "substrings": remove_repeated_passages,
    "secrets": find_secrets,
}


@pytest.fixture
def docs(spark, odd_corpus) -> DataFrame:
    return read_documents(spark, odd_corpus).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("x"))
    )


def test_deduplicate_by_doc_id_keeps_first_text(docs):
    deduplicated = collect_by_doc_id(deduplicate_by_doc_id(docs))
    assert {
        doc_id: row["text"] or "" for doc_id, row in deduplicated.items()
    } == get_texts_by_id(make_edge_case_rows())


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_row_per_document_and_handles_empty_input(docs, name):
    result_df = OPERATORS[name](docs)
    empty_df = OPERATORS[name](docs.where("doc_id = 999"))
    assert (
        collect_by_doc_id(result_df).keys()
        == get_texts_by_id(make_edge_case_rows()).keys()
    )
    assert (empty_df.dtypes, empty_df.collect()) == (result_df.dtypes, [])


@pytest.mark.parametrize("name", ["decontamination", "quality"])
def test_native_operators_avoid_python_udfs_and_cross_joins(docs, name):
    plan = OPERATORS[name](docs)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["token files", "packing", "near duplicates", "substrings"]
)
def test_task_retries_do_not_change_results(spark, small_data, name):
    input_df = read_documents(spark, small_data)
    spark.sparkContext.setLogLevel("OFF")
    try:
        assert collect_by_doc_id(
            OPERATORS[name](fail_first_task_attempts(input_df))
        ) == collect_by_doc_id(OPERATORS[name](input_df))
    finally:
        spark.sparkContext.setLogLevel("ERROR")
