import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tallyworks.llm.corpus import read_documents
from tests.llm.brute_force import pack_token_ids, encode_text
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    collect_by_doc_id,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    get_texts_by_id,
    write_data_dir,
)


def test_pipeline_applies_every_stage(spark, tmp_path):
    benchmark_text = generate_text("item", 25)
    original = generate_text("original", 200)
    # The token below is a fake credential.
    bodies = [
        original,
        "too short",
        replace_random_words(original, 0, 2),
        f"{generate_text(3, 50)} {benchmark_text}",
        f"{generate_text(4, 50)} token = {'ab12' * 8}",
        generate_text(5, 50),
    ]
    rows = [
        {"doc_id": doc_id, "text": f"Home | Contact\n{body}"}
        for doc_id, body in enumerate(bodies)
    ]
    pieces = collect_by_doc_id(
        corpus_pipeline.run(spark, write_data_dir(tmp_path, rows, [benchmark_text]))
    )
    expected = {
        0: original,
        4: f"{generate_text(4, 50)} <redacted>",
        5: generate_text(5, 50),
    }
    assert {doc_id: piece["ids"] for doc_id, piece in pieces.items()} == {
        doc_id: pack_token_ids(encode_text(text)) for doc_id, text in expected.items()
    }


DROPPED_IDS_BY_STAGE = {
    "quality_rules": {0, 1, 2, 3, 4, 5, 9, 13},
    "near_dedup": {4, 7},
    "decontamination": {6, 7, 8, 2**62},
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_empty_input(spark, odd_corpus, name, stage):
    docs = read_documents(spark, odd_corpus)
    result_df = stage(
        spark,
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit(0))),
        odd_corpus,
    )
    if name == "packing":
        result_df = result_df.filter("start = 0")
    else:
        assert result_df.dtypes == docs.dtypes
    assert collect_by_doc_id(result_df).keys() == get_texts_by_id(
        make_edge_case_rows()
    ).keys() - DROPPED_IDS_BY_STAGE.get(name, set())
    assert stage(spark, docs.limit(0), odd_corpus).collect() == []
