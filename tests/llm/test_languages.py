import numpy as np
import pytest

from tallyworks.llm.languages import (
    LanguageFilters,
    identify_languages,
    language_predictions,
    train_language_filters,
)
from tests.llm.brute_force import assign_fold
from tests.llm.made_up import (
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    read_rows,
    write_data_dir,
)


def test_held_out_accuracy(spark, medium_data):
    predictions = collect_by_doc_id(language_predictions(spark, medium_data))
    held_out = [
        row for row in read_rows(medium_data) if assign_fold(row["doc_id"], 4) == 2
    ]
    is_correct = [
        predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out
    ]
    assert np.mean(is_correct) >= 0.97


def test_every_document_has_a_valid_prediction(spark, corpus, texts):
    predictions = collect_by_doc_id(language_predictions(spark, corpus))
    assert predictions.keys() == texts.keys()
    for doc_id, row in predictions.items():
        assert row["held_out"] == (assign_fold(doc_id, 4) == 2)
        assert (row["lang_pred"] == "und") == (not any(map(str.isalpha, texts[doc_id])))
        assert 0 <= row["score"] <= 1


def test_held_out_labels_do_not_leak_into_training(spark, small_data, tmp_path):
    rows = [
        (
            row | {"lang": "xx", "source": None}
            if assign_fold(row["doc_id"], 4) == 2
            else row
        )
        for row in read_rows(small_data)
    ]
    relabelled_df = language_predictions(spark, write_data_dir(tmp_path, rows))
    assert collect_by_doc_id(relabelled_df) == collect_by_doc_id(
        language_predictions(spark, small_data)
    )


def test_supports_more_than_eight_languages(spark):
    def generate_language_text(doc_id: int) -> str:
        char_map = {
            codepoint: 0x4E00 + 32 * (doc_id % 20) + codepoint
            for codepoint in range(97, 123)
        }
        return generate_text(doc_id, 50).translate(char_map)

    train_df = create_documents_df(
        spark,
        map(generate_language_text, range(100)),
        lang=lambda doc_id: f"l{doc_id % 20}",
    )
    test_df = create_documents_df(
        spark, {doc_id: generate_language_text(doc_id) for doc_id in range(100, 140)}
    )
    predictions = collect_by_doc_id(
        identify_languages(test_df, train_language_filters(train_df))
    )
    assert all(
        row["lang_pred"] == f"l{doc_id % 20}" for doc_id, row in predictions.items()
    )


def test_prediction_uses_full_text(spark):
    train_df = create_documents_df(
        spark, ["aba abba baab", "xyx xyyx yxxy"], lang="ax".__getitem__
    )
    test_df = create_documents_df(spark, ["aba " * 5000 + "xyx " * 6000, "123"])
    predictions = collect_by_doc_id(
        identify_languages(test_df, train_language_filters(train_df))
    )
    assert [predictions[doc_id]["lang_pred"] for doc_id in (0, 1)] == ["x", "und"]


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = create_documents_df(spark, ["some words"])
    predictions = collect_by_doc_id(
        identify_languages(docs_df, train_language_filters(docs_df))
    )
    assert predictions == {0: {"lang_pred": "und", "score": 0.0}}


def test_coverage_corrects_for_false_positives():
    hashes = np.random.default_rng(0).integers(0, 2**64, 500_000, np.uint64)
    filters = LanguageFilters.of({"large": hashes[:8000], "small": hashes[:50]})
    assert filters.false_positive_rates[0] > 0.01
    assert filters.coverage(hashes[8000:]) == pytest.approx([0, 0], abs=0.001)
    assert filters.coverage(hashes[:100]) == pytest.approx([1, 0.5], abs=0.001)
