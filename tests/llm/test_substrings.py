import random
from itertools import product

import pytest

from tallyworks.llm.substrings import (
    DIFFERENCE_COVERS,
    remove_repeated_passages,
    repeated_passage_report,
)
from tests.llm import brute_force
from tests.llm.made_up import collect_by_doc_id, create_documents_df, generate_text


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_covers_generate_all_residues(period, cover):
    assert {(a - b) % period for a, b in product(cover, repeat=2)} == set(range(period))


def test_report_matches_brute_force(spark, corpus, texts):
    expected = {
        doc_id: {
            "n_words": (word_count := len(brute_force.split_words(texts[doc_id]))),
            "n_removed": word_count - len(remaining_words),
            "kept_sha256": brute_force.sha256(" ".join(remaining_words)),
        }
        for doc_id, remaining_words in brute_force.remove_repeated_spans(
            texts, 20
        ).items()
    }
    assert collect_by_doc_id(repeated_passage_report(spark, corpus)) == expected


@pytest.mark.parametrize("length", [19, 20])
def test_window_length_duplicate_is_detected_at_every_offset(spark, length):
    passage = generate_text("same", length)
    texts = [
        f"{generate_text(doc_id, doc_id)} {passage} {generate_text(-doc_id - 99, doc_id % 3)}"
        for doc_id in range(28)
    ]
    cleaned = collect_by_doc_id(
        remove_repeated_passages(create_documents_df(spark, texts))
    )
    for doc_id, row in cleaned.items():
        assert row["removed"] == [{"start": doc_id, "end": doc_id + 20}] * (
            doc_id > 0 and length == 20
        )


@pytest.mark.parametrize("window", [1, 6, 12, 33])
def test_removal_matches_brute_force_on_repetitive_random_text(
    spark, configure, window
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(window)
    phrases = ["a", "b", "a b a a b a b b a", "b b b b b b b b b b b"]
    texts = {
        doc_id: " ".join(rng.choices(phrases, k=rng.randint(0, 25)))
        for doc_id in range(120)
    }
    cleaned = collect_by_doc_id(
        remove_repeated_passages(create_documents_df(spark, texts), window)
    )
    remaining_words = {doc_id: row["text"].split() for doc_id, row in cleaned.items()}
    assert remaining_words == brute_force.remove_repeated_spans(texts, window)
