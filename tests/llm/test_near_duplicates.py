import numpy as np
import pytest

from tallyworks.llm import near_duplicates
from tallyworks.llm.near_duplicates import (
    SimilarityConfig,
    group_near_duplicates,
    near_duplicate_groups,
)
from tallyworks.llm.setsketch import estimate_similarity, merge, build_sketches
from tests.llm import brute_force
from tests.llm.made_up import (
    collect_by_doc_id,
    replace_random_words,
    create_documents_df,
    generate_text,
    generate_words,
)

HASHES = np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64)


def test_merged_sketches_equal_sketch_of_union():
    first, second, union, empty = build_sketches(
        [HASHES[:70], HASHES[50:900], HASHES[:900], HASHES[:0]], 64
    )
    assert (merge(first, second) == union).all()
    assert (merge(first, empty) == first).all()


@pytest.mark.parametrize(
    ("own", "shared", "other"), [(50, 400, 50), (0, 400, 100), (350, 100, 50)]
)
def test_estimates_and_band_collision_rates_track_jaccard_similarity(
    own, shared, other
):
    config = SimilarityConfig()
    blocks = HASHES.reshape(-1, 500)
    left_sketches = build_sketches(list(blocks[:, : own + shared]), config.registers)
    right_sketches = build_sketches(list(blocks[:, own:]), config.registers)
    estimates = [
        estimate_similarity(left, own + shared, right[None], np.array([shared + other]))
        for left, right in zip(left_sketches, right_sketches, strict=True)
    ]
    assert np.mean(estimates) == pytest.approx(shared / 500, abs=0.006)
    assert np.std(estimates) < 0.03
    band_collisions = (
        (left_sketches == right_sketches)
        .reshape(len(blocks), config.bands, -1)
        .all(axis=2)
    )
    assert band_collisions.mean() == pytest.approx(
        (shared / 500) ** config.band_registers, abs=0.015
    )


def test_groups_match_brute_force(spark, corpus, texts):
    assert collect_by_doc_id(
        near_duplicate_groups(spark, corpus)
    ) == brute_force.find_near_duplicates(texts, 2)


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    first = generate_words(1, 104)
    second = generate_words(2, 104)
    chain = generate_words(3, 400)
    texts = [first, first[:84], second, second[:83]]
    texts += [chain[start : start + 100] for start in range(0, 300, 10)]
    groups = collect_by_doc_id(
        group_near_duplicates(create_documents_df(spark, map(" ".join, texts)))
    )
    assert [groups[doc_id]["component_id"] for doc_id in range(len(texts))] == [
        0,
        0,
        2,
        3,
        *[4] * 30,
    ]


@pytest.mark.parametrize(("first", "second"), [("É", "é"), ("a\u00a0b", "a b")])
def test_only_ascii_case_and_whitespace_are_normalized(spark, first, second):
    """Each pair would just reach the similarity threshold if its suffixes were treated as equal."""
    texts = [
        f"{generate_text(0, 83)} {first}",
        f"{generate_text(0, 83).upper()} {second} {generate_text(1, 20)}",
    ]
    assert (
        group_near_duplicates(create_documents_df(spark, texts)).filter("kept").count()
        == 2
    )


def test_no_matches_are_missed_in_large_lsh_buckets(spark, monkeypatch):
    """Hundreds of texts are near the similarity threshold, so pivot comparisons miss most matches."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 2**16)
    base = generate_text("base", 120)
    texts = [replace_random_words(base, seed, 8 - seed // 50) for seed in range(250)]
    texts += [replace_random_words(texts[seed % 20], -seed, 2) for seed in range(1, 60)]
    groups_df = group_near_duplicates(
        create_documents_df(spark, texts), SimilarityConfig(shingle_words=2)
    )
    expected = brute_force.find_near_duplicates(dict(enumerate(texts)), 2)
    assert 100 < sum(row["kept"] for row in expected.values()) < 245
    assert collect_by_doc_id(groups_df) == expected


def test_large_near_duplicate_group_keeps_only_lowest_doc_id(spark):
    base = generate_text("base", 150)
    texts = [
        base if doc_id % 3 == 0 else replace_random_words(base, doc_id, 1)
        for doc_id in range(3000)
    ]
    assert list(
        collect_by_doc_id(
            group_near_duplicates(create_documents_df(spark, texts)).filter("kept")
        )
    ) == [0]
