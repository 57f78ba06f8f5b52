import pytest
from pyspark.sql.functions import lit

from tallyworks.llm import decontamination
from tallyworks.llm.decontamination import (
    contamination_report,
    find_leaks,
    flag_contaminated,
)
from tallyworks.operators import joins
from tests.compare import collect_records
from tests.llm.made_up import (
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    read_rows,
    generate_words,
)

# These questions are synthetic test data.
QUESTION_TEMPLATE = (
    "{a} buys {n} {unit} of rice and gives half of it to {b}. Later {c} returns {m} {unit} to {d}, "
    "and {e} cooks the rest. How much rice does {f} have left?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    a="Mia", b="Tom", c="Tom", d="Mia", e="Tom", f="Mia", n=12, m=3, unit="kg"
)
RENAMED_ITEM = QUESTION_TEMPLATE.format(
    a="Émile",
    b="Li",
    c="Li",
    d="Émile",
    e="Li",
    f="Émile",
    n="1,250.5",
    m="two",
    unit="pounds",
)
INCONSISTENTLY_RENAMED_ITEM = QUESTION_TEMPLATE.format(
    a="Al", b="Al", c="Bo", d="Cy", e="Di", f="Bo", n=1, m=1, unit="kg"
)
SHORT_ITEM = "which planet has the longest winter"


def items(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_detects_leaks_and_ignores_near_misses(spark, monkeypatch, broadcast_rows):
    for module in (decontamination, joins):
        monkeypatch.setattr(module, "BROADCAST_ROWS", broadcast_rows)
    long_item = generate_text("item", 60).split()
    cases = {
        BENCHMARK_ITEM: (0, False),
        BENCHMARK_ITEM.upper().replace(" ", "!!\n"): (0, False),
        BENCHMARK_ITEM.lower(): (0, False),
        RENAMED_ITEM: (0, True),
        INCONSISTENTLY_RENAMED_ITEM: None,
        SHORT_ITEM: (1, False),
        " ".join(long_item[20:33]): (2, False),
        " ".join(long_item[20:32]): None,
        "Ann Bob 1 2 3 4 5 6 7 8 9 Cy Di": None,
    }
    docs_df = create_documents_df(
        spark,
        [f"{generate_text(case, 40)} {case} {generate_text(0, 9)}" for case in cases],
    )
    slot_only_item = "Al Bo 9 8 7 6 5 4 3 2 1 Ed Fe"
    benchmark_df = items(
        spark,
        BENCHMARK_ITEM,
        SHORT_ITEM,
        " ".join(long_item),
        slot_only_item,
        BENCHMARK_ITEM,
    )
    leaks = collect_records(find_leaks(docs_df, benchmark_df).orderBy("doc_id"))
    assert [
        (leak["doc_id"], leak["item_id"], leak["reparameterised"]) for leak in leaks
    ] == [
        (doc_id, *expected)
        for doc_id, expected in enumerate(cases.values())
        if expected
    ]


def test_mostly_numeric_items_require_identical_numbers(spark):
    arithmetic_item = "What is 12 + 7 * 3 - 5?"
    series_item = "Continue: 3 8 15 24 35 48 63 80 99 120 143"
    cases = [
        arithmetic_item,
        arithmetic_item.replace("7", "9"),
        series_item.upper(),
        series_item.replace("4", "7"),
    ]
    docs_df = create_documents_df(
        spark,
        [f"{generate_text(case, 30)} {case} {generate_text(0, 5)}" for case in cases],
    )
    leaks = collect_by_doc_id(
        find_leaks(docs_df, items(spark, arithmetic_item, series_item))
    )
    assert {doc_id: tuple(leak.values()) for doc_id, leak in leaks.items()} == {
        0: (0, 6, 6, False),
        2: (1, 12, 12, False),
    }


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_items_with_many_slots_match_when_reparameterised(
    spark, monkeypatch, broadcast_rows
):
    for module in (decontamination, joins):
        monkeypatch.setattr(module, "BROADCAST_ROWS", broadcast_rows)
    # These questions are synthetic test data.
    speed_item = (
        "Anna drove 120 km in 2 hours and Ben drove 90 km in 3 hours. Who was faster?"
    )
    consistent_variant = "Lisa drove 150 miles in 4 hours and Omar drove 80 miles in 5 hours. Who was faster?"
    inconsistent_variant = (
        "Lisa drove 4 miles in 4 days and Lisa drove 4 feet in 4 weeks. Who was faster?"
    )
    mean_item = f"{generate_text('lead', 20)} find the mean of 1 2 3 4 5 6 7 8 9 and then round it off"
    numbers = "11 12 13 14 15 16 17 18 19"
    cases = {
        consistent_variant: (0, 18, 18, True),
        speed_item: (0, 18, 18, False),
        inconsistent_variant: None,
        "Tom buys 5 pounds of rice": (1, 6, 6, True),
        "Tom buys 5 pounds of sand": None,
        f"find the mean of {numbers}": (2, 38, 13, True),
        f"mean of {numbers} and then": (2, 38, 13, True),
        f"{numbers} and then round it": (2, 38, 13, True),
        f"of {numbers} {numbers} and": None,
    }
    docs_df = create_documents_df(
        spark,
        [f"{generate_text(case, 30)} {case} {generate_text(0, 5)}" for case in cases],
    )
    leaks = collect_by_doc_id(
        find_leaks(
            docs_df, items(spark, speed_item, "Mara buys 3 kg of rice", mean_item)
        )
    )
    assert {doc_id: tuple(leak.values()) for doc_id, leak in leaks.items()} == {
        doc_id: expected for doc_id, expected in enumerate(cases.values()) if expected
    }


@pytest.mark.parametrize("item_id", [7, None])
def test_items_with_duplicate_ids_are_matched_independently(spark, item_id):
    first_words = generate_words("first", 30)
    second_words = generate_words("second", 30)
    benchmark_df = items(spark, " ".join(first_words), " ".join(second_words))
    docs_df = create_documents_df(
        spark,
        [
            " ".join(first_words[:8] + second_words[-8:]),
            " ".join(first_words + second_words),
        ],
    )
    leaks_df = find_leaks(
        docs_df, benchmark_df.withColumn("item_id", lit(item_id).cast("long"))
    )
    assert leaks_df.collect() == [(1, item_id, 30, 30, False)] * 2


def test_reports_longest_match(spark):
    docs_df = create_documents_df(
        spark, [f"{SHORT_ITEM} {BENCHMARK_ITEM} {BENCHMARK_ITEM}", generate_text(0, 50)]
    )
    flagged = collect_by_doc_id(
        flag_contaminated(docs_df, items(spark, SHORT_ITEM, BENCHMARK_ITEM))
    )
    assert [tuple(flagged[doc_id].values()) for doc_id in (0, 1)] == [
        (True, 2, 1, 32, False),
        (False, 0, None, 0, False),
    ]


def test_matches_many_documents_against_many_item_variants(spark):
    variants = [BENCHMARK_ITEM.replace("12", str(100 + i)) for i in range(400)]
    docs_df = create_documents_df(
        spark,
        [
            f"{generate_text(doc_id, doc_id % 9)} {RENAMED_ITEM}"
            for doc_id in range(5000)
        ],
    )
    flagged_df = flag_contaminated(docs_df, items(spark, *variants)).drop("doc_id")
    assert flagged_df.groupBy(flagged_df.columns).count().collect() == [
        (True, 400, 0, 32, True, 5000)
    ]


def test_empty_benchmark_returns_no_leaks(spark):
    assert find_leaks(
        create_documents_df(spark, [BENCHMARK_ITEM]), items(spark)
    ).isEmpty()


def test_flags_injected_items_without_false_positives(spark, medium_data):
    def normalize_text(text: str) -> str:
        return " ".join(
            "".join(c if c.isalnum() else " " for c in text.lower()).split()
        )

    benchmark_texts = [
        normalize_text(item["text"]) for item in read_rows(medium_data, "benchmark")
    ]
    texts = {
        row["doc_id"]: normalize_text(row["text"]) for row in read_rows(medium_data)
    }
    full_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in benchmark_texts)
    }
    flagged = collect_by_doc_id(
        contamination_report(spark, medium_data).filter("contaminated")
    )
    assert full_match_ids and full_match_ids <= flagged.keys()
    for doc_id in flagged.keys() - full_match_ids:
        item_words = benchmark_texts[flagged[doc_id]["item_id"]].split()
        assert any(
            " ".join(item_words[i : i + 8]) in texts[doc_id]
            for i in range(len(item_words) - 7)
        )


def test_flags_contamination_in_edge_case_corpus(spark, odd_corpus):
    flagged = collect_by_doc_id(
        contamination_report(spark, odd_corpus).filter("contaminated")
    )
    assert flagged.keys() == {6, 7, 8, 2**62}
