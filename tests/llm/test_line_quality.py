import duckdb
from pyspark.sql.functions import lit

from tallyworks.llm import statements
from tallyworks.llm.line_quality import (
    BoilerplateThresholds,
    apply_quality_rules,
    quality_verdicts,
)
from tests.llm.brute_force import compute_text_statistics
from tests.llm.made_up import (
    collect_by_doc_id,
    replace_random_words,
    create_documents_df,
    generate_text,
    write_data_dir,
)


def test_statistics_match_brute_force(spark, corpus, texts):
    verdicts = collect_by_doc_id(quality_verdicts(spark, corpus))
    assert verdicts.keys() == texts.keys()
    for doc_id, row in verdicts.items():
        assert row.items() >= compute_text_statistics(texts[doc_id]).items()
        assert row["kept"] == (not row["base_failed"] and not row["depleted"])


def test_repetition_ratio_of_exactly_20_percent_passes(spark):
    texts = [
        f"{generate_text(0, 5)} {generate_text(1, filler_words)} {generate_text(0, 5)}"
        for filler_words in (40, 39)
    ]
    verdicts = collect_by_doc_id(
        apply_quality_rules(
            create_documents_df(
                spark, [*texts, generate_text(2, 10), generate_text(3, 9)]
            )
        )
    )
    assert [verdicts[doc_id]["kept"] for doc_id in range(4)] == [
        True,
        False,
        True,
        False,
    ]


def test_frequent_lines_are_removed_per_host(spark):
    hosts = ["a"] * 5 + ["b"] * 4 + [None] * 5
    menus = ["Home | Page {}", "HOME  page {}!", " home - page {} \r"]
    texts = [
        f"{menus[doc_id % 3].format(doc_id)}\n{generate_text(doc_id, 30)}\n\n---"
        for doc_id in range(len(hosts))
    ]
    cleaned = collect_by_doc_id(
        apply_quality_rules(create_documents_df(spark, texts, source=hosts.__getitem__))
    )
    for doc_id, host in enumerate(hosts):
        expected = (
            texts[doc_id] if host == "b" else f"{generate_text(doc_id, 30)}\n\n---"
        )
        assert (cleaned[doc_id]["text"], cleaned[doc_id]["kept"]) == (expected, True)
        assert cleaned[doc_id]["n_removed_lines"] == (host != "b")


def test_mostly_boilerplate_documents_are_rejected(spark):
    footer = generate_text("footer", 100)
    texts = [
        f"{generate_text(doc_id, body_words)}\n{footer}"
        for doc_id, body_words in enumerate([0, 2, 15, 50, 200])
    ]
    cleaned = collect_by_doc_id(apply_quality_rules(create_documents_df(spark, texts)))
    assert [cleaned[doc_id]["kept"] for doc_id in range(5)] == [
        False,
        False,
        False,
        True,
        True,
    ]
    assert not any(row["base_failed"] for row in cleaned.values())


def test_duplicate_documents_and_lines_repeated_within_a_document_count_once(spark):
    texts = [generate_text("copy", 30)] * 9 + ["again\n" * 9 + generate_text(0, 200)]
    verdicts_df = apply_quality_rules(create_documents_df(spark, texts))
    assert verdicts_df.filter("kept AND n_removed_lines = 0").count() == 10


def test_boilerplate_threshold_scales_with_host_size(spark):
    shared_lines = ["rare line"] * 10 + ["common line"] * 11 + [""] * 79
    docs = create_documents_df(
        spark,
        [
            f"{line}\n{generate_text(doc_id, 20)}"
            for doc_id, line in enumerate(shared_lines)
        ],
    )
    cleaned = collect_by_doc_id(
        apply_quality_rules(docs, lit("one"), BoilerplateThresholds(max_share=0.1))
    )
    assert [
        doc_id for doc_id in range(100) if cleaned[doc_id]["n_removed_lines"]
    ] == list(range(10, 21))


def test_removes_boilerplate_and_keeps_near_duplicates_on_large_host(spark, tmp_path):
    template = generate_text("template", 100)
    article = f"{generate_text('title', 8)}\n{generate_text('lead', 100)}"
    near_duplicates = [
        f"{article}\n{replace_random_words(generate_text('body', 200), seed, 2)}"
        for seed in range(25)
    ]
    cases = [
        (
            [
                f"{generate_text(f'a{seed}', 40)}\nAll rights reserved"
                for seed in range(5)
            ],
            (1, True),
        ),
        (
            [f"{generate_text(f'b{seed}', 18)}\n{template}" for seed in range(5)],
            (1, False),
        ),
        (
            [
                f"{generate_text(f'c{seed}', 40)}\nOn four pages only"
                for seed in range(4)
            ],
            (0, True),
        ),
        (near_duplicates * 2, (0, True)),
        ([generate_text(seed, 12) for seed in range(3000)], (0, True)),
    ]
    pages = [(text, expected) for texts, expected in cases for text in texts]
    rows = [
        {"doc_id": doc_id, "text": text, "source": "hot"}
        for doc_id, (text, _) in enumerate(pages)
    ]
    data_dir = write_data_dir(tmp_path, rows)
    verdicts = collect_by_doc_id(quality_verdicts(spark, data_dir))
    for doc_id, (_, expected) in enumerate(pages):
        assert (
            verdicts[doc_id]["n_removed_lines"],
            verdicts[doc_id]["kept"],
        ) == expected
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        reference_rows = conn.sql(statements.QUALITY_VERDICTS_SQL).fetchall()
    assert {(doc_id, *row.values()) for doc_id, row in verdicts.items()} == set(
        reference_rows
    )
