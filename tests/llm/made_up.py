"""Synthetic texts and tables for the tests."""

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.compare import collect_records

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    words lines windows host content key start starts width tokens template group pivot node first
    component_id kept score held_out symbols spans shard offset length ids paragraph rows part _rank
""".split()


def generate_words(seed: int | str, count: int) -> list[str]:
    """Generate random words, varied enough to avoid accidental n-gram collisions."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bcdghjlnqrvwxz", k=rng.randint(4, 8)))
        for _ in range(count)
    ]


def generate_text(seed: int | str, word_count: int) -> str:
    return " ".join(generate_words(seed, word_count))


def replace_random_words(text: str, seed: int | str, count: int) -> str:
    """Return `text` with `count` randomly chosen words replaced."""
    words = text.split()
    positions = random.Random(seed).sample(range(len(words)), count)
    for position, replacement in zip(
        positions, generate_words(f"edit {seed}", count), strict=True
    ):
        words[position] = replacement
    return " ".join(words)


def make_edge_case_rows() -> list[dict]:
    """Build document rows that cover edge cases.

    Includes nulls, empty and very long texts, special characters, and duplicate texts, rows and IDs.
    """
    passage = generate_text("passage", 45)
    texts = {
        -5: generate_text(-5, 60),
        0: None,
        1: "",
        2: " \t\r\n\x0b\x0c",
        3: "One",
        4: "oNE",
        5: "12 345 !?",
        6: passage,
        7: passage,
        8: f"{generate_text(8, 7)} {passage}\n{generate_text(88, 30)}",
        9: "la " * 300,
        10: "É é ΟΔΟΣ İx 東京 都 😀😀 é a\x00b   x\x1cy \x85 it's <|endoftext|> .. a.!",
        11: "same line\nsame line\r\n\n \nsame line\n#1 <b>&</b> 100% *$|",
        12: generate_text(12, 30_000),
        13: "x" * 70_000,
        2**62: replace_random_words(passage, 1, 1),
    }
    languages = ["aa", "bb", None]
    sources = ["s", None]
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": languages[doc_id % 3],
            "source": sources[doc_id % 2],
        }
        for doc_id, text in texts.items()
    ]
    duplicates = [
        rows[7],
        rows[1],
        {"doc_id": 3, "text": "Two"},
        {"doc_id": 4, "text": None},
    ]
    return [*rows, *duplicates, {"doc_id": None, "text": passage}, {}]


def get_texts_by_id(rows: Iterable[dict]) -> dict[int, str]:
    """Drop null IDs, deduplicate by `doc_id`, and return the texts keyed and ordered by ID."""
    valid_rows = [row for row in rows if row.get("doc_id") is not None]
    valid_rows.sort(
        key=lambda row: (
            row["doc_id"],
            row["text"] is None,
            (row["text"] or "").encode(),
        )
    )
    texts = {}
    for row in valid_rows:
        texts.setdefault(row["doc_id"], row["text"] or "")
    return texts


def write_data_dir(
    data_dir, rows: Iterable[dict], benchmark_texts: Iterable[str | None] = ()
) -> str:
    """Write the documents and benchmark tables to `data_dir` and return its path."""
    pq.write_table(
        pa.Table.from_pylist(list(rows), DOCUMENTS_SCHEMA),
        f"{data_dir}/documents.parquet",
    )
    benchmark_rows = [
        {"item_id": item_id, "text": text}
        for item_id, text in enumerate(benchmark_texts)
    ]
    pq.write_table(
        pa.Table.from_pylist(benchmark_rows, BENCHMARK_SCHEMA),
        f"{data_dir}/benchmark.parquet",
    )
    return str(data_dir)


def read_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def create_documents_df(
    spark: SparkSession, texts: Mapping[int, str] | Iterable, **columns
) -> DataFrame:
    """Create a documents DataFrame from `texts`. Each `columns` value is a function of `doc_id`."""
    texts = texts if isinstance(texts, Mapping) else dict(enumerate(texts))
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            **{name: value_fn(doc_id) for name, value_fn in columns.items()},
        }
        for doc_id, text in texts.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA))


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    """Collect `df` into a dict keyed by `doc_id`, asserting that the IDs are unique."""
    rows = collect_records(df)
    rows_by_id = {row.pop("doc_id"): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
