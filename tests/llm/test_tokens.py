"""Tests for encoding, token files and packing, using full-text tokenization as the reference."""

import os
import random
import string
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException

from tallyworks.llm import tokens
from tallyworks.llm.packing import (
    assemble_sequences,
    first_fit,
    pack_documents,
    packed_pieces,
)
from tallyworks.llm.token_files import (
    read_token_files,
    token_file_digests,
    write_token_files,
)
from tests.compare import collect_records
from tests.llm.brute_force import pack_token_ids, encode_text
from tests.llm.made_up import collect_by_doc_id, create_documents_df, generate_text

TEXT_FRAGMENTS = [*"ab.,!?'sé1 \n\t\x0b\x1c\x85 ́̌JΣİ<", "<|endoftext|>", "'re", "the"]
TEXT_STRATEGY = st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map(
    "".join
)


@cache
def encoder(name: str) -> tokens.Encoder:
    return tokens.Encoder(
        Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=400, database=None)
@given(st.lists(TEXT_STRATEGY, max_size=4))
def test_encoder_matches_reference_tokenizer(name, texts):
    encoded = encoder(name).encode([text.encode() for text in texts])
    assert encoded == [pack_token_ids(encode_text(text, name)) for text in texts]


def test_encoder_matches_tokenizer_on_character_punctuation_pairs():
    text = " ".join(
        f"a{chr(code_point)}{punctuation}"
        for code_point in range(0x460)
        for punctuation in string.punctuation
    )
    assert encoder("word_bpe_49k.json").encode([text.encode()]) == [
        pack_token_ids(encode_text(text))
    ]


def test_encoding_is_correct_when_word_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 10)
    for text in [f"{generate_text(seed % 3, 40)}." for seed in range(7)]:
        assert encoder("word_bpe_49k.json").encode([text.encode()]) == [
            pack_token_ids(encode_text(text))
        ]


def test_token_files_round_trip(spark, corpus, texts, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    expected, start = {}, 0
    for doc_id, text in texts.items():
        token_ids = encode_text(text)
        checksum = zlib.crc32(pack_token_ids(token_ids))
        expected[doc_id] = {
            "start": start,
            "n_tokens": len(token_ids),
            "ids_crc32": checksum,
        }
        start += len(token_ids)
    assert collect_by_doc_id(token_file_digests(spark, corpus)) == expected


@pytest.fixture(scope="module")
def even_ids(spark, tmp_path_factory) -> str:
    path = f"{tmp_path_factory.mktemp('tokens')}/out"
    docs = create_documents_df(
        spark, {2 * i: generate_text(i, 2) for i in reversed(range(30_000))}
    )
    write_token_files(docs, path, stripe_rows=5_000)
    return path


def test_orc_files_are_sorted_and_split_into_stripes(even_ids):
    files = [
        orc.ORCFile(path) for path in sorted(Path(even_ids, "shards").glob("part-*"))
    ]
    doc_ids = [
        doc_id
        for file in files
        for doc_id in file.read(["doc_id"])["doc_id"].to_pylist()
    ]
    assert doc_ids == list(range(0, 60_000, 2))
    assert sum(file.nstripes for file in files) > len(files)
    assert {file.row_index_stride for file in files} == {1000}


@pytest.mark.parametrize(("doc_id", "rows_read"), [(4242, range(1, 1001)), (4243, [0])])
def test_point_lookups_skip_row_groups(spark, even_ids, doc_id, rows_read):
    """An odd ID is within a row group's min/max range, so only the Bloom filter can rule it out."""
    assert (
        read_token_files(spark, even_ids).filter(f"doc_id = {doc_id}").count()
        == 1 - doc_id % 2
    )
    lookup_df = spark.read.orc(f"{even_ids}/shards").filter(f"doc_id = {doc_id}")
    lookup_df.collect()
    scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() in rows_read


def test_token_files_are_never_overwritten(spark, even_ids):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(create_documents_df(spark, ["other"]), even_ids)


@settings(database=None)
@given(st.lists(st.integers(1, 20)))
def test_first_fit_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 20)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert first_fit(lengths, 20) == expected


def test_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, corpus, texts
):
    pieces = collect_records(packed_pieces(spark, corpus))
    tokens_by_doc = {doc_id: encode_text(text) for doc_id, text in texts.items()}
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        doc_id, start = piece["doc_id"], piece["start"]
        assert (start, piece["doc_tokens"]) == (
            doc_offsets[doc_id],
            len(tokens_by_doc[doc_id]),
        )
        doc_offsets[doc_id] += piece["length"]
        assert piece["ids_crc32"] == zlib.crc32(
            pack_token_ids(tokens_by_doc[doc_id][start : doc_offsets[doc_id]])
        )
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= 2048
    assert len(sequence_lengths) <= 1.02 * sum(sequence_lengths.values()) / 2048 + 1


def test_packing_is_efficient_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    docs = create_documents_df(spark, ["a " * rng.randint(0, 150) for _ in range(3000)])

    def pack_and_collect(df) -> list[tuple]:
        pieces_df = pack_documents(df, capacity=128, group_bytes=100_000).drop("ids")
        return sorted(tuple(piece.values()) for piece in collect_records(pieces_df))

    pieces = pack_and_collect(docs)
    assert pieces == pack_and_collect(docs.repartition(7))
    assert sum(piece[2] for piece in pieces) > 0.97 * 128 * len(
        {piece[4] for piece in pieces}
    )


def test_sequences_are_padded_unless_length_is_a_power_of_two(spark):
    token_id, _ = encode_text("a")
    pieces_df = pack_documents(
        create_documents_df(spark, ["a " * 9, "a " * 7, "a " * 2]), capacity=16
    )
    sequences = collect_records(
        assemble_sequences(pieces_df, capacity=16).orderBy("sequence_id")
    )
    assert [tuple(row.values())[1:] for row in sequences] == [
        (
            13,
            pack_token_ids([token_id] * 9 + [1, token_id, token_id, 1, 0, 0, 0]),
            [0, 2],
            [0, 10],
        ),
        (8, pack_token_ids([token_id] * 7 + [1]), [1], [0]),
    ]
