"""Tests for secret detection and redaction. All passwords, keys and tokens here are fake."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm.secrets import (
    redact,
    redact_secrets,
    secret_report,
    find_secret_spans,
)
from tests.llm import brute_force
from tests.llm.made_up import collect_by_doc_id, create_documents_df, write_data_dir

TEXT_FRAGMENTS = [
    "password",
    "PassWd",
    "ſecret",
    "api_Key",
    "token",
    "AKIA",
    "Z9" * 8,
    "ab12" * 3,
    "😀",
]
TEXT_FRAGMENTS += [*" =:\"'\n+{}$<>/x"]


def find_literal_secrets(text: str) -> list[str]:
    return [
        text[start:end]
        for kind, start, end in find_secret_spans(text)
        if kind == "literal"
    ]


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ('db_pass = "q7!vRz#19xLm"', ["q7!vRz#19xLm"]),
        ("clientSecretValue := `k$9w!pX2`", ["k$9w!pX2"]),
        ('{"user": "jo", "passphrase": "r2!d2#c3"}', ["r2!d2#c3"]),
        ("export SMTP_PWD=Zx81!kqp", ["Zx81!kqp"]),
        ("conf['privateKey'] => 'm!N4v8Qe'", ["m!N4v8Qe"]),
        ('signing_key: str = b"Jw3!o9Zt&pQ2"', ["Jw3!o9Zt&pQ2"]),
        ("<Password>n0t!real9</Password>", ["n0t!real9"]),
        ('<add key="DbPassword" value="n0t!real9"/>', ["n0t!real9"]),
        ('link = "host=db;pwd=Hu7!x2Lq;port=5"', ["Hu7!x2Lq"]),
        ('a = "Vb7#k2Lp"\nb = a\ncredentials = b', ["Vb7#k2Lp"]),
        ('a = "Vb7#"; b = "k2Lp"; pwd = a + "-" + b', ["Vb7#", "k2Lp", "-"]),
        ('part: Qw8#zz1k\nauth: "${part}"', ["Qw8#zz1k"]),
        ('t = "Qw8#zz1k"\nauthorization = f"Bearer {t}"', ["Qw8#zz1k", "Bearer "]),
        ('a = "Vb7#k2Lp"\na = read()\npwd = a', []),
        ('greeting = "q7!vRz#19xLm"', []),
        ('password_file = "/etc/app/pw.txt"', []),
        (
            'pwd = "${FROM_ENV}"\npw = "********"\npass = None\npwd = settings.db_pwd',
            [],
        ),
        ('compass = "n0t!real9"; monkey = "n0t!real9"; key = "name"', []),
        ('if pwd == "n0t!real9"', []),
        ("The mountain pass: closed.", []),
    ],
)
def test_literal_secrets_are_detected_by_assignment_target(text, found):
    assert find_literal_secrets(text) == found


@settings(database=None, max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_brute_force(text):
    spans = [
        f"{kind}:{start}:{end}"
        for kind, start, end in find_secret_spans(text)
        if kind != "literal"
    ]
    assert spans == brute_force.find_pattern_spans(text)


@pytest.mark.parametrize(
    "piece",
    [
        "a=",
        'a="',
        "a = a + a\n",
        'a = "x" + ',
        "pwd = a + b\na = pwd\n",
        "<a>",
        "-",
        "a=${",
    ],
)
def test_adversarial_input_is_scanned_in_linear_time(piece):
    start_time = time.process_time()
    find_secret_spans(f'a = "Vb7#k2Lp"\n{piece * (60_000 // len(piece))}')
    assert time.process_time() - start_time < 3


def test_report_matches_brute_force(spark, corpus, texts):
    report = collect_by_doc_id(secret_report(spark, corpus))
    assert report.keys() == texts.keys()
    for doc_id, row in report.items():
        spans = brute_force.find_pattern_spans(texts[doc_id])
        assert row["base_sha256"] == brute_force.sha256(",".join(spans))
        assert row["spans"] == ",".join(spans)


def test_report_uses_code_point_offsets(spark, tmp_path):
    text = f"😀 token = '{'ab12' * 6}' AKIA{'Z9' * 8} pwd=Hu7!x2Lq"
    report_df = secret_report(
        spark, write_data_dir(tmp_path, [{"doc_id": 1, "text": text}])
    )
    pattern_spans = "assign:2:35,hex:11:35,access:37:57"
    assert report_df.collect() == [
        (
            1,
            1,
            1,
            1,
            brute_force.sha256(pattern_spans),
            f"{pattern_spans},literal:62:70",
        )
    ]


def test_redaction_masks_secrets_and_is_idempotent(spark):
    text = f'a = "Vb7#k2Lp"; pwd = a\ntoken = "{"ab12" * 6}" stays'
    expected = 'a = "<redacted>"; pwd = a\n<redacted>" stays'
    redacted = collect_by_doc_id(
        redact_secrets(create_documents_df(spark, [text, "clean: text", "", None]))
    )
    assert [redacted[doc_id]["text"] for doc_id in range(4)] == [
        expected,
        "clean: text",
        "",
        None,
    ]
    assert redact(expected) == expected
