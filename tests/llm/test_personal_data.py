"""All addresses and numbers here are synthetic, or are published examples from the relevant standards."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from liftledger.llm import queries
from liftledger.llm.personal_data import (
    find_personal_data,
    find_spans,
    mask_personal_data,
    mask_spans,
)
from tests.llm.corpus import (
    collect_by_id,
    make_documents_table,
    make_documents_df,
    generate_text,
    write_tables,
)

CARD_NUMBER = "4111111111111111"


def reference_base_spans(text):
    def extract_digits(candidate):
        return [int(char) for char in candidate if char in "0123456789"]

    def passes_luhn(candidate):
        weighted = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(candidate)))
        ]
        return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0

    detectors = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda candidate: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda candidate: 16 <= len(extract_digits(candidate)) <= 19
            and passes_luhn(candidate),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda candidate: 8 <= len(extract_digits(candidate)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = [
    *"a_.@+- ()0\n😀٣",
    "1",
    "25",
    "256",
    "0001",
    "1.2",
    "3.4.5",
    CARD_NUMBER,
    "4111 1111",
    "x@y.z",
    "+49 30",
    "5550100",
]


@settings(max_examples=1_500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert [
        span[:3] for span in find_spans(text, 0.5) if span.base
    ] == reference_base_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "Pay GB82 WEST 1234 5698 7654 32 or DE89370400440532013000.",
            "Pay [IBAN] or [IBAN].",
        ),
        ("Pay DE89370400440532013001.", None),
        (
            "ES91 2100 0418 4502 0005 1332 PARA, BE68 5390 0754 7034 250 EUR",
            "[IBAN] PARA, [IBAN] 250 EUR",
        ),
        ("to MT84 MALT 0110 0001 2345 MTLC AST0 01S.", "to [IBAN]."),
        ("an jürgen@bücher.example oder josé@example.org", "an [EMAIL] oder [EMAIL]"),
        (
            "ask jo [at] example [dot] org or al(AT)example.org.",
            "ask [EMAIL] or [EMAIL].",
        ),
        ("we met (at) home. Then", None),
        ("SSN: 123-45-6789", "SSN: [SSN]"),
        ("part 123-45-6789", None),
        ("SSN 000-45-6789", None),
        ("Amex 378282246310005", "Amex [CARD]"),
        ("count 378282246310005", None),
        (
            "call (202) 555-0100 or Telefon 030 5550100",
            "call [PHONE] or Telefon [PHONE]",
        ),
        ("sizes 202 555 0100", None),
        (
            "from 2001:db8::8a2e:370:7334 at 12:30:45 in std::vector",
            "from [IP] at 12:30:45 in std::vector",
        ),
        (
            f"+1 (202) 555-0100 {CARD_NUMBER} 192.0.2.1 jo@example.org",
            "[PHONE] [CARD] [IP] [EMAIL]",
        ),
        ("7 4111-1111-1111-1111 1229", "7 [CARD] 1229"),
        ("root@192.0.2.1!", "[EMAIL]!"),
    ],
)
def test_masking_respects_validators_and_context(text, expected):
    assert mask_spans(text, find_spans(text, 0.5)) == (expected or text)


def test_context_adjusts_score_without_dropping_base_spans():
    scores = [
        find_spans(f"{word} 10.0.0.1", 0.5)[0].score
        for word in ("version", "see", "server")
    ]
    assert scores == pytest.approx([0.25, 0.6, 0.95])


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "1",
        "1.",
        "1 ",
        "+1",
        "a@",
        "a.",
        "a:",
        "+1 (",
        "AB12 ",
        "é",
        "a(at)",
        "DE11",
    ],
)
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    find_spans("@" + unit * 200_000 + ".1.1.1", 0.5)
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = f"{generate_text(1, 200_000)} 😀 jo@example.org"
    docs = make_documents_df(
        spark, [None, "", generate_text(2) + " 12", long_text, CARD_NUMBER, CARD_NUMBER]
    )
    docs = docs.withColumns(
        {name: lit("mine") for name in ("personal_data", "masked", "result")}
    )
    detected = collect_by_id(find_personal_data(docs))
    masked = collect_by_id(mask_personal_data(docs))
    assert [len(detected[doc_id]["personal_data"]) for doc_id in range(6)] == [
        0,
        0,
        0,
        1,
        1,
        1,
    ]
    assert detected[3]["personal_data"][0]["start"] == long_text.index("jo@")
    expected = [
        None,
        "",
        generate_text(2) + " 12",
        long_text.replace("jo@example.org", "[EMAIL]"),
        "[CARD]",
        "[CARD]",
    ]
    assert [masked[doc_id]["text"] for doc_id in range(6)] == expected
    assert list(masked[0]) == docs.columns
    assert masked[4]["masked"] == masked[4]["result"] == "mine"
    assert mask_personal_data(make_documents_df(spark, [])).collect() == []


def test_query_orders_spans_by_kind_and_start(spark, tmp_path):
    table = make_documents_table(
        [None, "192.0.2.1 SSN 123-45-6789, b@x.org and a@x.org"]
    )
    rows = collect_by_id(
        queries.personal_data_spans(spark, write_tables(tmp_path, documents=table))
    )
    base_spans = "email:27:34,email:39:46,ip:0:9"
    assert list(rows[0].values())[:7] == [
        0,
        0,
        0,
        0,
        0,
        hashlib.sha256(b"").hexdigest(),
        "",
    ]
    assert list(rows[1].values())[:7] == [
        1,
        2,
        1,
        0,
        0,
        hashlib.sha256(base_spans.encode()).hexdigest(),
        f"{base_spans},ssn:14:25",
    ]


def test_masks_obfuscated_email_without_digits_or_at_sign(spark):
    assert (
        mask_personal_data(make_documents_df(spark, ["ask jo [at] example [dot] org"]))
        .first()
        .text
        == "ask [EMAIL]"
    )
