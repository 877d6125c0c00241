"""Test PII detection and masking. All addresses, numbers and credentials are synthetic or published test values."""

import hashlib
import re

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridtally.llm import queries
from gridtally.llm.personal_data import CORE_RECOGNIZERS, find_personal_data, mask_spans
from tests.builders import rows
from tests.llm.corpus import make_documents_df


def extract_digits(text):
    return re.sub("[^0-9]", "", text)


def is_luhn_valid(number):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(number[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19
        and is_luhn_valid(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = [
    "a",
    "_",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "é",
    "😀",
    "1",
    "25",
    "256",
    "0",
    "4111",
    "1111",
    "b.c",
    "1.2.3",
]


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
@example(
    "a@b.c_d@e.f 999.1.1.1.1.2.3.4 4111 1111 1111 1111 +1 (555) 555-0100. 0001.2.3.4"
)
def test_core_spans_match_reference_patterns(text):
    assert [
        span[:3] for recognizer in CORE_RECOGNIZERS for span in recognizer.spans(text)
    ] == reference_pii_spans(text)


def test_masking_respects_validators_and_context(spark):
    cases = {
        "😀 mail me: x.y@mail.example.com!": "😀 mail me: <email>!",
        "4111 1111 1111 1111 but 4111 1111 1111 1112": "<card> but 4111 1111 1111 1112",
        "GB82 WEST 1234 5698 7654 32 or GB83WEST12345698765432": "<iban> or GB83WEST12345698765432",
        "ssn 123-45-6789, ssn 666-45-6789": "ssn <ssn>, ssn 666-45-6789",
        "see 123-45-6789 and 555-555-0100 and 011000015": "see 123-45-6789 and 555-555-0100 and 011000015",
        "routing 011000015, call (555) 555-0100": "routing <routing>, call <local_phone>",
        "call +1 (555) 555-0100 from 2606:4700::1 at 12:30:45": "call <phone> from <ipv6> at 12:30:45",
        'api_key = "0123456789abcdefghij0123"': 'api_key = "<secret>"',
        "10.0.0.1@example.com": "<email>",
        "": "",
        None: None,
    }
    docs_df = make_documents_df(
        spark, [*enumerate(cases), (None, "1.2.3.4"), (None, "1.2.3.4")]
    ).withColumn("spans", F.lit(1))
    actual = rows(
        find_personal_data(docs_df), "doc_id", mask_spans(F.col("text"), F.col("spans"))
    )
    assert actual == [(None, "<ip>")] * 2 + list(enumerate(cases.values()))
    assert find_personal_data(docs_df.limit(0)).isEmpty()


def test_context_words_adjust_score_without_suppressing_core_spans(spark):
    texts = [
        "version 1.2.3.4",
        "1.2.3.4",
        "server 1.2.3.4",
        "server" + " " * 60 + "1.2.3.4",
    ]
    actual = rows(
        find_personal_data(make_documents_df(spark, enumerate(texts))),
        "doc_id",
        "spans.score",
    )
    assert [scores for _, scores in actual] == [[0.5], [0.7], [1.0], [0.7]]


@pytest.mark.parametrize("filler", ["a", "1", "1.", "1 "])
def test_detects_span_after_long_repeated_prefix_in_linear_time(filler):
    text = filler * 100_000 + "@ a@b.c"
    assert [span for recognizer in CORE_RECOGNIZERS for span in recognizer.spans(text)][
        0
    ][:3] == ("email", len(text) - 5, len(text))


def test_query_returns_core_span_counts_and_digest(spark, data_dir):
    expected = []
    for doc_id, text in rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        spans = reference_pii_spans(text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(
                    sum(span[0] == kind for span in spans)
                    for kind in REFERENCE_PII_RULES
                ),
                digest,
            )
        )
    actual = rows(queries.personal_data_spans(spark, data_dir))
    assert [row[:-1] for row in actual] == expected
    assert all(any(row[column] for row in expected) for column in range(1, 5))
    assert any("secret:" in row[-1] for row in actual)
