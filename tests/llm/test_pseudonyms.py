"""Tests for PII pseudonymization. All numbers, addresses, dates and keys are synthetic."""

import re
from datetime import datetime
from ipaddress import IPv6Address

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lowmark.llm import queries
from lowmark.llm.feistel import FeistelCipher
from lowmark.llm.pseudonyms import pseudonymize, rewrite
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
)
from tests.support.frames import read_table, collect_sorted_tuples

KEY = b"sixteen or more bytes"
FORWARD = FeistelCipher(KEY)
BACKWARD = FeistelCipher(KEY, inverse=True)


def pseudonymize_text(text: str, cipher: FeistelCipher = FORWARD) -> str:
    return rewrite(text, cipher)[0]


def shape(text: str) -> str:
    return re.sub(r"\d", "9", re.sub(r"[^\W\d]", lambda m: "aA"[m[0].isupper()], text))


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_cipher_permutes_any_range(size):
    permuted = [FORWARD.permute(value, size, "tweak") for value in range(size)]
    assert sorted(permuted) == [BACKWARD.permute(n, size, "tweak") for n in permuted]
    assert sorted(permuted) == list(range(size))


@pytest.mark.parametrize(
    ("kind", "value"),
    [
        ("card", "4111111111111111"),
        ("card", "5500-0000-0000-0004"),
        ("card", "3782 822463 10005"),
        ("iban", "GB82 WEST 1234 5698 7654 32"),
        ("iban", "DE89370400440532013000"),
        ("ssn", "123-45-6789"),
        ("ipv4", "192.0.2.17"),
        ("phone", "+1 (202) 555-0100"),
        ("phone", "202.555.0100"),
        ("phone", "+44 20 7946 0000"),
        ("date", "2024-02-29"),
        ("date", "31.12.1999"),
        ("date", "03/04/2021"),
        ("date", "25/12/2020"),
        ("email", "Zoé.Doe+1@mail3.example.com"),
    ],
)
def test_pseudonym_is_valid_format_preserving_and_reversible(kind, value):
    text, spans = rewrite(f"𠀀 ({value}).", FORWARD)
    assert spans == [(kind, 3, len(value))]
    assert value not in text and shape(text) == shape(f"𠀀 ({value}).")
    assert rewrite(text, BACKWARD) == (f"𠀀 ({value}).", spans)
    assert pseudonymize_text(value, FeistelCipher(KEY.upper())) != pseudonymize_text(
        value
    )


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112",
        "x4111111111111111",
        "GB83 WEST 1234 5698 7654 32",
        "666-45-6789 123-00-6789",
        "256.1.1.1 1.2.3.4.5 Version 2.0.",
        "2023-02-29 1850-01-01 13/13/2020 May 32, 2020",
        "in 2021, 1500 of 30000 at noon@home",
        "2020:12:30 rows[2000::2] 2001::db8::1 2001:0::0",
    ],
)
def test_invalid_values_are_unchanged(text):
    assert rewrite(text, FORWARD) == (text, [])


def test_detects_card_preceded_by_another_number():
    assert rewrite("in 2021 4111 1111 1111 1111", FORWARD)[1] == [("card", 8, 19)]


@pytest.mark.parametrize(
    "iban", ["BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332"]
)
@pytest.mark.parametrize("sequel", [" EUR", " BIC ABCD", " 2024"])
def test_iban_match_excludes_trailing_word_resembling_a_group(iban, sequel):
    assert rewrite(iban + sequel, FORWARD) == (
        pseudonymize_text(iban) + sequel,
        [("iban", 0, len(iban))],
    )


@pytest.mark.parametrize(
    "value", ["4111111111111111", "202-555-0100", "pat@example.org"]
)
@pytest.mark.parametrize("sentence", ["連絡{}です", "번호{}입니다", "โท{}ครับ"])
def test_detects_values_in_scripts_without_spaces(sentence, value):
    text, ((_, start, length),) = rewrite(sentence.format(value), FORWARD)
    assert (text, start, length) == (
        sentence.format(pseudonymize_text(value)),
        2,
        len(value),
    )


def test_ipv6_pseudonym_is_consistent_across_notations():
    address = IPv6Address("2001:db8:0:12::8a2e:7")
    notations = [address.compressed, address.exploded, address.exploded.upper()]
    (pseudonym,) = {IPv6Address(pseudonymize_text(notation)) for notation in notations}
    assert pseudonym != address
    for notation in notations:
        assert len(pseudonymize_text(notation)) == len(notation)
        assert (
            pseudonymize_text(pseudonymize_text(f"[{notation}]:80"), BACKWARD)
            == f"[{notation}]:80"
        )


def test_pseudonyms_are_consistent_across_formats():
    assert pseudonymize_text("4111 1111 1111 1111").replace(
        " ", ""
    ) == pseudonymize_text("4111111111111111")
    assert pseudonymize_text("+1 202-555-0100")[3:] == pseudonymize_text("202-555-0100")
    assert pseudonymize_text("Pat@Example.org").lower() == pseudonymize_text(
        "pat@example.org"
    )
    date_formats = [
        "%Y-%m-%d",
        "%d.%m.%Y",
        "%m/%d/%Y",
        "%B %d, %Y",
        "%d %B %Y",
        "%Y-%m-%dT%H:%M",
    ]
    date_formats += ["%d %b %Y", "%b %d, %Y", "%b. %d, %Y"]
    original_date = datetime(1984, 3, 7)
    (pseudonym,) = {
        datetime.strptime(pseudonymize_text(original_date.strftime(fmt)), fmt)
        for fmt in date_formats
    }
    assert pseudonym != original_date


@given(st.text("0123456789٣ .:-/+()@aZéİß語") | st.text())
def test_rewrite_handles_arbitrary_text(text):
    rewritten, spans = rewrite(text, FORWARD)
    assert spans or rewritten == text


def test_rejects_short_key():
    with pytest.raises(ValueError, match="16 bytes"):
        FeistelCipher(b"short")


def test_edge_case_rows_round_trip(spark):
    docs_df = make_documents(
        spark, [*EDGE_CASE_ROWS, (8, LONG_TEXT + " 192.0.2.17"), (9, "192.0.2.17")]
    )
    pseudonymized_df = pseudonymize(docs_df, KEY)
    changed_rows = collect_sorted_tuples(
        pseudonymized_df.filter("size(spans) > 0"), "doc_id", "text"
    )
    assert changed_rows == [
        (8, f"{LONG_TEXT} {pseudonymize_text('192.0.2.17')}"),
        (9, pseudonymize_text("192.0.2.17")),
    ]
    assert pseudonymized_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "spans"]
    assert collect_sorted_tuples(
        pseudonymize(pseudonymized_df, KEY, inverse=True).drop("spans")
    ) == collect_sorted_tuples(docs_df)
    assert pseudonymize(make_documents(spark, []), KEY).isEmpty()


def fails_luhn(value: str) -> bool:
    return value.isdigit() and (
        sum(
            map(int, value[1::2] + "".join(str(2 * int(digit)) for digit in value[::2]))
        )
        % 10
        != 0
    )


def test_query_replaces_every_valid_card_phone_ip_and_email(spark, data_root):
    dataset_dir = str(data_root / "sf0.01")
    pii_pattern = re.compile(
        r"\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+|\w+@\w+\.\w+"
    )
    pseudonymized_by_id = dict(
        collect_sorted_tuples(
            queries.pseudonymized_documents(spark, dataset_dir), "doc_id", "text"
        )
    )
    for row in read_table(dataset_dir, "documents"):
        pii_values, text = (
            pii_pattern.findall(row["text"]),
            pseudonymized_by_id[row["doc_id"]],
        )
        assert all((value in text) == fails_luhn(value) for value in pii_values)
        assert pii_values or text == row["text"]
