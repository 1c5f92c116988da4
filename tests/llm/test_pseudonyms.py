"""Tests for format-preserving pseudonymization. All PII and keys in this module are synthetic."""

from __future__ import annotations

import hashlib
import ipaddress
import re
from datetime import date, datetime, timedelta
from random import Random

import pytest
import xxhash
from pyspark.sql.functions import expr, lit

from shelfscan.llm import queries
from shelfscan.llm.feistel import ALPHANUMERIC, Feistel
from shelfscan.llm.pseudonyms import PII_FORMATS, PiiFormat, pseudonymize
from tests.llm.corpora import (
    assert_input_columns_preserved,
    make_documents,
    get_executed_plan,
    random_text,
    with_clashing_columns,
)


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    return (
        int(
            "".join(
                str(int(char, 36)) for char in (iban[4:] + iban[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )


def make_matcher(pattern: str):
    return re.compile(pattern).fullmatch


VALUES = {
    "4111111111111111": (
        "card",
        lambda value: passes_luhn(value) and re.fullmatch(r"4\d{15}", value),
    ),
    "3782 822463 10005": (
        "card",
        lambda value: passes_luhn(value) and re.fullmatch(r"3\d{3} \d{6} \d{5}", value),
    ),
    "GB82 WEST 1234 5698 7654 32": (
        "iban",
        lambda value: passes_mod_97(value) and re.match(r"GB\d\d [A-Z]{4} \d", value),
    ),
    "DE89370400440532013000": ("iban", passes_mod_97),
    "078-05-1120": (
        "ssn",
        make_matcher(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
    ),
    "192.0.2.255": ("ip", ipaddress.IPv4Address),
    "1984-02-29": ("date", datetime.fromisoformat),
    "July 4, 1999": ("date", lambda value: datetime.strptime(value, "%B %d, %Y")),
    "+1 (017) 555-0100": ("phone", make_matcher(r"\+1 \(\d{3}\) \d{3}-\d{4}")),
    "+44 20 7946 0958": ("phone", make_matcher(r"\+44 \d\d \d{4} \d{4}")),
    "Zoé.91@mail6.example.com": (
        "email",
        make_matcher(r"[A-Z][a-z][à-ý]\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com"),
    ),
    f'token = "{"0a" * 20}': ("secret", make_matcher(r'token = "(\d[a-f]){20}')),
    f"access_token:{'ab' * 16}": ("secret", make_matcher(r"access_token:[a-f]{32}")),
    "password=madeup": ("password", make_matcher(r"password=[a-z]{6}")),
    'DB_PASSWORD": "Made!up-42': (
        "password",
        make_matcher(r'DB_PASSWORD": "[A-Z][a-z]{3}![a-z]{2}-\d\d'),
    ),
    f"AKIA{'MADEUP27' * 2}": ("access_key", make_matcher(r"AKIA([A-Z]{6}[2-7]{2}){2}")),
    f"ASIA{'FAKE' * 4}": ("access_key", make_matcher(r"ASIA[A-Z]{16}")),
    f"ghp_{'MadeUp' * 6}": (
        "api_token",
        make_matcher(r"ghp_([A-Z][a-z]{3}[A-Z][a-z]){6}"),
    ),
    "1984-02-29T10:00:00": (
        "date",
        lambda value: datetime.fromisoformat(value).hour == 10,
    ),
    "BE68 5390 0754 7034 EUR": (
        "iban",
        lambda value: passes_mod_97(value[:-4]) and value.endswith(" EUR"),
    ),
    "BE68 5390 0754 7034 BIC": (
        "iban",
        lambda value: passes_mod_97(value[:-4]) and value.endswith(" BIC"),
    ),
    "pwd=ab12c": ("password", make_matcher(r"pwd=[a-z]{2}\d\d[a-z]")),
    'myPassword = "made up, too!"': (
        "password",
        make_matcher(r'myPassword = "[a-z]{4} [a-z]{2}, (?!too)[a-z]{3}!"'),
    ),
    f"password={'x' * 150}": (
        "password",
        make_matcher(r"password=(?!.*xxxxx)[a-z]{150}"),
    ),
    f"password={'made-' * 40}up": (
        "password",
        make_matcher(r"password=(?!.*made)([a-z]{4}-){40}[a-z]{2}"),
    ),
    f"token={'0' * 132}": ("secret", make_matcher(r"token=(?!.*0{7})\d{132}")),
    f"ghp_{'x' * 30_000}": ("api_token", make_matcher(r"ghp_(?!.*x{7})[a-z]{30000}")),
    f"{'x' * 65}@{'xx.' * 9}org": (
        "email",
        make_matcher(r"(?!.*xxxxx)[a-z]{65}@([a-z]{2}\.){9}org"),
    ),
}


def pseudonymize_texts(spark, texts, key="one key", **options):
    return (
        pseudonymize(make_documents(spark, enumerate(texts)), key, **options)
        .orderBy("doc_id")
        .collect()
    )


@pytest.mark.parametrize("radices", [(17, 43, 1), (10, 10, 10), (2, 1, 26)])
def test_feistel_network_permutes_its_domain(spark, radices):
    first, second, third = radices
    domain_df = spark.range(first * second * third)
    digits = expr(
        f"array(id % {first}, id div {first} % {second}, id div {first * second})"
    )
    pairs = domain_df.select(
        digits, Feistel("key", "test").digits(digits, lit(list(radices)))
    ).collect()
    assert sorted(permuted for _, permuted in pairs) == sorted(
        original for original, _ in pairs
    )
    assert sum(original == permuted for original, permuted in pairs) < 8


def test_pseudonyms_are_valid_and_reversible_with_key(spark):
    texts = [f"See <{value}>." for value in VALUES]
    rows = pseudonymize_texts(spark, texts)
    for row, (value, (kind, is_valid)) in zip(rows, VALUES.items()):
        pseudonym = re.fullmatch(r"See <(.*)>\.", row.text)[1]
        assert (
            pseudonym != value and is_valid(pseudonym) and row.pii_kinds == [kind]
        ), row
    assert [
        row.text
        for row in pseudonymize_texts(spark, [row.text for row in rows], inverse=True)
    ] == texts
    assert all(
        other_row.text != row.text
        for other_row, row in zip(pseudonymize_texts(spark, texts, key="another"), rows)
    )


def test_pseudonyms_are_consistent_across_documents_and_formats(spark):
    original = "4111111111111111 2001-12-31 ann@example.org 202-555-0100 192.0.2.1"
    reformatted = (
        "4111-1111-1111-1111 31.12.2001 ANN@EXAMPLE.ORG 202.555.0100 192.0.2.1"
    )
    first, second = (
        row.text.split() for row in pseudonymize_texts(spark, [original, reformatted])
    )
    assert not set(first) & set(original.split())
    assert first == [
        second[0].replace("-", ""),
        "-".join(reversed(second[1].split("."))),
        second[2].lower(),
        second[3].replace(".", "-"),
        second[4],
    ]


@pytest.mark.parametrize(
    "layouts",
    [
        [
            "202-555-0100",
            "(202) 555-0100",
            "+1 202-555-0100",
            "+12025550100",
            "1-202-555-0100",
        ],
        ["+44 20 7946 0958", "+442079460958", "+44 (20) 7946-0958"],
    ],
)
def test_phone_pseudonym_has_same_digits_across_formats(spark, layouts):
    texts = [row.text for row in pseudonymize_texts(spark, layouts)]
    assert [re.sub(r"\d", "0", text) for text in texts] == [
        re.sub(r"\d", "0", text) for text in layouts
    ]
    (national_number,) = {re.sub(r"\D", "", text)[-10:] for text in texts}
    assert national_number != re.sub(r"\D", "", layouts[0])[-10:]


def reference_feistel_permute(
    kind: str, digits: list[int], radices: list[int]
) -> list[int]:
    """Permute the digits with a pure Python reference implementation of the Feistel network."""
    digits = list(digits)
    key = hashlib.sha256(b"one key").hexdigest()
    for round_index in range(10):
        round_hash = hashlib.sha256(
            f"{key}|{kind}|{round_index}|{radices}|{digits[round_index % 2 :: 2]}".encode()
        ).hexdigest()
        for position in range(1 - round_index % 2, len(digits), 2):
            shift = xxhash.xxh64_digest(
                position.to_bytes(4, "little"),
                xxhash.xxh64_intdigest(round_hash.encode(), 42),
            )
            digits[position] = (
                digits[position] + int.from_bytes(shift, signed=True)
            ) % radices[position]
    return digits


def reference_pseudonym(value: str) -> str | None:
    """Return the expected pseudonym if the whole value is a valid card number, Belgian IBAN, phone number or date."""
    digits = re.sub(r"\D", "", value)

    def encrypt_digits(kind: str, plaintext: str) -> str:
        return "".join(
            map(
                str,
                reference_feistel_permute(
                    kind, list(map(int, plaintext)), [10] * len(plaintext)
                ),
            )
        )

    def restore_format(new_digits: str) -> str:
        return re.sub(r"\d", "{}", value).format(*new_digits)

    if re.fullmatch(r"\d{16}|\d{4}( \d{4}){3}", value) and passes_luhn(value):
        payload = digits[0] + encrypt_digits("card", digits[1:-1])
        return next(
            filter(passes_luhn, (restore_format(f"{payload}{n}") for n in range(10)))
        )
    if re.fullmatch(r"BE\d\d( \d{4}){3,7}", value) and passes_mod_97(value):
        account = encrypt_digits("iban", digits[2:])
        return next(
            filter(
                passes_mod_97,
                (restore_format(f"{n:02d}{account}") for n in range(2, 99)),
            )
        )
    if re.fullmatch(r"(\+1 )?\d{3}-\d{3}-\d{4}", value):
        return restore_format(digits[:-10] + encrypt_digits("phone", digits[-10:]))
    if date_match := re.fullmatch(r"([1-9])/([1-9])/(19\d\d)", value):
        days = (
            date(int(date_match[3]), int(date_match[1]), int(date_match[2]))
            - date(1900, 1, 1)
        ).days
        high, low = reference_feistel_permute("date", divmod(days, 4297), [17, 4297])
        new_date = date(1900, 1, 1) + timedelta(high * 4297 + low)
        return f"{new_date.month}/{new_date.day}/{new_date.year}"
    return None


def plainly_rewritten(text: str) -> str:
    """Pseudonymize the text using a brute-force, leftmost-longest search over word spans."""
    words, output = text.split(" "), []
    while words:
        candidates = (
            (reference_pseudonym(" ".join(words[:n_words])), n_words)
            for n_words in range(8, 0, -1)
        )
        replacement, n_words = next(
            (candidate for candidate in candidates if candidate[0]), (words[0], 1)
        )
        output, words = [*output, replacement], words[n_words:]
    return " ".join(output)


def test_overlapping_matches_agree_with_reference(spark):
    pii_values = [
        "4111 1111 1111 1111",
        "5500005555555559",
        "BE68 5390 0754 7034",
        "+1 202-555-0100",
        "2/9/1984",
    ]
    rng = Random(0)
    non_pii_values = [
        "2024",
        "7301",
        "0042",
        "EUR",
        "paid",
        "é😀",
        "4111 1111 1111 1112",
        "BE00 1234",
        "",
    ]
    texts = [
        "paid in 2024 4111 1111 1111 1111",
        *(" ".join(rng.choices(pii_values + non_pii_values, k=12)) for _ in range(150)),
    ]
    actual = [row.text for row in pseudonymize_texts(spark, texts)]
    assert actual == list(map(plainly_rewritten, texts))
    assert not any(value in text for value in pii_values for text in actual)


def test_values_failing_validation_are_unchanged(spark):
    text = "4111111111111112 GB83WEST12345698765432 666-12-3456 256.1.1.1 1.2.3.4.5 2023-02-29 v2.0 x4111111111111111 @"
    assert [
        (row.text, row.n_pseudonyms) for row in pseudonymize_texts(spark, [text])
    ] == [(text, 0)]


def test_password_pseudonym_is_consistent_across_labels_and_prose_is_unchanged(spark):
    prose = "Password: required. The password is long. ASIA and AKIAS use sk_live_keys, pwd= abcdef"
    texts = [
        "password=made4up!!",
        "{'db_passwd': 'made4up'}",
        "?pwd=made4up&page=two",
        prose,
    ]
    unquoted, quoted, in_url, unchanged = (
        row.text for row in pseudonymize_texts(spark, texts)
    )
    pseudonym = unquoted.removeprefix("password=").removesuffix("!!")
    assert pseudonym != "made4up"
    assert (quoted, in_url, unchanged) == (
        f"{{'db_passwd': '{pseudonym}'}}",
        f"?pwd={pseudonym}&page=two",
        prose,
    )


def test_custom_format_does_not_require_prefilter(spark):
    badge_format = PiiFormat(
        "badge",
        "[A-Z]{3}/[A-Z]{5}",
        lambda value, cipher: cipher.text(value, ALPHANUMERIC),
    )
    (row,) = pseudonymize_texts(
        spark, ["wears ABC/DEFGH"], formats=[*PII_FORMATS, badge_format]
    )
    assert row.pii_kinds == ["badge"] and re.fullmatch(
        "wears (?!ABC/DEFGH)[A-Z]{3}/[A-Z]{5}", row.text
    )


def test_replaces_only_pii_in_sample_corpus(spark, sample):
    with pytest.warns(UserWarning, match="anyone can undo"):
        result = queries.pseudonymized_texts(spark, sample)
    texts = dict(
        queries.read_table(spark, sample, "documents")
        .select("doc_id", "text")
        .collect()
    )
    pii_count = 0
    for row in result.collect():
        original = texts[row.doc_id]
        pii_values = re.findall(
            r"\S+@\S+\.com|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+|\b[0-9a-fA-F]{40}\b",
            original,
        )
        pii_values += filter(passes_luhn, re.findall(r"\b\d{16}\b", original))
        assert row.n_pseudonyms == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert pii_values or row.text == original
        pii_count += len(pii_values)
    assert pii_count > 20
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(result))


def test_handles_edge_case_rows(spark):
    long_text = f"{random_text(1, 100_000)} {'9' * 50_000} {'a.' * 50_000} a@{'1.' * 50_000} {'a_' * 50_000} "
    long_text += "1112 " * 20_000 + "192.0.2.1 " * 1000
    result = pseudonymize(
        with_clashing_columns(
            make_documents(spark, [(None, None), (1, ""), (1, ""), (2, long_text)])
        ),
        "key",
    )
    rows = result.orderBy("doc_id").collect()
    assert [(row.text, row.n_pseudonyms) for row in rows[:3]] == [
        (None, 0),
        ("", 0),
        ("", 0),
    ]
    assert rows[3].n_pseudonyms == 1000 and rows[3].text.startswith(long_text[:-10_000])
    assert_input_columns_preserved(result)
    assert pseudonymize(make_documents(spark, []), "key").count() == 0
