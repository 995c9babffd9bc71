"""All names, addresses and numbers in this file are synthetic test data."""

import hmac
import re
import string

import pytest
from pyspark.sql.functions import lit

from loadaudit.llm.personal_data import GIVEN_NAMES
from loadaudit.llm.surrogates import Pseudonymizer, hmac_sha256
from tests.compare import records
from tests.llm.corpora import (
    TextGenerator,
    make_documents,
    table,
    with_conflicting_columns,
)

TEXTS = {
    "mail": "Write to zoë.k7@mail.example.org, ZOË.K7@MAIL.EXAMPLE.ORG or bo@mail.example.org.",
    "same mail": "😀 zoë.k7@mail.example.org",
    "phones": "+1 (555) 010-4477 or 555.010.4477 or +49 30 1234 5678 or (555) 010-4478",
    "cards": "4111 1111 1111 1111 and 4111111111111111 and 5111111111111111",
    "numbers": "(555) 010-4477 192.0.2.17 000-12-3456",
    "names": "Mary Quill met Dr. Ashgrove and John Quill. Later, Quill's friend Mary left.",
    "scripts": "Ольга Небылова, Иван Небылов, Νίκος Ψευδόπουλος, иван@пример.рф",
    "long": TextGenerator(0).prose(100_000) + " 192.0.2.17" * 5_000,
    "clean": "The General Public License 3.0 of 2007-06-29 cost 1,250.50; see 1.2.3.4.5 or @home. Mary did.",
    "empty": "",
    "null": None,
}


def apply_surrogates(spark, texts, key=b"a test key"):
    return [
        row.text
        for row in records(
            Pseudonymizer(key).rewrite(make_documents(spark, texts)).orderBy("doc_id")
        )
    ]


def layout(text):
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in text
    )


def luhn_checksum(number):
    digits = [int(digit) for digit in reversed(number) if digit != " "]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


@pytest.fixture(scope="module")
def result(spark):
    return dict(zip(TEXTS, apply_surrogates(spark, TEXTS.values())))


def test_preserves_format_and_leaves_text_without_pii_unchanged(result):
    for name, text in TEXTS.items():
        assert (result[name] == text) == (name in ("clean", "empty", "null"))
        assert layout(result[name] or "") == layout(text or "") or name in (
            "names",
            "scripts",
        )


def test_replaces_all_identifiers(result):
    output_text = " ".join(filter(None, result.values())).lower()
    originals = "zoë.k7 example 010-447 1111 192.0.2.17 000-12-3456 quill ashgrove небылов пример"
    assert [original for original in originals.split() if original in output_text] == []


def test_surrogates_are_consistent_across_formats_and_documents(result):
    email, uppercase_email, other_email = re.findall(r"[\w.]+@[\w.]+\w", result["mail"])
    assert email == uppercase_email.lower() == result["same mail"][2:] != other_email
    assert email.split("@")[1] == other_email.split("@")[1] and email.endswith(".org")

    phones = [re.sub(r"\D", "", phone) for phone in result["phones"].split(" or ")]
    assert (
        phones[0] == f"1{phones[1]}"
        and phones[2].startswith("49")
        and phones[3] != phones[1]
    )
    assert set(result["long"].split()[-5_000:]) == {result["numbers"].split()[2]}


def test_preserves_card_network_and_luhn_checksum(result):
    spaced, compact, invalid = result["cards"].split(" and ")
    assert spaced.replace(" ", "") == compact
    assert (compact[0], luhn_checksum(compact)) == ("4", 0)
    assert (invalid[0], luhn_checksum(invalid)) == (
        "5",
        luhn_checksum("5111111111111111"),
    )


def test_name_surrogates_preserve_gender_script_and_shared_surnames(result):
    sentence_pattern = (
        r"(\w+) (\w+) met Dr\. (\w+) and (\w+) \2\. Later, \2's friend \1 left\."
    )
    first_given, surname, doctor_surname, second_given = re.fullmatch(
        sentence_pattern, result["names"]
    ).groups()
    assert first_given in set(GIVEN_NAMES["Latin", "female"]) - {"Mary"}
    assert second_given in set(GIVEN_NAMES["Latin", "male"]) - {"John"}
    assert surname != doctor_surname

    names_pattern = r"(\w+) ([А-Я][а-я]+)ова, (\w+) ([А-Я][а-я]+)ов, (\w+) [Α-Ω][α-ω]+ος, [а-я]+@[а-я]+\.рф"
    parts = re.fullmatch(names_pattern, result["scripts"]).groups()
    given_names, stems = parts[::2], parts[1::2]
    assert stems[0] == stems[1]
    for name, category in zip(
        given_names, [("Cyrillic", "female"), ("Cyrillic", "male"), ("Greek", "male")]
    ):
        assert name in GIVEN_NAMES[category]


def test_surrogates_are_deterministic_per_key(spark, result):
    assert apply_surrogates(spark, [TEXTS["numbers"]]) == [result["numbers"]]
    assert apply_surrogates(spark, [TEXTS["numbers"]], b"another key") != [
        result["numbers"]
    ]


@pytest.mark.parametrize("key", [b"short", b"long" * 20])
def test_hmac_sha256_matches_standard_library(spark, key):
    (digest,) = spark.range(1).select(hmac_sha256(key, lit("zoë"))).first()
    assert digest == hmac.digest(key, "zoë".encode(), "sha256")


def test_surrogates_do_not_collide_when_value_space_is_dense_or_exhausted(spark):
    ip_addresses = [".".join(f"{number:04d}") for number in range(0, 10_000, 3)]
    emails = [
        f"{character}@mail.example"
        for character in string.ascii_lowercase + string.digits
    ]
    surrogates = apply_surrogates(spark, ip_addresses + emails)
    assert len(set(surrogates)) == len(surrogates) and not set(surrogates) & set(
        ip_addresses + emails
    )
    assert {layout(address) for address in surrogates[: len(ip_addresses)]} == {
        "9.9.9.9"
    }


def test_handles_null_ids_duplicates_column_conflicts_and_empty_input(spark):
    docs_df = with_conflicting_columns(table(spark, [(None, "192.0.2.17")] * 2))
    pseudonymized_df = Pseudonymizer(b"key").rewrite(docs_df)
    first, second = records(pseudonymized_df)
    assert set(pseudonymized_df.columns) == {*docs_df.columns, "n_replaced"}
    assert (
        first == second
        and (first.names, first.n_replaced) == ("own", 1)
        and first.text != "192.0.2.17"
    )
    assert Pseudonymizer(b"key").rewrite(docs_df.limit(0)).isEmpty()
