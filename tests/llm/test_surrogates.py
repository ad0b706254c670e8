"""Tests for PII pseudonymisation. All people, addresses, numbers and credentials are synthetic."""

import hmac
import ipaddress
import re

from pyspark.sql import functions as F

from plaudit.llm.corpus import read_corpus_table
from plaudit.llm.entities import GIVEN_NAMES
from plaudit.llm.queries import pseudonymised_documents
from plaudit.llm.surrogates import assign_surrogates, hmac_sha256, replace_personal_data
from tests.llm.corpora import collect_by_id, documents, prose, with_conflicting_columns
from tests.rows import make_df

KEY = b"a key for the tests"


def pseudonymize_texts(spark, texts, key=KEY):
    return [
        row.text
        for row in replace_personal_data(documents(spark, texts), key)
        .orderBy("doc_id")
        .collect()
    ]


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def test_hmac_sha256_matches_stdlib(spark):
    keys = [KEY, b"long" * 30]
    digests = (
        spark.range(1).select(*(hmac_sha256(key, F.lit("é")) for key in keys)).first()
    )
    assert list(digests) == [
        hmac.digest(key, "é".encode(), "sha256").hex() for key in keys
    ]


def test_surrogates_preserve_type_gender_script_and_format(spark):
    female, male = (
        "|".join(GIVEN_NAMES[gender, "latin"]) for gender in ("female", "male")
    )
    patterns = {
        "4111 1111 1111 1111": r"4\d{3} \d{4} \d{4} \d{4}",
        "10.200.3.44": r"\d\d\.\d{3}\.\d\.\d\d",
        "Write to Kim.Lee42@mail.example.org.": r"Write to [A-Z][a-z]{2}\.[A-Z][a-z]{2}\d\d@[a-z]{4}\.[a-z]{7}\.org\.",
        "+1 (415) 555-0132!!": r"\+1 \(\d{3}\) \d{3}-\d{4}!!",
        "+44 20 7946 0958": r"\+44 \d\d \d{4} \d{4}",
        "078-05-1120": r"\d{3}-\d\d-\d{4}",
        "DE89 3704 0044 0532 0130 00": r"DE\d\d( \d{4}){4} \d\d",
        'ACCESS_TOKEN = "00ff00ff12ab34cd"': r'ACCESS_TOKEN = "[0-9a-f]{16}"',
        "Dr. Anna O'Neill met John.": rf"Dr\. (?!Anna)({female}) [A-Z]'[A-Z][a-z]{{4}} met (?!John)({male})\.",
        "Ольга Иванова": rf"({'|'.join(GIVEN_NAMES['female', 'cyrillic'])}) [А-Я][а-я]{{3}}ова",
        "Νίκος Παπαδόπουλος": rf"({'|'.join(GIVEN_NAMES['male', 'greek'])}) [Α-Ω][α-ω]{{9}}ος",
    }
    results = pseudonymize_texts(spark, list(patterns))
    for (text, pattern), result in zip(patterns.items(), results):
        assert result != text and re.fullmatch(pattern, result), result
    assert passes_luhn(results[0]) and ipaddress.ip_address(results[1])
    assert pseudonymize_texts(spark, list(patterns)[::-1])[::-1] == results
    assert not set(pseudonymize_texts(spark, list(patterns), b"another key")) & set(
        results
    )


def test_iban_surrogates_preserve_checksum_validity(spark):
    def iban_mod97(iban):
        compact = iban.replace(" ", "")
        return (
            int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
        )

    ibans = [
        "DE89 3704 0044 0532 0130 00",
        "GB82WEST12345698765432",
        "NL91 ABNA 0417 1643 00",
        "NL93ABNA0417164300",
    ]
    results = pseudonymize_texts(spark, ibans)
    assert [iban_mod97(iban) for iban in results] == [1, 1, 1, 3]
    assert all(
        len(new) == len(old) and new[4:] != old[4:] for old, new in zip(ibans, results)
    )


def test_mentions_of_same_entity_share_a_surrogate(spark):
    texts = [
        "Mary Quill wrote. Ms. Quill left, but Quill's dog and Mary stayed.",
        "Peter Quill",
    ]
    texts += ["ab@cd.example", "AB@CD.EXAMPLE", "+1 (415) 555-0132", "415.555.0132"]
    passage, relative_name, lower_email, upper_email, long_phone, short_phone = (
        pseudonymize_texts(spark, texts)
    )
    given_name, surname = passage.split()[:2]
    assert (
        passage
        == f"{given_name} {surname} wrote. Ms. {surname} left, but {surname}'s dog and {given_name} stayed."
    )
    assert relative_name.split()[1] == surname != "Quill"
    assert lower_email.upper() == upper_email
    assert re.sub(r"\D", "", long_phone) == "1" + short_phone.replace(".", "")


def test_surrogates_are_unique_and_avoid_real_values_in_dense_value_space(spark):
    values = [f"{i:02}" for i in range(100)] + [str(i) for i in range(200, 500)]
    entities = make_df(
        spark, [("phone", value) for value in values], "kind string, value string"
    )
    surrogates = {
        row.value: row.surrogate for row in assign_surrogates(entities, KEY).collect()
    }
    assert surrogates.keys() == set(values)
    assert len(set(surrogates.values()) - set(values)) == len(values)


def test_replaces_corpus_pii_and_preserves_other_text(spark, archive):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\d+\.\d+\.\d+\.\d+|(?i:[0-9a-f]{40})"
    )
    results = collect_by_id(pseudonymised_documents(spark, archive))
    for row in read_corpus_table(spark, archive, "documents").collect():
        result, matches = results[row.doc_id], pii_pattern.findall(row.text)
        assert result.n_replaced == len(matches), row.text
        assert not [value for value in matches if value in result.text]
        assert pii_pattern.sub("", result.text) == pii_pattern.sub("", row.text)


def test_edge_case_rows(spark, broadcast_up_to):
    broadcast_up_to(1)
    clean_text = (
        "Version 1.2.3.4.5 of 2024-03-25 costs 1,234.56, and 999.1.1.1 is no address."
    )
    rows = [
        (0, None),
        (1, ""),
        (2, clean_text),
        (None, "8.8.8.8"),
        (3, "8.8.8.8"),
        (3, "8.8.8.8"),
    ]
    docs = with_conflicting_columns(
        documents(
            spark, [*rows, (4, f"{prose(1, 20)} 8.8.8.8\n" * 5000 + "x" * 100_000)]
        )
    )
    result = replace_personal_data(docs, KEY)
    assert result.columns == [*docs.columns, "replaced"]
    texts = [row.text for row in result.orderBy("doc_id").collect()]
    surrogate = texts[0]
    assert surrogate != "8.8.8.8"
    assert texts[1:] == [
        None,
        "",
        clean_text,
        surrogate,
        surrogate,
        f"{prose(1, 20)} {surrogate}\n" * 5000 + "x" * 100_000,
    ]
    assert replace_personal_data(documents(spark, []), KEY).count() == 0
