import re
from ipaddress import ip_address
from random import Random
from time import perf_counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tastemill.llm import names, queries
from tastemill.llm.entities import find_mentions, iban_remainder, passes_luhn
from tastemill.llm.pii import replace_personal_data
from tastemill.sources.tables import table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_rows, data_dir

# All names, addresses, numbers and credentials in this module are synthetic test data.
PII_CASES = [
    ("Write to {}.", "Kim.Ash_7@mail.example.org", "email"),
    ("<{}>", "почта@пример.рф", "email"),
    ("call {}%%%", "+1 (202) 555-0143", "phone"),
    ("{},", "202.555.0199", "phone"),
    ("{}", "+44 20 7946 0958", "phone"),
    ("from {}:80", "192.0.2.41", "ipv4"),
    ("[{}]", "2001:db8::8a2e:370:7334", "ipv6"),
    ("{}!!", "4111 1111 1111 1111", "card"),
    ("{}", "1234567812345678", "card"),
    ("{}", "378282246310005", "card"),
    ("{} EUR", "DE89 3704 0044 0532 0130 00", "iban"),
    ("SSN {}", "078-05-1120", "ssn"),
    ('TOKEN = "{}"', "0A1B2C3D4E5F60718293A4B5C6D7E8F9", "secret"),
    ("use ghp_{}", "madeUpForTest0123456789", "secret"),
    ("Tel. {}", "030 / 1234567", "phone"),
    ("Téléphone : {}.", "01 99 00 12 34", "phone"),
    ("Ref AB12 {}", "4111 1111 1111 1111", "card"),
    ("{} 2024 PAID", "BE68 5390 0754 7034", "iban"),
    ("SECRET_KEY={}", "madeUp0123456789", "secret"),
    ('password: "{}"', "made!up$(pass)9", "secret"),
    ("My password: {}.", "madeUp77!tail", "secret"),
    ("AKIA{}", "MADEUPFORTESTONL", "secret"),
    ("Authorization: Bearer {}", "madeUp0123456789.forTest", "secret"),
    ("({})", "eyJtYWRlIjoidXAifQ.eyJmb3IiOjF9.madeUpForTest", "secret"),
    ("postgres://app:{}@localhost/db", "madeUp", "secret"),
    (
        "-----BEGIN RSA PRIVATE KEY-----\n{}=\n-----END RSA PRIVATE KEY-----",
        "bWFkZSB1cCB0\nZm9yIHRlc3Q",
        "secret",
    ),
]
NON_PII_TEXT = """Version 1.2.3.4.5 of 2024-05-17, 12:30:45, 1700000000003 ms: 999.1.1.1, 3.1415926535897932. Token: none.
Backup 24-05-17-12-30-45 of the phone 2024-05-17, hotel 1234567, http://example.com:8080/a@b, ftp://me:****@host."""


def shape(text: str) -> list:
    return [
        "9" if c.isdigit() else (names.get_script(c), c.isupper()) if c.isalpha() else c
        for c in text
    ]


def run_pii_replacement(spark, texts: list, key: str = "k") -> list:
    return sorted(replace_personal_data(documents(spark, texts), key).collect())


def extract_surrogates(row) -> list[str]:
    return [row.text[entity.start : entity.end] for entity in row.entities]


def test_surrogates_preserve_entity_type_and_format(spark):
    rows = run_pii_replacement(
        spark, [template.format(value) for template, value, _ in PII_CASES]
    )
    for row, (template, value, kind) in zip(rows, PII_CASES, strict=True):
        [surrogate] = extract_surrogates(row)
        compact = surrogate.replace(" ", "")
        assert (
            row.entities[0].kind == kind
            and surrogate != value
            and row.text == template.format(surrogate)
        )
        assert (
            shape(surrogate) == shape(value)
            or kind == "ipv6"
            or re.fullmatch("[0-9A-F]{32}", surrogate)
        )
        assert not kind.startswith("ipv") or ip_address(surrogate).version == int(
            kind[-1]
        )
        assert kind != "card" or passes_luhn(compact) == passes_luhn(
            value.replace(" ", "")
        )
        assert kind != "iban" or iban_remainder(compact) == 1


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Dear Mary O'Quill, Mr. Zorb met Herr Dr. Quentin Blick. Later ZORB thanked O'Quill and Mary's cat.",
        "Иван Выдумкин и Ольга Выдумкина. Ελένη Φανταστού.",
        "Mary Zorb",
    ]
    english_row, non_latin_row, coreferent_row = rows = run_pii_replacement(
        spark, texts
    )
    mary, quill, zorb, quentin, blick, *_ = extract_surrogates(english_row)
    sentence = f"Dear {mary} {quill}, Mr. {zorb} met Herr Dr. {quentin} {blick}."
    assert (
        english_row.text
        == f"{sentence} Later {zorb.upper()} thanked {quill} and {mary}'s cat."
    )
    assert coreferent_row.text == f"{mary} {zorb}"
    ivan, male_surname, olga, female_surname, eleni, greek_surname = extract_surrogates(
        non_latin_row
    )
    genders = [
        names.GENDERS[name.lower()] for name in (mary, olga, eleni, quentin, ivan)
    ]
    assert genders == [names.FEMALE] * 3 + [names.MALE] * 2
    assert (
        female_surname == f"{male_surname}а"
        and male_surname.endswith("ин")
        and greek_surname.endswith("ού")
    )
    assert [names.get_script(name[0]) for name in (mary, olga, eleni)] == [
        "LATIN",
        "CYRILLIC",
        "GREEK",
    ]
    assert not {name for row in rows for name in extract_surrogates(row)} & set(
        re.findall(r"[\w']+", " ".join(texts))
    )


def test_replaces_names_with_initials_and_particles(spark):
    [row] = run_pii_replacement(
        spark, ["John F. Zorb, Mr. J. R. Blick and Maria van der Quill."]
    )
    john, zorb, blick, maria, quill = extract_surrogates(row)
    assert (
        row.text == f"{john} F. {zorb}, Mr. J. R. {blick} and {maria} van der {quill}."
    )
    assert not {john, zorb, blick, maria, quill} & {
        "John",
        "Zorb",
        "Blick",
        "Maria",
        "Quill",
    }


def test_street_and_mac_address_surrogates_preserve_format(spark):
    [row] = run_pii_replacement(
        spark, ["12 Old Madeup Street, mac:00:00:5e:00:53:af or 00-00-5E-00-53-AF"]
    )
    street, mac_lower, mac_upper = extract_surrogates(row)
    assert row.text == f"{street} Street, mac:{mac_lower} or {mac_upper}"
    assert re.fullmatch(r"[1-9]\d( [A-Z][a-z]+){2}", street) and "Madeup" not in street
    assert (
        re.fullmatch("([0-9a-f]{2}:){5}[0-9a-f]{2}", mac_lower)
        and mac_lower != "00:00:5e:00:53:af"
    )
    assert mac_upper == mac_lower.upper().replace(":", "-")


def test_surrogates_are_consistent_across_formats_and_deterministic_per_key(spark):
    texts = [
        "+1 (202) 555-0143 a@example.com 4111111111111111",
        "202-555-0143 A@EXAMPLE.COM 4111-1111-1111-1111",
    ]
    first, second = (
        [re.sub(r"\W", "", s).lower()[-10:] for s in extract_surrogates(r)]
        for r in run_pii_replacement(spark, texts)
    )
    assert first == second
    assert (
        run_pii_replacement(spark, texts)
        == run_pii_replacement(spark, texts)
        != run_pii_replacement(spark, texts, key="other")
    )


@pytest.mark.parametrize(("n_entities", "leaves_room"), [(600, True), (6_000, False)])
def test_surrogates_do_not_collide_in_small_value_space(
    spark, tiny_limits, n_entities, leaves_room
):
    address_space = [
        ".".join(str(n)) for n in range(1_111, 10_000) if "0" not in str(n)
    ]
    addresses = Random(0).sample(address_space, n_entities)
    texts = [
        " ".join([*addresses[start : start + 100], addresses[0]])
        for start in range(0, n_entities, 50)
    ]
    pairs = {
        pair
        for text, row in zip(texts, run_pii_replacement(spark, texts))
        for pair in zip(text.split(), row.text.split())
    }
    surrogates = {surrogate for _, surrogate in pairs}
    assert len(pairs) == len(surrogates) == n_entities and all(
        original != surrogate for original, surrogate in pairs
    )
    assert not (leaves_room and surrogates & set(addresses))


def test_handles_edge_case_pii_free_and_long_texts(spark, tiny_limits):
    long_text = generate_text(Random(1), 300_000)
    clean_df = with_colliding_columns(
        documents(spark, [*EDGE_CASE_TEXTS * 8, NON_PII_TEXT, long_text]),
        "text_hash",
        "rewritten",
    )
    result_df = replace_personal_data(clean_df.withColumn("entities", F.lit(0)), "k")
    assert_rows(result_df, clean_df.withColumn("entities", F.array()))
    assert replace_personal_data(clean_df.limit(0), "k").count() == 0
    first, second = run_pii_replacement(spark, [f"{long_text} 🙂 a@example.com"] * 2)
    assert (
        first.text == second.text == f"{long_text} 🙂 {extract_surrogates(first)[0]}"
        and "example" not in first.text
    )


@pytest.mark.parametrize(
    "unit",
    [
        "a.",
        "1",
        "1 ",
        "a@",
        "a:",
        "token=",
        "sk-",
        "Mr. ",
        "Mary ",
        "+1",
        "AB12 ",
        "eyJ-",
        "://a:",
        "pwd='",
        "-a",
    ],
)
def test_detection_stays_fast_on_pathological_input(unit):
    start_time = perf_counter()
    list(find_mentions(pa.array([unit * 50_000 + " 1 Mr. X"])))
    assert perf_counter() - start_time < 5


def test_replaces_all_pii_in_sample_data(spark):
    data_path = data_dir("sf0.01")
    pii_pattern = re.compile(
        r"\S+@[\w.]+|\d+(?:\.\d+){3}|\(\d+\) [\d-]+|\d{16}|[0-9a-fA-F]{40}"
    )
    original_texts = {
        row.doc_id: row.text for row in table(spark, data_path, "documents").collect()
    }
    rows = queries.surrogate_texts(spark, data_path).collect()
    assert len(rows) == len(original_texts) and sum(row.n_entities for row in rows) > 50
    for row in rows:
        matches = pii_pattern.findall(original_texts[row.doc_id])
        assert row.n_entities == len(matches) and not any(
            value in row.text for value in matches
        )
        assert matches or row.text == original_texts[row.doc_id]
