"""Test PII replacement. All names, numbers, addresses and credentials here are synthetic."""

import ipaddress
import re

import pytest

from afterbell.llm.entities import GIVEN_NAMES
from afterbell.llm.jobs import pseudonymise_documents, read_table
from afterbell.llm.surrogates import replace_personal_data
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_documents,
    make_documents_with_ids,
)

PII_SAMPLES = [
    ("email", "Jo.Doe+x7@mail.example.org"),
    ("email", "ñandú.3@correo.example"),
    ("phone", "+1 (017) 555-7713"),
    ("phone", "212.555.0100"),
    ("phone", "+44 20 7946 0018"),
    ("ip_address", "192.0.2.17"),
    ("social_security", "000-12-3456"),
    ("card", "4111 1111 1111 1111"),
    ("card", "9807915762804490"),
    ("secret", "AKIA" + "TEST" * 4),
]


def run_pii_replacement(spark, texts, key: str = "test key") -> list:
    return collect_column_by_id(
        replace_personal_data(make_documents(spark, texts), key), "text"
    )


def shape(text: str) -> str:
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    )


def test_preserves_format_and_surrounding_text_for_each_entity_type(spark, capsys):
    texts = [f"é😀 ({mention}), then" for _, mention in PII_SAMPLES]
    result = replace_personal_data(make_documents(spark, texts), "test key")
    for (entity_type, mention), row in zip(
        PII_SAMPLES, sorted(result.collect()), strict=True
    ):
        ((detected_type, surrogate),) = row.replacements
        assert (detected_type, shape(surrogate)) == (
            entity_type,
            shape(mention),
        ) and surrogate != mention
        assert row.text == f"é😀 ({surrogate}), then"
        if entity_type == "ip_address":
            ipaddress.ip_address(surrogate)
        if entity_type == "card":
            digits = [int(digit) for digit in re.findall(r"\d", surrogate)][::-1]
            assert (
                sum(sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(digits)) % 10
                == 0
            )
    result.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_uncommon_card_lengths_require_issuer_prefix_and_valid_luhn_checksum(spark):
    def append_check_digit(payload: str, error: int = 0) -> str:
        total = sum(
            sum(divmod(int(d) * (2 - n % 2), 10)) for n, d in enumerate(payload[::-1])
        )
        return f"{payload}{(error - total) % 10}"

    # These card numbers, the timestamp and the ISBN are synthetic test data.
    issuer_prefixes = {13: "4", 14: "36", 17: "62", 18: "6011", 19: "3528"}
    payloads = [
        prefix.ljust(length - 1, "2") for length, prefix in issuer_prefixes.items()
    ]
    cards = [append_check_digit(payload) for payload in payloads]
    non_cards = [append_check_digit(payload, error=1) for payload in payloads]
    non_cards += [
        append_check_digit("170000000000"),
        append_check_digit("978000000000"),
        f"0.{cards[0]}",
    ]
    *individual_results, combined_result = run_pii_replacement(
        spark, [*cards, *non_cards, ", ".join(cards + non_cards)]
    )
    assert sum(map(str.__ne__, cards, individual_results)) == len(cards)
    for card, surrogate in zip(cards, individual_results):
        assert len(surrogate) == len(card) and surrogate == append_check_digit(
            surrogate[:-1]
        )
    assert individual_results[
        len(cards) :
    ] == non_cards and combined_result == ", ".join(individual_results)


def test_entity_variants_share_a_key_dependent_surrogate(spark):
    texts = ["+1 (212) 555-0100", "212-555-0100", "jo@mail.example", "JO@MAIL.EXAMPLE"]
    international_phone, national_phone, lowercase_email, uppercase_email = actual = (
        run_pii_replacement(spark, texts)
    )
    assert re.sub(r"\D", "", international_phone) == "1" + national_phone.replace(
        "-", ""
    )
    assert uppercase_email == lowercase_email.upper()
    assert run_pii_replacement(spark, texts[::-1]) == actual[::-1]
    assert set(run_pii_replacement(spark, texts, "another key")).isdisjoint(actual)


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    names_by_group = {
        ("latin", "female"): "Mary Quillon",
        ("latin", "male"): "John Quillon",
        ("cyrillic", "female"): "Анна Тестова",
        ("cyrillic", "male"): "Иван Тестов",
        ("greek", "male"): "Νίκος Δοκιμάκης",
    }
    template = "{0} {1} left. Dr. {1} is {0}."
    actual = run_pii_replacement(
        spark, [template.format(*name.split()) for name in names_by_group.values()]
    )
    for (group, name), text in zip(names_by_group.items(), actual):
        given_name, family_name = text.split()[:2]
        assert text == template.format(given_name, family_name)
        assert given_name in GIVEN_NAMES[group] and {
            given_name,
            family_name,
        }.isdisjoint(name.split())
        assert {ord(letter) >> 7 for letter in family_name} == {ord(name[0]) >> 7}
    family_names = [text.split()[1] for text in actual]
    assert family_names[0] == family_names[1]
    assert all(map(str.endswith, family_names[2:], ("ова", "ов", "ης")))


def test_surrogates_do_not_collide_in_small_value_space(spark, as_if_large):
    addresses = [f"{a}@{b}.example" for a in range(10) for b in range(7)]
    *individual_results, combined_result = run_pii_replacement(
        spark, [*addresses, *addresses[:1] * 50, " ".join(addresses)]
    )
    assert len(set(individual_results)) == len(addresses) and set(
        individual_results
    ).isdisjoint(addresses)
    assert combined_result.split() == individual_results[: len(addresses)]
    assert (
        sum(
            len(surrogate) == len(addresses[0]) for surrogate in set(individual_results)
        )
        > 20
    )


@pytest.mark.parametrize("extra", [[], ["replacements", "n_replaced", "document"]])
def test_texts_without_personal_data_are_unchanged(spark, extra):
    clean_text = (
        "Public License 1.2.3.4.5 of 2024-01-31, pi 3.14159265358979, 999.1.1.1 a@b"
    )
    texts = [*EDGE_CASE_TEXTS, clean_text, "7" * 50_000, "a." * 50_000]
    result = replace_personal_data(make_documents(spark, texts, *extra), "test key")
    assert collect_column_by_id(result, "text") == texts and set(
        collect_column_by_id(result, "n_replaced")
    ) == {0}


def test_handles_long_texts_null_ids_duplicate_rows_and_empty_input(spark):
    secret = "0123456789abcdef" * 2
    text = "word " * 200_000 + f'token = "{secret}"'
    rows = replace_personal_data(
        make_documents_with_ids(spark, [(None, text), *[(1, text)] * 2]), "k"
    ).collect()
    assert len(rows) == 3 and len({row.text for row in rows}) == 1
    assert (
        re.search('token = "[0-9a-f]{32}"$', rows[0].text)
        and secret not in rows[0].text
    )
    assert replace_personal_data(make_documents(spark, []), "k").isEmpty()


def test_replaces_all_contact_details_in_sample_documents(spark, sample_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d{16}|\(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+|\w{40}"
    )
    before = collect_column_by_id(read_table(spark, sample_dir, "documents"), "text")
    after = collect_column_by_id(pseudonymise_documents(spark, sample_dir), "text")
    originals, surrogates = (
        set(pii_pattern.findall(" ".join(texts))) for texts in (before, after)
    )
    assert len(originals) == len(surrogates) > 20 and originals.isdisjoint(surrogates)
    assert sum(map(str.__eq__, before, after)) > 0.85 * len(before)
