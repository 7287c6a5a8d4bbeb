"""All personal data in these tests is synthetic."""

import re
from datetime import date, timedelta

import pytest

from caseloom.llm.frames import read_table
from caseloom.llm.pseudonyms import pseudonymize, reidentify
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, records, rows

PII_EXAMPLES = {
    "4111 1111 1111 1111": "card",
    "378282246310005": "card",
    "+1 (415) 555-0132": "phone",
    "415-555-0132": "phone",
    "+44 20 7946 0958": "phone",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "219-09-9999": "social_security",
    "192.0.2.44": "ip_address",
    "2020-02-29": "date",
    "1984/11/05": "date",
    "12/31/1999": "date",
    "01.07.1950": "date",
    "Zoë.Miller+42@mail.example.org": "email",
}


def pseudonymize_texts(table, texts, secret="made-up secret"):
    return [
        text
        for _, text in rows(
            pseudonymize(table(DOCS_SCHEMA, *enumerate(texts)), secret),
            "doc_id",
            "text",
        )
    ]


def shape(text):
    return "".join(
        "9" if c.isdigit() else "a" if c.islower() else "A" if c.isupper() else c
        for c in text
    )


def passes_luhn(card):
    digits = [int(digit) for digit in re.findall(r"\d", card)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def is_iban(text):
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def test_pseudonyms_preserve_format_and_round_trip_for_every_pii_type(table):
    docs = table(
        DOCS_SCHEMA,
        *(
            (doc_id, f"See ({value}), or {value}.")
            for doc_id, value in enumerate(PII_EXAMPLES)
        ),
    )
    result = pseudonymize(docs, "made-up secret")
    assert_no_python_udfs(result)
    for (value, kind), row in zip(
        PII_EXAMPLES.items(), records(result.orderBy("doc_id"))
    ):
        first, second = row["pseudonyms"]
        assert first == second and first["kind"] == kind
        assert first["value"] != value and shape(first["value"]) == shape(value)
        assert row["text"] == "See ({0}), or {0}.".format(first["value"])
        assert (
            kind != "card"
            or passes_luhn(first["value"])
            and first["value"][0] == value[0]
        )
        assert (
            kind != "iban"
            or is_iban(first["value"])
            and first["value"][:2] == value[:2]
        )
    assert_rows_equal(reidentify(result, "made-up secret"), rows(docs))


def test_invalid_values_are_unchanged(table):
    texts = [
        "4111111111111112",
        "666-12-3456",
        "300.1.1.1",
        "1.2.3.4.5",
        "2019-02-29",
        "13/01/2020",
        "1850-01-01",
    ]
    texts += ["0.4111111111111111", "left-pad@1.3.0", "+49 12", "order 12345"]
    texts += [
        "GB83WEST12345698765432",
        "DE89 3704 0044",
        "31 April 2020",
        "Feb 29, 2019",
        "x2020-01-01",
        "May 2020",
    ]
    assert pseudonymize_texts(table, texts) == texts


def test_pseudonyms_are_consistent_across_formats(table):
    texts = [
        "4111111111111111",
        "4111-1111-1111-1111",
        "+14155550132",
        "(415) 555-0132",
        "2001-03-04",
        "3/4/2001",
    ]
    card, dashed_card, e164_phone, national_phone, iso_date, us_date = (
        pseudonymize_texts(table, texts)
    )
    assert card == dashed_card.replace("-", "")
    assert e164_phone[2:] == re.sub(r"\D", "", national_phone)
    assert date.fromisoformat(iso_date).strftime("%m/%d/%Y") == us_date
    assert pseudonymize_texts(table, texts[:1], "another made-up secret") != [card]


def test_date_pseudonyms_are_consistent_across_month_name_and_day_first_formats(table):
    def format_date_variants(day):
        return f"{day}; {day.day} {day:%B %Y}; {day:%B} {day.day}, {day.year}; {day.day} {day:%b %Y}; {day:%d/%m/%Y}"

    docs = table(DOCS_SCHEMA, (1, format_date_variants(date(1987, 12, 25))))
    result = pseudonymize(docs, "made-up secret", day_first=True)
    ((text,),) = rows(result, "text")
    assert text == format_date_variants(
        date.fromisoformat(text[:10])
    ) and not text.startswith("1987-12-25")
    assert_rows_equal(reidentify(result, "made-up secret", day_first=True), rows(docs))


def test_pseudonymization_is_bijective_within_a_format(table):
    addresses = [".".join(f"{i:04d}") for i in range(10_000)]
    pseudonyms = pseudonymize_texts(table, [" ".join(addresses)])[0].split()
    assert sorted(pseudonyms) == addresses
    assert sum(old == new for old, new in zip(addresses, pseudonyms)) < 10


def test_consecutive_dates_map_to_distinct_valid_dates_across_years(table):
    dates = [str(date(1999, 1, 1) + timedelta(offset)) for offset in range(800)]
    pseudonyms = {
        date.fromisoformat(day)
        for day in pseudonymize_texts(table, [", ".join(dates)])[0].split(", ")
    }
    assert len(pseudonyms) == 800 and len({day.year for day in pseudonyms}) > 180


def test_sample_documents_round_trip(spark, sample_folder):
    docs = read_table(spark, sample_folder, "documents")
    result = pseudonymize(docs, "made-up secret")
    assert 0 < result.filter("size(pseudonyms) > 0").count() < docs.count() / 4
    assert_rows_equal(reidentify(result, "made-up secret"), rows(docs))


def test_handles_edge_case_rows_and_conflicting_columns(table):
    docs = with_conflicting_columns(
        table(
            DOCS_SCHEMA, *EDGE_CASE_ROWS, (7, "1." * 50_000), (8, "a" * 100_000 + "@")
        ),
        "new_text",
        "Pseudonyms",
    )
    result = pseudonymize(docs, "made-up secret")
    assert rows(result.drop("pseudonyms")) == rows(docs.drop("pseudonyms"))
    assert result.filter("size(pseudonyms) = 0").count() == docs.count()
    assert pseudonymize(table(DOCS_SCHEMA), "made-up secret").count() == 0
    with pytest.raises(ValueError, match="secret"):
        pseudonymize(docs, "")
