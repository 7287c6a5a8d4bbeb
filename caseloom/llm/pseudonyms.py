"""Replacing personal data in texts by pseudonyms of the same format, with built-in functions only.

A value is read as a row of places, each with its own range: a card's digits, an address's octets, a date's
day number. A keyed Feistel network permutes that row, the even and the odd places being its two halves.
So a pseudonym is valid wherever its value was, equal values get equal pseudonyms in every document, different
values never meet, and the secret undoes it all. Nothing is shuffled and no table of values is kept.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.llm.frames import ColumnIsolator, let, with_fields

FEISTEL_ROUNDS = 10

# The years 1900 to 2099 have 17 x 4,297 days, which makes a date two places.
_MIN_DATE = date(1900, 1, 1)
_N_PERIODS, _DAYS_PER_PERIOD = 17, 4297

# A mailbox's characters are permuted within these alphabets; any other character stays.
_ALPHABETS = ("09", "az", "AZ", "àö", "ÀÖ", "øþ", "ØÞ", "ая", "АЯ")

_MONTHS = "January February March April May June July August September October November December".split()

# The lengths of international bank account numbers, each with the countries that use it.
_IBAN_COUNTRIES = {
    **{
        15: "NO",
        16: "BE",
        18: "DK|FI|NL",
        19: "SI",
        20: "AT|EE|LT|LU",
        21: "CH|HR|LI|LV",
        22: "BG|DE|GB|IE",
    },
    **{
        24: "CZ|ES|RO|SE|SK",
        25: "PT",
        26: "IS|TR",
        27: "FR|GR|IT|MC",
        28: "CY|HU|PL",
        29: "BR|UA",
        31: "MT",
    },
}

_IBAN_CHARACTER = "[0-9A-Z]"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_MAILBOX_CHARACTER = r"[\p{L}\p{M}\p{N}._%+-]"


@dataclass(frozen=True)
class _Format:
    """How one kind of value is found, validated, read as places and written again."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    places: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def _standalone_number_pattern(pattern: str) -> str:
    """Match a value only where it is no part of a decimal fraction or a longer number."""
    return rf"(?=[\dA-Z(+])(?<!\d\.)(?:{pattern})(?!\d|\.\d)"


def _encode_symbol(value: Column, *ranges: tuple[int, int]) -> Column:
    """Give a value the first of the inclusive ranges that holds it. Outside all of them it cannot change."""

    def within(low: Column, size: int) -> Column:
        return F.struct(
            value.cast("int").alias("value"),
            low.cast("int").alias("low"),
            F.lit(size).alias("size"),
        )

    fitting = (
        F.when(value.between(low, high), within(F.lit(low), high - low + 1))
        for low, high in ranges
    )
    return F.coalesce(*fitting, within(value, 1))


def _numbers(text: Column, pattern: str = r"\d") -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0).cast("array<int>")


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _join_values(values: Column, separator: str = "") -> Column:
    return F.array_join(values.cast("array<string>"), separator)


def _interleave(gaps: Column, values: Column) -> Column:
    return F.array_join(
        F.zip_with(gaps, values, lambda gap, value: F.concat_ws("", gap, value)), ""
    )


def _replace_digits(text: Column, digits: Column) -> Column:
    """Put other digits between a text's separators."""
    return _interleave(F.split(text, r"\d"), digits.cast("array<string>"))


def _passes_luhn(text: Column) -> Column:
    return F.call_function("luhn_check", _extract_digits(text))


def _encode_card(card: Column) -> Column:
    """The first digit, which names the network, stays; the check digit is left out."""
    body = F.slice(_numbers(card), 1, F.length(_extract_digits(card)) - 1)
    return F.transform(
        body,
        lambda digit, index: F.when(index > 0, _encode_symbol(digit, (0, 9))).otherwise(
            _encode_symbol(digit)
        ),
    )


def _format_card(card: Column, body: Column) -> Column:
    check = F.filter(
        F.sequence(F.lit(0), F.lit(9)),
        lambda last: _passes_luhn(_join_values(F.array_append(body, last))),
    )
    return _replace_digits(card, F.concat(body, check))


def _iban_pattern() -> str:
    layouts = (
        rf"(?:{codes})\d\d(?: ?{_IBAN_CHARACTER}){{{length - 4}}}"
        for length, codes in _IBAN_COUNTRIES.items()
    )
    return rf"(?=[A-Z]{{2}}\d)(?:{'|'.join(layouts)})(?![0-9A-Za-z])"


def _parse_iban_characters(text: Column) -> Column:
    """Read digits as 0 to 9 and letters as 10 to 35."""
    characters = F.regexp_extract_all(text, F.lit(_IBAN_CHARACTER), 0)
    return F.transform(
        characters, lambda character: F.conv(character, 36, 10).cast("int")
    )


def _extract_iban_account(iban: Column) -> Column:
    return _parse_iban_characters(F.substr(iban, F.lit(5)))


def _format_iban(iban: Column, account: Column) -> Column:
    """The country stays, and the two check digits are made to fit the account (ISO 7064, modulo 97)."""
    country = _parse_iban_characters(F.substring(iban, 1, 2))
    checked = F.concat(account, country, F.lit([0, 0]))
    rest = F.aggregate(
        checked,
        F.lit(0),
        lambda left, n: (left * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )
    values = F.concat(
        country, _numbers(F.format_string("%02d", 98 - rest)), account
    ).cast("array<string>")
    return _interleave(
        F.split(iban, _IBAN_CHARACTER),
        F.transform(values, lambda value: F.conv(value, 10, 36)),
    )


def _extract_phone_digits(phone: Column) -> Column:
    """The digits with their country code, which is 1 where none is written."""
    has_no_code = ~phone.startswith("+") & (F.length(_extract_digits(phone)) == 10)
    return _numbers(F.when(has_no_code, F.concat(F.lit("1"), phone)).otherwise(phone))


def _encode_phone(phone: Column) -> Column:
    """The country code stays, and North American area codes and exchanges stay dialable."""

    def place(digit: Column, index: Column, is_american: Column) -> Column:
        return (
            F.when(index < F.when(is_american, 1).otherwise(3), _encode_symbol(digit))
            .when(is_american & index.isin(1, 4), _encode_symbol(digit, (0, 1), (2, 9)))
            .otherwise(_encode_symbol(digit, (0, 9)))
        )

    return let(
        _extract_phone_digits(phone),
        lambda all_: F.transform(
            all_, lambda digit, at: place(digit, at, all_[0] == 1)
        ),
    )


def _format_phone(phone: Column, digits: Column) -> Column:
    n_written = F.length(_extract_digits(phone))
    return _replace_digits(phone, F.slice(digits, -n_written, n_written))


def _encode_ssn(number: Column) -> Column:
    area, group, serial = (_numbers(number, r"\d+")[index] for index in range(3))
    return F.array(
        _encode_symbol(area, (1, 665), (667, 899)),
        _encode_symbol(group, (1, 99)),
        _encode_symbol(serial, (1, 9999)),
    )


def _build_date_format(
    pattern: str, order: str, layout: str, month_names: Sequence[str] = ()
) -> _Format:
    """Describe dates whose year, month and day stand in the given order, such as 'dmy'."""

    def day_number(text: Column) -> Column:
        parts = F.regexp_extract_all(text, F.lit(r"\w+"), 0)
        year, month, day = (parts[order.index(part)] for part in "ymd")
        month = F.array_position(F.lit(month_names), month) if month_names else month
        year, month, day = (part.cast("int") for part in (year, month, day))
        return F.datediff(
            F.format_string("%04d-%02d-%02d", year, month, day).try_cast("date"),
            F.lit(_MIN_DATE),
        )

    def places(number: Column) -> Column:
        period = F.floor(number / _DAYS_PER_PERIOD)
        day = number % _DAYS_PER_PERIOD
        return F.array(
            _encode_symbol(period, (0, _N_PERIODS - 1)),
            _encode_symbol(day, (0, _DAYS_PER_PERIOD - 1)),
        )

    def write(text: Column, values: Column) -> Column:
        day = F.date_add(F.lit(_MIN_DATE), values[0] * _DAYS_PER_PERIOD + values[1])
        month = (
            F.element_at(F.lit(month_names), F.month(day))
            if month_names
            else F.month(day)
        )
        parts = {"y": F.year(day), "m": month, "d": F.day(day)}
        return F.format_string(layout, *(parts[part] for part in order))

    def is_valid(text: Column) -> Column:
        return day_number(text).between(0, _N_PERIODS * _DAYS_PER_PERIOD - 1)

    return _Format(
        "date",
        _standalone_number_pattern(pattern),
        is_valid,
        lambda text: let(day_number(text), places),
        write,
    )


def _build_named_date_formats(month_names: Sequence[str]) -> list[_Format]:
    month = f"(?:{'|'.join(month_names)})"
    year = r"(?:19|20)\d\d"
    return [
        _build_date_format(
            rf"\d{{1,2}} {month} {year}", "dmy", "%d %s %04d", month_names
        ),
        _build_date_format(
            rf"{month} \d{{1,2}}, {year}", "mdy", "%s %d, %04d", month_names
        ),
    ]


def _build_slashed_date_format(day_first: bool) -> _Format:
    return _build_date_format(
        r"\d{1,2}/\d{1,2}/\d{4}", "dmy" if day_first else "mdy", "%02d/%02d/%04d"
    )


def _encode_email(address: Column) -> Column:
    """Only characters of an alphabet are places."""
    letters = F.regexp_extract_all(
        F.substring_index(address, "@", 1), F.lit(_alphabet_pattern()), 0
    )
    alphabets = [(ord(first), ord(last)) for first, last in _ALPHABETS]
    return F.transform(
        letters, lambda letter: _encode_symbol(F.ascii(letter), *alphabets)
    )


def _format_email(address: Column, code_points: Column) -> Column:
    letters = F.transform(
        code_points,
        lambda code: F.decode(F.unhex(F.lpad(F.hex(code), 4, "0")), "UTF-16BE"),
    )
    mailbox = _interleave(
        F.split(F.substring_index(address, "@", 1), _alphabet_pattern()), letters
    )
    return F.concat(mailbox, F.lit("@"), F.substring_index(address, "@", -1))


def _alphabet_pattern() -> str:
    return "[" + "".join(f"{first}-{last}" for first, last in _ALPHABETS) + "]"


_FORMATS = (
    _Format(
        "email",
        rf"(?<!{_MAILBOX_CHARACTER}){_MAILBOX_CHARACTER}{{1,256}}+@[\p{{L}}\p{{N}}-]++(?:\.[\p{{L}}\p{{N}}-]++){{1,8}}",
        lambda address: address.rlike(r"\.\p{L}{2}[^.@]*\z"),
        _encode_email,
        _format_email,
    ),
    _Format(
        "phone",
        _standalone_number_pattern(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}|\+1 \d{3} \d{3}[ -]\d{4}"
            r"|\+[1-9]\d{7,14}|\+[2-9]\d{0,2}(?:[ -]\d{1,8}){1,5}"
        ),
        lambda phone: F.length(_extract_digits(phone)) >= 8,
        _encode_phone,
        _format_phone,
    ),
    _Format(
        "card",
        _standalone_number_pattern(
            r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?![A-Za-z])"
        ),
        _passes_luhn,
        _encode_card,
        _format_card,
    ),
    _Format(
        "iban",
        _iban_pattern(),
        lambda iban: _format_iban(iban, _extract_iban_account(iban)) == iban,
        lambda iban: F.transform(
            _extract_iban_account(iban),
            lambda value: _encode_symbol(value, (0, 9), (10, 35)),
        ),
        _format_iban,
    ),
    _Format(
        "social_security",
        _standalone_number_pattern(r"\d{3}-\d{2}-\d{4}"),
        lambda number: ~number.rlike(r"^(000|666|9)|-00-|-0000"),
        _encode_ssn,
        lambda number, values: F.format_string(
            "%03d-%02d-%04d", values[0], values[1], values[2]
        ),
    ),
    _Format(
        "ip_address",
        _standalone_number_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"),
        lambda address: address.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}\z"),
        lambda address: F.transform(
            _numbers(address, r"\d+"),
            lambda part: _encode_symbol(part, (0, 9), (10, 99), (100, 255)),
        ),
        lambda address, values: _join_values(values, "."),
    ),
    _build_date_format(r"\d{4}-\d{2}-\d{2}", "ymd", "%04d-%02d-%02d"),
    _build_date_format(r"\d{4}/\d{2}/\d{2}", "ymd", "%04d/%02d/%02d"),
    _build_date_format(r"\d{1,2}\.\d{1,2}\.\d{4}", "dmy", "%02d.%02d.%04d"),
    *_build_named_date_formats(_MONTHS),
    *_build_named_date_formats([month[:3] for month in _MONTHS]),
)

KINDS = tuple(dict.fromkeys(form.kind for form in _FORMATS))


def _apply_feistel(places: Column, key: Column, direction: int) -> Column:
    """Give the places' values after the permutation, or after its inverse if ``direction`` is -1."""

    def one_round(state: Column, number: Column) -> Column:
        resting = F.filter(state, lambda _, index: index % 2 != number % 2)
        digest = F.sha2(
            F.concat_ws(
                "|", key, number, F.size(state), _join_values(resting, ","), key
            ),
            256,
        )

        def moved(seed: Column, value: Column, index: Column) -> Column:
            size = places[index]["size"]
            shift = F.pmod(F.xxhash64(seed, index), size).cast("int")
            return F.when(
                index % 2 == number % 2, F.pmod(value + direction * shift, size)
            ).otherwise(value)

        return let(
            digest,
            lambda seed: F.transform(
                state, lambda value, index: moved(seed, value, index)
            ),
        )

    rounds = F.lit(list(range(FEISTEL_ROUNDS))[::direction])
    permuted = F.aggregate(
        rounds,
        F.transform(places, lambda place: place["value"] - place["low"]),
        one_round,
    )
    return F.zip_with(permuted, places, lambda value, place: value + place["low"])


def _build_replacement(
    found: Column, formats: Sequence[_Format], secret: str, direction: int
) -> Column:
    """Give (``kind``, ``value``) for a match; one that fails validation keeps its text and has no kind."""

    def key_of(form: _Format) -> Column:
        return F.lit(hashlib.sha256(f"{form.kind}:{secret}".encode()).hexdigest())

    def replaced(number: Column) -> Column:
        def by_format(part: Callable[[_Format], Column]) -> Column:
            return F.coalesce(
                *(
                    F.when(number == index, part(form))
                    for index, form in enumerate(formats)
                )
            )

        permute = partial(_apply_feistel, key=by_format(key_of), direction=direction)
        permuted = let(by_format(lambda form: form.places(found)), permute)
        written = let(
            permuted, lambda values: by_format(lambda form: form.write(found, values))
        )
        kind = by_format(lambda form: F.lit(form.kind))
        return F.struct(
            kind.alias("kind"),
            F.when(number.isNull(), found).otherwise(written).alias("value"),
        )

    def if_fitting(index: int, form: _Format) -> Column:
        return F.when(
            found.rlike(rf"\A(?:{form.pattern})\z"), F.when(form.is_valid(found), index)
        )

    return let(
        F.coalesce(*(if_fitting(index, form) for index, form in enumerate(formats))),
        replaced,
    )


def _rewrite_documents(
    docs: DataFrame, secret: str, kinds: Sequence[str], day_first: bool, direction: int
) -> DataFrame:
    if not secret or not kinds or set(kinds) - set(KINDS):
        raise ValueError(
            f"A secret and some of these kinds are needed: {', '.join(KINDS)}"
        )
    formats = [
        form
        for form in (*_FORMATS, _build_slashed_date_format(day_first))
        if form.kind in kinds
    ]
    pattern = f"(?<![0-9A-Za-z])(?:{'|'.join(form.pattern for form in formats)})"
    text = F.col("text")

    def outcome(new_text: Column, pseudonyms: Column) -> Column:
        return F.struct(new_text.alias("new_text"), pseudonyms.alias("pseudonyms"))

    def rewritten(replacements: Column) -> Column:
        new_text = _interleave(F.split(text, pattern), replacements["value"])
        return outcome(
            new_text, F.filter(replacements, lambda one: one["kind"].isNotNull())
        )

    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    changed = let(
        F.transform(
            matches, lambda found: _build_replacement(found, formats, secret, direction)
        ),
        rewritten,
    )
    untouched = outcome(
        text, F.array().cast("array<struct<kind: string, value: string>>")
    )
    own = ColumnIsolator(docs)
    worked = with_fields(
        own.hide(text="text"),
        F.when(text.rlike("[0-9@]"), changed).otherwise(untouched),
    )
    return own.restore(
        worked.withColumn("text", F.col("new_text")), "text", "pseudonyms"
    )


def pseudonymize(
    docs: DataFrame, secret: str, kinds: Sequence[str] = KINDS, day_first: bool = False
) -> DataFrame:
    """Rewrite ``text`` with pseudonyms, and list them in order in ``pseudonyms`` (``kind``, ``value``).

    Only valid values change: cards and IBANs with the right check digits, assignable social security numbers, IPv4
    addresses, real days of 1900 to 2099, phone numbers and the mailbox part of e-mail addresses. Months may have
    English names, and 3/4/2001 is in March unless ``day_first`` is set.

    Separators and lengths stay, except in dates: days and months get two digits, but a day beside a month's name
    gets no leading zero, and 'May' counts as a full name. As in any permutation, a value with very few possibilities,
    such as a mailbox of one letter, can draw itself. The plan holds keys, so guard event logs like the secret.

    Every row stays, repeats too. Null and empty texts come back as they are, with an empty list.
    """
    return _rewrite_documents(docs, secret, kinds, day_first, 1)


def reidentify(
    docs: DataFrame, secret: str, kinds: Sequence[str] = KINDS, day_first: bool = False
) -> DataFrame:
    """Undo :func:`pseudonymize`, given the same secret and settings."""
    return _rewrite_documents(docs, secret, kinds, day_first, -1).drop("pseudonyms")
