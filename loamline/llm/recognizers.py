"""PII recognizers: the regex, validator and context words for each type of personal data.

Patterns use Java regex syntax. Quantifiers are possessive and matches are anchored to the start of
a character run, so text of any length is searched in linear time and without deep recursion.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PiiRecognizer:
    """Detection rules for one PII type.

    A match of ``pattern`` that passes ``confirm`` gets the base ``score``. A nearby context word
    from ``supporting`` raises the score, and one from ``opposing`` lowers it. Every match must
    contain a character in the class ``marks``, a prefilter that lets most texts skip the search.
    """

    kind: str
    pattern: str
    score: float
    confirm: Callable[[Column], Column] | None = None
    supporting: str = ""
    opposing: str = ""
    marks: str = "0-9"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _digit_sum(digits: Column, term_func: Callable[[Column, Column], Column]) -> Column:
    terms = F.transform(F.split(digits, "").cast("array<int>"), term_func)
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)


def _weighted_sum(match: Column, weights: Sequence[int]) -> Column:
    weight_array = F.expr(f"array{tuple(weights)}")
    return _digit_sum(
        _extract_digits(match), lambda digit, index: digit * F.get(weight_array, index)
    )


def is_card_number(match: Column) -> Column:
    """Check that the match has 12 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    digits = _extract_digits(match)
    return F.length(digits).between(12, 19) & (
        _digit_sum(F.reverse(digits), luhn_term) % 10 == 0
    )


def is_iban(match: Column) -> Column:
    """Validate an IBAN's length and ISO 7064 mod 97-10 checksum.

    The first four characters are moved to the end, and letters map to numbers starting at A = 10.
    """

    def update_remainder(acc: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (acc * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_replace(F.translate(match, " ", ""), "^(.{4})(.*)", "$2$1")
    remainder = F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)
    return F.length(rotated).between(15, 34) & (remainder == 1)


def is_routing_number(match: Column) -> Column:
    """Validate the checksum of a US bank (ABA) routing number."""
    return _weighted_sum(match, (3, 7, 1) * 3) % 10 == 0


def is_nhs_number(match: Column) -> Column:
    """Validate the mod-11 checksum of a UK NHS number."""
    return _weighted_sum(match, range(10, 0, -1)) % 11 == 0


def is_ipv4(match: Column) -> Column:
    """Check that every octet is at most 255, allowing any number of leading zeros."""
    return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")


def is_ipv6(match: Column) -> Column:
    """Check that the match has eight groups, or three to seven groups and one ``::``."""
    num_groups = F.regexp_count(match, F.lit("[^:]+"))
    is_compressed = match.rlike(
        "^(?:[^:]+(?::[^:]+)*)?::[^:]+(?::[^:]+)*$"
    ) & num_groups.between(3, 7)
    return is_compressed | match.rlike("^[^:]+(?::[^:]+){7}$")


def is_phone_number(match: Column) -> Column:
    """Check that the match has 9 to 15 digits."""
    return F.length(_extract_digits(match)).between(9, 15)


_PHONE_CONTEXT_WORDS = (
    "phone telephone tel mobile cell call fax telefon téléphone teléfono"
)
_SERIAL_CONTEXT_WORDS = "order invoice serial tracking isbn part version"

# PII types identified by format alone: no context word lowers them below the default threshold.
CORE_RECOGNIZERS = (
    PiiRecognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        supporting="email mail mailto contact courriel correo",
        marks="@",
    ),
    PiiRecognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.8,
        is_ipv4,
        "ip address host server client login",
        "version release build section",
    ),
    PiiRecognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        is_card_number,
        "card credit debit visa mastercard amex payment karte carte tarjeta",
        _SERIAL_CONTEXT_WORDS,
    ),
    PiiRecognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.8, is_phone_number, _PHONE_CONTEXT_WORDS
    ),
)

# Core and additional types. A base score below the default threshold requires a supporting word.
RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    PiiRecognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{0,2}[0-9])?)\b",
        0.85,
        is_iban,
        "iban account bank transfer konto compte cuenta",
    ),
    PiiRecognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}+[0-9A-Fa-f]{1,4}+(?![\w:])",
        0.6,
        is_ipv6,
        "ip ipv address host server client",
        marks=":",
    ),
    PiiRecognizer(
        "ssn",
        r"(?<![\w-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])",
        0.4,
        supporting="ssn social security taxpayer",
        opposing=_SERIAL_CONTEXT_WORDS,
    ),
    PiiRecognizer(
        "routing",
        r"\b[0-9]{9}\b",
        0.3,
        is_routing_number,
        "routing aba",
        _SERIAL_CONTEXT_WORDS,
    ),
    PiiRecognizer(
        "nhs", r"\b[0-9]{3} ?[0-9]{3} ?[0-9]{4}\b", 0.3, is_nhs_number, "nhs patient"
    ),
    PiiRecognizer(
        "local_phone",
        r"(?<![\w+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        0.4,
        supporting=_PHONE_CONTEXT_WORDS,
        opposing=_SERIAL_CONTEXT_WORDS,
    ),
)
