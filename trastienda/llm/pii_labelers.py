"""PII candidate patterns and the labeling functions that vote on each candidate.

Every repeated group is possessive or bounded, and no pattern restarts inside a character run that
it has already failed on, so matching takes linear time and constant stack space on any input.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    conv,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    substr,
    substring,
    transform,
    when,
)

from trastienda.llm.frames import bind_once

# PII kinds whose leftmost non-overlapping matches always count as PII if they pass `well_formed`.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Gazetteers for English, German, French and Spanish text.
GIVEN_NAMES = """
    Alice Ana Andreas Anna Antonio Camille Carlos Carmen Charles Claire Daniel David Elena Elizabeth
    Emily Emma François Hans Isabel James Jane Javier Jean Jennifer John José Juan Julia Jürgen
    Klaus Laura Linda Louis Lucía Luis Manuel Maria Marie Mary María Michael Monika Nicolas Olivia
    Pablo Paul Peter Pierre Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
""".split()
FAMILY_NAMES = """
    Becker Bernard Brown Davis Doe Dubois Dupont Durand Fernández Fischer Garcia García González
    Hoffmann Johnson Jones Leroy López Martin Martínez Meyer Miller Moreau Müller Petit Pérez
    Rodríguez Schmidt Schneider Smith Sánchez Taylor Wagner Weber Williams Wilson
""".split()
TITLES = "Don Doña Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
STREET_SUFFIXES = "Avenue Boulevard Drive Lane Road Street".split()
INSTITUTION_SUFFIXES = (
    "Airport Bridge College Hospital Inc Ltd Museum Park School University".split()
)
API_KEY_PREFIXES = "AIza AKIA ASIA gho_ ghp_ glpat- sk_live_ xoxb- xoxp-".split()
PLACEHOLDERS = "changeme example none null password redacted required your".split()

# Keywords that typically precede each PII kind, and keywords that precede non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": "contact correo courriel e-mail email write".split(),
    "ip": "address client host ip login".split(),
    "card": "card carte karte mastercard tarjeta visa".split(),
    "phone": "call fax mobile phone tel telefon teléfono téléphone".split(),
    "secret": "contraseña key passe passwd password passwort pwd secret token".split(),
    "ssn": "security ssn taxpayer".split(),
    "iban": "account compte cuenta iban konto".split(),
    "address": "address deliver lives ship".split(),
    "name": [
        *map(str.lower, TITLES),
        "appelle",
        "dear",
        "heiße",
        "llamo",
        "name",
        "signed",
    ],
}
CONTEXT_KEYWORDS["tel"] = CONTEXT_KEYWORDS["phone"]
NON_PII_KEYWORDS = "build invoice isbn item order part ref serial sku version".split()

_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}{1,30}+"
_SURNAME_PATTERN = rf"{_CAPITALISED_WORD_PATTERN}(?:-{_CAPITALISED_WORD_PATTERN})?"

# Kinds that count as PII only if the classifier accepts them. The first match takes precedence.
_NUMERIC_PATTERNS = {
    "ssn": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "tel": r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{3,4}|0[1-9](?:[ .][0-9]{2}){4}",
    "address": rf"[0-9]{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{1,3}}? (?:{'|'.join(STREET_SUFFIXES)})",
}
_ALPHANUMERIC_PATTERNS = {
    "iban": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
    "name": (
        rf"(?:{'|'.join(GIVEN_NAMES)}) {_SURNAME_PATTERN}"
        rf"|(?:{'|'.join(TITLES)})\.? {_SURNAME_PATTERN}(?: {_SURNAME_PATTERN})?"
    ),
}
_API_KEY_PATTERN = rf"(?:{'|'.join(API_KEY_PREFIXES)})[\w-]{{16,}}+"
_ASSIGNED_SECRET_PATTERN = r"""(?<=[=:]|[=:][ "']|[=:] ["'])(?=[^\s"'=:/]{0,63}[0-9!#$%&*@^])[^\s"'=:,;/]{6,}+"""
EXTENDED_PATTERNS = _NUMERIC_PATTERNS | _ALPHANUMERIC_PATTERNS


class SearchPattern(NamedTuple):
    """A regex `pattern` with a cheaper prefilter, `hint`, that any matching text must also match.

    If `kind` is None, the kind of each match is resolved from `EXTENDED_PATTERNS`.
    """

    kind: str | None
    pattern: str
    hint: str


def _join_with_boundaries(patterns: dict[str, str]) -> str:
    return (
        rf"(?<![\p{{L}}\d.+-])(?:{'|'.join(patterns.values())})(?![\p{{L}}\d]|[.-]\d)"
    )


SEARCH_PATTERNS = [
    SearchPattern("email", BASE_PATTERNS["email"], "@"),
    SearchPattern("ip", BASE_PATTERNS["ip"], r"\.[0-9]"),
    SearchPattern("card", BASE_PATTERNS["card"], "[0-9]"),
    SearchPattern("phone", BASE_PATTERNS["phone"], r"\+"),
    SearchPattern(
        "secret",
        rf"(?<![\w-])(?:{_API_KEY_PATTERN}|{_ASSIGNED_SECRET_PATTERN})",
        r"[=:_-]|[A-Z]{2}",
    ),
    SearchPattern(
        None, rf"(?=[(0-9]){_join_with_boundaries(_NUMERIC_PATTERNS)}", "[0-9]"
    ),
    SearchPattern(
        None,
        rf"(?=[A-Z](?:[A-Z][0-9]|\p{{Ll}}++\.? \p{{Lu}})){_join_with_boundaries(_ALPHANUMERIC_PATTERNS)}",
        "[A-Z]",
    ),
]


def well_formed(kind: Column, value: Column) -> Column:
    """Validate a match by range, length or checksum. Return null if its kind has no validation."""
    digits = regexp_replace(value, "[^0-9]", "")
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (
        when(kind == "email", True)
        .when(kind == "ip", value.rlike(rf"\A(?:(?>{octet}\.)){{3}}{octet}\z"))
        .when(kind == "card", length(digits).between(12, 19) & _passes_luhn(digits))
        .when(kind == "phone", length(digits).between(9, 15))
        .when(kind == "iban", _iban_remainder(replace(value, lit(" "))) == 1)
        .when(kind == "ssn", ~value.rlike(r"^(?:000|666|9)|-00-|0000$"))
    )


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return bind_once(
            digit.cast("int") * (index % 2 + 1),
            lambda n: when(n > 9, n - 9).otherwise(n),
        )

    reversed_digits = regexp_extract_all(reverse(digits), lit("."), 0)
    return (
        aggregate(
            transform(reversed_digits, weight_digit), lit(0), lambda acc, x: acc + x
        )
        % 10
        == 0
    )


def _iban_remainder(iban: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rearranged = concat(substr(iban, lit(5)), substring(iban, 1, 4))
    return aggregate(
        regexp_extract_all(rearranged, lit("."), 0), lit(0), update_remainder
    )


class Labeler(NamedTuple):
    """A labeling function: votes -1 if `objects` is true, else 1 if `supports` is, else 0 (abstain)."""

    supports: Callable[[Column], Column]
    objects: Callable[[Column], Column]

    def vote(self, span: Column) -> Column:
        return when(self.objects(span), -1).when(self.supports(span), 1).otherwise(0)


def _preceded_by_keyword(span: Column, keywords: list[str]) -> Column:
    """Check whether one of `keywords` precedes the span, with at most one short word in between."""
    return span["before"].rlike(
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(keywords)})\W+(?:\w{{1,6}}\W+)?\z"
    )


def _preceded_by_kind_keyword(span: Column) -> Column:
    checks = [
        when(span["kind"] == kind, _preceded_by_keyword(span, keywords))
        for kind, keywords in CONTEXT_KEYWORDS.items()
    ]
    return coalesce(*checks)


def _span_matches(span: Column, kind: str, pattern: str) -> Column:
    return (span["kind"] == kind) & span["value"].rlike(pattern)


def _span_contains_word(span: Column, kind: str, words: list[str]) -> Column:
    return _span_matches(span, kind, rf"(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})")


def _is_place_name(span: Column, kind: str) -> Column:
    suffix_pattern = rf"^ (?:{'|'.join(INSTITUTION_SUFFIXES + STREET_SUFFIXES)})\b"
    return (span["kind"] == kind) & span["after"].rlike(suffix_pattern)


def _has_non_pii_context(span: Column) -> Column:
    is_generic_setting = _span_matches(
        span, "secret", f"^(?!{_API_KEY_PATTERN})"
    ) & ~_preceded_by_keyword(span, CONTEXT_KEYWORDS["secret"])
    return _preceded_by_keyword(span, NON_PII_KEYWORDS) | is_generic_setting


# Each candidate span has `kind`, `value`, a nullable `well_formed`, and `before`/`after` context.
LABELERS = {
    "regex_checks": Labeler(
        lambda span: span["well_formed"], lambda span: ~span["well_formed"]
    ),
    "regex_dialling": Labeler(
        lambda span: _span_matches(span, "tel", r"^[(0]|-.*-"),
        lambda span: _span_matches(span, "tel", r"^[1-9]..[ .]...[ .]...$"),
    ),
    "regex_randomness": Labeler(
        lambda span: _span_matches(
            span, "secret", r"^(?=.{16})(?>.*?[0-9][A-Za-z]){2}"
        ),
        lambda span: _span_matches(span, "secret", r"^[\W0-9]++$|^[$<{%]"),
    ),
    "gazetteer_names": Labeler(
        lambda span: _span_contains_word(
            span, "name", GIVEN_NAMES + FAMILY_NAMES + TITLES
        ),
        lambda span: _is_place_name(span, "name"),
    ),
    "gazetteer_streets": Labeler(
        lambda span: _span_contains_word(span, "address", STREET_SUFFIXES),
        lambda span: _is_place_name(span, "address"),
    ),
    "gazetteer_keys": Labeler(
        lambda span: _span_matches(span, "secret", f"^{_API_KEY_PATTERN}"),
        lambda span: _span_matches(
            span, "secret", f"(?i)^(?:{'|'.join(PLACEHOLDERS)})"
        ),
    ),
    "context_cues": Labeler(_preceded_by_kind_keyword, _has_non_pii_context),
}
