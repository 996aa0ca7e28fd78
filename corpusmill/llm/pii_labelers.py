"""PII types, the regex patterns that match their candidate spans, and the labelers that vote on each span.

All patterns run in time linear in the text length and avoid group repetition that would need recursion.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    forall,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    reverse,
    split,
    substring_index,
    transform,
    when,
)

from corpusmill.functions.arrays import bind

Predicate = Callable[[Column], Column]

# Common given names in English, French, German and Spanish.
GIVEN_NAMES = (
    "adam alice amanda ana andrea andreas andrew anna anne anthony antonio barbara ben bob brian carlos carmen carol "
    "catherine charles chris christopher claire daniel david dorothy edward elena elizabeth emily emma eric francisco "
    "george hannah hans helen henry isabel jack jacques james jane jason javier jean jennifer jessica john jorge jose "
    "joseph josé juan julia julie karen karl kevin klaus laura linda lisa louis lucas luis manuel margaret maria marie "
    "martin mary maría matthew michael michelle miguel nancy nicolas olivia pablo patricia paul pedro peter pierre "
    "rachel richard robert sandra sara sarah sofia sophie stefan stephen steven susan thomas william wolfgang"
).split()
# Context words indicating that the following number or code is a technical identifier rather than PII.
TECHNICAL_CUES = "build|checksum|commit|digest|hash|invoice|isbn|md5|order|release|revision|serial|sha1|sha256|version"


def make_regex_predicate(pattern: str) -> Predicate:
    """Return a predicate that checks whether a value contains a match for ``pattern``."""
    return lambda value: value.rlike(pattern)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike(r"^0*+(1?[0-9]{0,2}|2[0-4][0-9]|25[0-5])$"),
    )


def _passes_luhn(value: Column) -> Column:
    def is_valid(digits: Column) -> Column:
        reversed_digits = split(reverse(digits), "").cast("array<int>")
        terms = transform(
            reversed_digits,
            lambda n, i: when(i % 2 == 0, n).when(n < 5, 2 * n).otherwise(2 * n - 9),
        )
        checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
        return when(length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)

    return bind(_extract_digits(value), is_valid)


def _passes_mod_97(value: Column) -> Column:
    rotated = regexp_replace(replace(value, lit(" ")), "^(....)(.*)", "$2$1")
    numbers = transform(
        split(rotated, ""), lambda character: conv(character, 36, 10).cast("int")
    )
    return (
        aggregate(
            numbers,
            lit(0),
            lambda remainder, n: (remainder * when(n < 10, 10).otherwise(100) + n) % 97,
        )
        == 1
    )


def _has_given_name(value: Column) -> Column:
    """Return true if the first word is in ``GIVEN_NAMES``, else null, since a short list cannot rule a name out."""
    return when(lower(substring_index(value, " ", 1)).isin(GIVEN_NAMES), True)


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one type of PII.

    Candidates are the spans matching ``pattern``, in texts that match the cheaper prefilter regex ``trigger``.
    ``prior`` is the probability that a candidate is PII before any labeler votes. ``well_formed`` is a strict format
    or checksum validator, ``listed`` is a gazetteer lookup, and ``cues`` are context words that precede such data.
    If ``certain`` is set, a span is PII if and only if it is well formed, regardless of the votes.
    """

    name: str
    trigger: str
    pattern: str
    prior: float
    cues: str
    well_formed: Predicate | None = None
    listed: Predicate | None = None
    certain: bool = False


_DIGIT = "[0-9]"
_PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|telephone|teléfono|téléphone"
_EMAIL_CUES = "contact|correo|courriel|e-mail|email|mail|mailto|reach|write"
_CARD_CUES = "account|amex|card|carte|credit|debit|karte|mastercard|tarjeta|visa"
_SECRET_CUES = "api[_-]?key|access[_-]?key|bearer|key|passwd|password|pwd|secret|token"
_HAS_KNOWN_TLD = make_regex_predicate(
    r"(?i)\b(com|de|edu|es|fr|gov|info|io|net|org|uk)$"
)
_HAS_CARD_ISSUER_PREFIX = make_regex_predicate("^(4|5[1-5]|2[2-7]|3[47]|6011|65)")
_NAME_PREFIXES = "Ask|Call|Contact|Dear|Frau|From|Hello|Herr|Madame|Monsieur|Mrs|Prof|Señor|Señora|Thanks"
_TOKEN_PREFIXES = "AKIA|AIza|ghp_|gho_|glpat-|sk-|sk_live_|xox[abp]-"

PII_TYPES = (
    PiiType(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        _EMAIL_CUES,
        make_regex_predicate("@"),
        _HAS_KNOWN_TLD,
        certain=True,
    ),
    PiiType(
        "ip",
        _DIGIT,
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        0.6,
        "address|client|host|ip|server",
        _is_ipv4_address,
        certain=True,
    ),
    PiiType(
        "card",
        _DIGIT,
        r"[0-9](?:[\x20-]?[0-9]){15,}+",
        0.5,
        _CARD_CUES,
        _passes_luhn,
        _HAS_CARD_ISSUER_PREFIX,
        certain=True,
    ),
    PiiType(
        "phone",
        _DIGIT,
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.7,
        _PHONE_CUES,
        lambda value: length(_extract_digits(value)).between(8, 15),
        certain=True,
    ),
    PiiType(
        "account",
        _DIGIT,
        r"(?<![\w.+-])(?<![A-Z]{2}[0-9]{2}\x20)(?:[0-9]{4}(?:[\x20-]?[0-9]{4}){3}|3[47][0-9]{13})\b",
        0.6,
        _CARD_CUES,
    ),
    PiiType(
        "iban",
        _DIGIT,
        r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b",
        0.3,
        "account|bank|iban|konto",
        _passes_mod_97,
    ),
    PiiType(
        "local_phone",
        _DIGIT,
        r"(?<![\w.+-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}\b",
        0.4,
        _PHONE_CUES,
        make_regex_predicate(r"^\(|^[0-9]+([.-])[0-9]+\1"),
    ),
    PiiType(
        "national_id",
        _DIGIT,
        r"(?<![\w.+-])[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        0.4,
        "security|social|ssn",
        make_regex_predicate("^(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    PiiType(
        "secret",
        "[0-9=:]",
        rf"(?<=[=:\"']|[=:]\x20)[\w+/-]{{8,}}+|\b(?:{_TOKEN_PREFIXES})[\w-]{{16,}}+|\b[0-9a-f]{{32,}}+\b",
        0.03,
        _SECRET_CUES,
        make_regex_predicate(r"^(?=[^0-9]*+[0-9])[^A-Za-z]*+[A-Za-z]"),
        lambda value: when(value.rlike(f"^({_TOKEN_PREFIXES})"), True),
    ),
    PiiType(
        "spelled_email",
        r"[\[(]at[\])]",
        r"(?<![\w.+-])[\w.+-]++\x20?[\[(]at[\])]\x20?[\w-]++(?:(?:\x20?[\[(]dot[\])]\x20?|\.)[\w-]++)++",
        0.6,
        _EMAIL_CUES,
        listed=_HAS_KNOWN_TLD,
    ),
    PiiType(
        "name",
        "",
        rf"[A-Z](?<!\w.)[a-zß-ÿ]{{2,}}+\x20(?=[A-Z])(?<!(?:{_NAME_PREFIXES})\x20)[A-Z][a-zß-ÿ]++",
        0.2,
        "dear|dr|frau|herr|madame|monsieur|mr|mrs|ms|name|prof|regards|señor|señora|signed|sincerely",
        listed=_has_given_name,
    ),
)


def _to_vote(opinion: Column) -> Column:
    return when(opinion, 1).when(~opinion, -1).otherwise(0)


def _vote_negative_if(condition: Column) -> Column:
    return -condition.cast("int")


def _has_preceding_cue(left_context: Column, cues: str) -> Column:
    """Check whether a cue is one of the last three words before a span."""
    return left_context.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{cues})(?:[^\p{{L}}\p{{N}}]++\p{{L}}++){{0,2}}[^\p{{L}}\p{{N}}]*+\z"
    )


def _vote_on_predicate(predicate: Predicate | None, value: Column) -> Column:
    return bind(predicate(value), _to_vote) if predicate else lit(0)


# Each labeler takes a span's PII type, its text and its left context, and votes 1 (PII), -1 (not PII) or 0 (abstain).
LABELERS: dict[str, Callable[[PiiType, Column, Column], Column]] = {
    "regex: well formed": lambda pii_type, value, left_context: _vote_on_predicate(
        pii_type.well_formed, value
    ),
    "regex: placeholder": lambda pii_type, value, left_context: _vote_negative_if(
        value.rlike(
            r"^\W?(\w)(?:\W*+\1)++$|^(\w++) \2$|(?i:^your|xxxx|changeme|^no-?reply@)"
        )
    ),
    "gazetteer": lambda pii_type, value, left_context: _vote_on_predicate(
        pii_type.listed, value
    ),
    "context: cue": lambda pii_type, value, left_context: _has_preceding_cue(
        left_context, pii_type.cues
    ).cast("int"),
    "context: technical": lambda pii_type, value, left_context: _vote_negative_if(
        _has_preceding_cue(left_context, TECHNICAL_CUES)
    ),
}
