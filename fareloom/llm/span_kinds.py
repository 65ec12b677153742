"""PII types: the regexes that find candidates, and the cues, gazetteers and validators for the labelling functions.

The patterns of the four base types are written so that Java matches them in linear time and without recursion,
even on long runs of letters or digits. Each is equivalent to the simpler form given in its comment.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers: common given names and surnames, street suffixes, and capitalised words that are not person names.
GIVEN_NAMES = """
ahmed alice ana andrea anna antonio bob carlos carmen charles daniel david elena elizabeth emily emma fatima hans
isabel ivan james jane jean jennifer john jose josé juan julia klaus laura linda lucas luis maria maría marie mary
michael mohammed olga olivia patricia paul peter pierre priya richard robert sarah sophie susan thomas wei william
""".split()
SURNAMES = """
brown chen davis dubois fernandez fischer garcia garcía gonzalez johnson jones khan kim lee lopez martin martinez
miller müller nguyen patel rodriguez rossi schmidt schneider silva singh smith taylor wang weber williams wilson
""".split()
STREET_WORDS = "ave avenue blvd boulevard court drive lane place rd road square st street terrace way".split()
IMPERSONAL_WORDS = """
agreement airport bank chapter city college commons company corporation county edition foundation general hospital
hotel inc institute licence license ltd museum national new policy public river school software states united
university
""".split()

# Capitalised words that often directly precede a name but are not part of it.
_NAME_PREFIX_PATTERN = "Ask|Call|Contact|Dear|Dr|Email|Frau|From|Hello|Herr|Hi|Madame|Miss|Monsieur|Mr|Mrs|Ms|Prof|Thanks|The"


@dataclass(frozen=True)
class SpanKind:
    name: str
    pattern: str

    cues: str
    """Regex for context words that indicate this type when they appear shortly before a candidate."""

    known: str | None = None
    """Regex for this type's gazetteer entries, matched against the lowercased candidate."""

    check: Callable[[Column], Column] | None = None
    """Optional validator that checks a candidate against the type's strict format."""

    needs: str | None = "digit"
    """Prefilter: only search texts that contain a digit (``digit``) or an at sign (``at``)."""

    base: bool = False
    """Whether ``check`` alone determines if a candidate is PII."""


def any_word_pattern(words: list[str]) -> str:
    return rf"(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(value: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), apply_weight
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.regexp_replace(value, "^(.{4})(.*)$", "$2$1")
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


_OCTET_PATTERN = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)?"
_PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|teléfono|téléphone|telephone"

KINDS = (
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    SpanKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues="contact|email|mail|write",
        known=r"@(?:aol|gmail|gmx|hotmail|icloud|mail[0-9]*|outlook|proton|yahoo)\.",
        check=lambda value: F.lit(True),
        needs="at",
        base=True,
    ),
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    SpanKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        cues="address|client|host|ip|server",
        check=lambda value: value.rlike(
            rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"
        ),
        base=True,
    ),
    # [0-9]([\x20-]?[0-9])+
    SpanKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        cues="amex|card|credit|debit|mastercard|visa",
        known=r"^(?:3[47]|4[0-9]|5[1-5]|6[05])(?:[\x20-]?[0-9]){14,17}$",
        check=lambda value: F.length(_extract_digits(value)).between(16, 19)
        & _passes_luhn(value),
        base=True,
    ),
    SpanKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        cues=_PHONE_CUES,
        known=r"^\+(?:1|7|33|34|39|44|49|52|55|61|81|86|91)[\x20(.-]",
        check=lambda value: F.length(_extract_digits(value)).between(8, 15),
        base=True,
    ),
    SpanKind(
        "localphone",
        r"(?=[(0-9])(?<![\w+]|\+[0-9]{1,3}[\x20.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}\b",
        cues=_PHONE_CUES,
        check=lambda value: _extract_digits(value).rlike("^[2-9]..[2-9]"),
    ),
    SpanKind(
        "ssn",
        r"(?<!\w)[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        cues="social security|ssn|taxpayer",
        check=lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
    ),
    SpanKind(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b",
        cues="account|iban|konto|transfer|wire",
        known="^(?:at|be|ch|de|es|fr|gb|it|nl|pl|pt)",
        check=_passes_mod_97,
    ),
    SpanKind(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]++",
        cues="apikey|bearer|credentials?|key|password|secret|token",
        known="^(?:akia|gh[pos]_|sk[_-]|xox[bp]-)",
    ),
    SpanKind(
        "address",
        r"(?<!\w)[0-9]{1,5}(?:\x20\p{Lu}\p{Ll}++){2,3}",
        cues="address|deliver to|home|lives? at|resides? at|ship to",
        known=any_word_pattern(STREET_WORDS),
    ),
    SpanKind(
        "person",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?=\x20\p{{Lu}})(?<!{_NAME_PREFIX_PATTERN})(?:\x20\p{{Lu}}\p{{Ll}}++){{1,2}}",
        cues="contact|dear|dr|frau|herr|madame|miss|monsieur|mr|mrs|ms|name|patient|prof|regards|signed|sincerely",
        known=any_word_pattern(GIVEN_NAMES + SURNAMES),
        needs=None,
    ),
)

BASE_KINDS = tuple(kind.name for kind in KINDS if kind.base)
