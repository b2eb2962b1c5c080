"""PII detection and masking: regexes find candidate spans, validators check them and context words adjust the score."""

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from liftledger.llm.tasks import unique_column_name, sanitize_text, with_kernel

PII_KINDS = ("email", "ip", "card", "phone", "iban", "ssn")

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, score: double, base: boolean>>"
)
_SPELLED_AT = r"[\[(](?:at|AT)[\])]"
_SPELLED_DOT = r"[\[(](?:dot|DOT)[\])]"
# Every recognizer requires one of these tokens, so texts without them need not leave the JVM.
_PREFILTER_PATTERN = f"[0-9@:]|{_SPELLED_AT}"
_CHARS_BEFORE, _CHARS_AFTER = 48, 24
_CONTEXT_WEIGHT = 0.35
_LOCAL_PART = "[A-Za-z0-9._%+-]++"
_UNICODE_LOCAL_PART = r"[A-Za-zÀ-ÖØ-öø-ɏЀ-ӿ0-9._%+-]++"
_UNICODE_DOMAIN_LABEL = r"[A-Za-zÀ-ÖØ-öø-ɏЀ-ӿ0-9-]++"
_UNICODE_DOMAIN = (
    rf"{_UNICODE_DOMAIN_LABEL}(?:(?:\.| ?{_SPELLED_DOT} ?){_UNICODE_DOMAIN_LABEL})++"
)
_WORD = re.compile(r"[^\W\d_]+")

# Context words that indicate each PII kind, in English, German, French and Spanish.
_POSITIVE_CONTEXT_WORDS = {
    "email": {"email", "mail", "contact", "kontakt", "courriel", "correo"},
    "ip": {"ip", "ipv", "host", "server", "client", "address", "adresse", "dirección"},
    "card": {
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "debit",
        "kreditkarte",
        "carte",
        "tarjeta",
    },
    "phone": {
        "phone",
        "tel",
        "telephone",
        "mobile",
        "call",
        "fax",
        "telefon",
        "handy",
        "téléphone",
        "teléfono",
    },
    "iban": {"iban", "account", "bank", "transfer", "konto", "compte", "cuenta"},
    "ssn": {"ssn", "social", "security", "taxpayer"},
}
# Context words that indicate a number is not PII.
_NEGATIVE_CONTEXT_WORDS = {
    "version",
    "release",
    "isbn",
    "order",
    "invoice",
    "serial",
    "tracking",
    "sku",
    "timestamp",
}
# European country codes, keyed by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE VA",
    23: "GI",
    24: "AD CZ ES RO SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    31: "MT",
}
_KNOWN_LENGTH_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Return whether a payment card number has a valid Luhn checksum."""
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Return whether an IBAN has 15 to 34 characters, ignoring spaces, and a valid mod-97 checksum."""
    compact = account.replace(" ", "")
    return (
        15 <= len(compact) <= 34
        and int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
        == 1
    )


def _is_card(fewest: int, text: str) -> bool:
    return fewest <= len(digits := _extract_digits(text)) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 8 <= len(_extract_digits(text)) <= 15


def _is_ipv4(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return sum(map(bool, text.split(":"))) >= 3


def _is_ssn(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float
    base: bool


@dataclass(frozen=True)
class Recognizer:
    """Regex-based PII recognizer. Capture group 1 of ``pattern`` is the candidate span.

    Validated spans from a ``base`` recognizer are kept regardless of score. ``clue`` is a cheap prefilter regex that
    every match must contain, used to avoid running an expensive pattern on texts that cannot match.
    """

    kind: str
    pattern: str
    confirms: Callable[[str], bool]
    score: float
    base: bool = False
    clue: str = ""

    def spans(self, text: str) -> Iterator[Span]:
        """Yield a scored span for each leftmost non-overlapping match that passes validation."""
        if not re.search(self.clue, text):
            return
        for match in re.finditer(self.pattern, text):
            if match[1] and self.confirms(match[1]):
                start, end = match.span(1)
                context = f"{text[max(start - _CHARS_BEFORE, 0) : start]} {text[end : end + _CHARS_AFTER]}"
                words = set(_WORD.findall(context.lower()))
                context_score = bool(words & _POSITIVE_CONTEXT_WORDS[self.kind]) - bool(
                    words & _NEGATIVE_CONTEXT_WORDS
                )
                yield Span(
                    self.kind,
                    start,
                    end,
                    min(max(self.score + _CONTEXT_WEIGHT * context_score, 0.0), 1.0),
                    self.base,
                )


# All patterns run in linear time. To ensure this, the email patterns also consume local parts that form no address.
RECOGNIZERS = (
    Recognizer(
        "email",
        rf"({_LOCAL_PART}@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|{_LOCAL_PART}",
        bool,
        0.9,
        True,
        "@",
    ),
    Recognizer(
        "ip", r"([0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3})", _is_ipv4, 0.6, True
    ),
    Recognizer("card", r"([0-9](?:[ -]?[0-9])++)", partial(_is_card, 16), 0.8, True),
    Recognizer("phone", r"(\+[0-9][ ().0-9-]+[0-9])", _is_phone, 0.7, True),
    # Email addresses with accented or Cyrillic letters, and those obfuscated to hide them from crawlers.
    Recognizer(
        "email",
        f"({_UNICODE_LOCAL_PART}@{_UNICODE_DOMAIN})|{_UNICODE_LOCAL_PART}",
        bool,
        0.8,
        clue="@",
    ),
    Recognizer(
        "email",
        f"({_UNICODE_LOCAL_PART} ?{_SPELLED_AT} ?{_UNICODE_DOMAIN})|{_UNICODE_LOCAL_PART}",
        bool,
        0.7,
        clue=_SPELLED_AT,
    ),
    # Common formats. These also catch numbers that the greedy patterns above merge with adjacent numbers.
    Recognizer(
        "card", r"([2-6](?<![0-9]{2})[0-9]{15,18})(?![0-9])", partial(_is_card, 16), 0.7
    ),
    Recognizer(
        "card",
        r"\b(?=([2-6][0-9]{3}([ -])[0-9]{4}\2[0-9]{4}\2[0-9]{4})\b)",
        partial(_is_card, 16),
        0.55,
    ),
    Recognizer(
        "card",
        r"\b([34](?:[0-9]{12,14}|[0-9]{3}([ -])[0-9]{6}\2[0-9]{4,5}))\b",
        partial(_is_card, 13),
        0.4,
    ),
    Recognizer(
        "phone",
        r"(\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{4})(?![0-9])",
        _is_phone,
        0.7,
    ),
    Recognizer(
        "phone",
        r"(?<![\w+])((?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})\b",
        _is_phone,
        0.4,
    ),
    Recognizer("phone", r"(0(?<![\w+].)[1-9](?:[ ./-]?[0-9]){7,11})\b", _is_phone, 0.3),
    Recognizer(
        "ip",
        r"(?<![\w:])([0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}+)(?![\w:])",
        _is_ipv6,
        0.6,
    ),
    Recognizer("iban", r"\b([A-Z]{2}[0-9]{2}[A-Z0-9]{11,30})\b", passes_mod_97, 0.9),
    Recognizer(
        "iban",
        r"\b([A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{0,2}[0-9])?)\b",
        passes_mod_97,
        0.9,
    ),
    Recognizer(
        "iban",
        rf"\b({_KNOWN_LENGTH_IBAN_PATTERN})\b",
        passes_mod_97,
        0.9,
        clue="[A-Z]{2}[0-9]{2}",
    ),
    Recognizer(
        "ssn", r"([0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4})(?![\w-])", _is_ssn, 0.4
    ),
)


def find_spans(text: str, min_score: float) -> list[Span]:
    """Return PII spans sorted by kind and start offset.

    Base spans are always kept. Others must reach ``min_score`` and not be contained in another span of the same kind.
    """
    candidates = (span for recognizer in RECOGNIZERS for span in recognizer.spans(text))
    eligible = [span for span in candidates if span.base or span.score >= min_score]
    selected = []
    max_end_by_kind = dict.fromkeys(PII_KINDS, 0)
    for span in sorted(
        eligible,
        key=lambda span: (
            PII_KINDS.index(span.kind),
            span.start,
            -span.end,
            not span.base,
        ),
    ):
        if span.base or span.end > max_end_by_kind[span.kind]:
            selected.append(span)
            max_end_by_kind[span.kind] = max(max_end_by_kind[span.kind], span.end)
    return selected


def mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace spans with ``[KIND]`` placeholders. Overlapping spans are merged and use the first span's kind."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _prefilter_text(text: str) -> Column:
    return when(col(text).rlike(_PREFILTER_PATTERN), sanitize_text(text))


def _find_spans_batch(min_score: float, texts: pa.Array) -> tuple:
    return (
        [find_spans(text, min_score) if text else [] for text in texts.to_pylist()],
    )


def _mask_batch(min_score: float, texts: pa.Array) -> tuple:
    texts_with_spans = zip(
        texts.to_pylist(), *_find_spans_batch(min_score, texts), strict=True
    )
    return (
        [
            mask_spans(text, spans) if spans else None
            for text, spans in texts_with_spans
        ],
    )


def find_personal_data(
    docs: DataFrame, *, text: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Add ``personal_data``: the (``kind``, ``start``, ``end``, ``score``, ``base``) of each PII span in the full text.

    Base spans are always reported: email addresses, IPv4 addresses, card numbers of 16 to 19 digits and international
    phone numbers. Shorter card numbers, national phone numbers, IPv6 addresses, IBANs and social security numbers must
    score at least ``min_score``, which for some requires a nearby context word. Spans of different kinds may overlap.
    Null and empty texts have no spans. All rows are preserved, and an existing ``personal_data`` column is overwritten.
    """
    return with_kernel(
        docs,
        _find_spans_batch,
        [_prefilter_text(text)],
        f"personal_data {_SPANS_SCHEMA}",
        min_score,
    )


def mask_personal_data(
    docs: DataFrame, *, text: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Replace the spans detected by ``find_personal_data`` with placeholders such as ``[EMAIL]``.

    All other data is unchanged, including null texts.
    """
    masked_column = unique_column_name(docs, "masked")
    masked_docs = with_kernel(
        docs, _mask_batch, [_prefilter_text(text)], f"{masked_column} string", min_score
    )
    return masked_docs.withColumn(text, coalesce(masked_column, text)).drop(
        masked_column
    )
