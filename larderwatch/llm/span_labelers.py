"""Spans that may be personal data, and the weak labelers that vote on them.

A *kind* says how its spans are proposed and what its labelers know: a format, gazetteers and cue words. A labeler
votes 1 for personal, -1 for harmless, or 0 to abstain. None of them is trusted by itself.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Lowercase gazetteers. The name lists cover common English, French, German and Spanish names.
_GIVEN_NAMES = _word_set(
    "alice ana andreas anna anne antonio barbara carlos carmen catherine charles claire daniel david elena elizabeth"
    " emily emma françois hans isabel isabelle james jane javier jean jennifer jessica john josé joseph juan julia"
    " karen klaus laura linda lisa lucía luis manuel maria marie mary matthew michael michel monika nathalie nicolas"
    " olivia patricia paul peter petra philippe pierre richard robert sabine sarah sophie stefan susan thomas william"
)
_FAMILY_NAMES = _word_set(
    "anderson becker bernard brown chen clark davis doe dubois dupont durand fernández fischer garcía garcia gonzález"
    " hernández hoffmann jackson johnson jones khan kim lee leroy lópez martin martínez meyer miller moore moreau"
    " müller nguyen patel pérez petit rodríguez sánchez schmidt schneider schulz singh smith taylor thompson wagner"
    " walker wang weber williams wilson"
)
_NAME_STOP_WORDS = _word_set(
    "and are avenue bank city college company county das del der des die for from group hotel inc las les license los"
    " ltd new north park public que road saint san school south states street that the this und united university was"
    " with"
)
_TITLES = _word_set(
    "dr dra frau herr madame miss mme monsieur mr mrs ms prof señor señora sr sra"
)
_MAIL_DOMAINS = _word_set(
    "at au be br ca ch cn co com de edu es eu fr gov in info io it jp mx net nl org ru uk us"
)
_IBAN_COUNTRIES = _word_set(
    "at be ch cz de dk es fi fr gb gr hu ie it lu nl no pl pt ro se"
)
_STREET_WORDS = _word_set(
    "allee ave avenida avenue blvd boulevard calle drive lane platz rd road rue st street straße weg"
)
# API key prefixes of well-known services and card number prefixes of the major networks.
_API_KEY_PREFIXES = (
    "AKIA",
    "AIza",
    "ghp_",
    "gho_",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
_CARD_PREFIXES = (
    "34",
    "35",
    "36",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)

_CARD_CUES = _word_set(
    "amex card carte credit debit kreditkarte mastercard tarjeta visa"
)
_PHONE_CUES = _word_set(
    "call cell fax handy mobile móvil phone portable tel telefon telephone teléfono tél téléphone"
)
_MAIL_CUES = _word_set("contact correo courriel email kontakt mail reach write")
_NETWORK_CUES = _word_set("address client host ip login server")
_NON_PII_CUES = _word_set(
    "build checksum commit ean invoice isbn item model order part release serial sku version"
)
_CONTEXT_CHARS = 48
_CONTEXT_WORDS = 4
_WORD = regex.compile(r"\p{L}+")


def _digits(value: str) -> str:
    return regex.sub(r"[^0-9]", "", value)


def _has_valid_luhn_checksum(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def _is_card_number(value: str) -> bool:
    return 16 <= len(digits := _digits(value)) <= 19 and _has_valid_luhn_checksum(
        digits
    )


def _is_ipv4(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _looks_random(value: str) -> bool:
    return len(set(value)) >= 10 and 0 < len(_digits(value)) < len(value)


def _make_regex_validator(pattern: str) -> Callable[[str], bool]:
    return lambda value: regex.fullmatch(pattern, value) is not None


def _skip_check(_: str) -> None:
    return None


def _make_gazetteer_matcher(
    gazetteer: frozenset[str], word_slice: slice
) -> Callable[[str], bool]:
    return lambda value: not gazetteer.isdisjoint(
        _WORD.findall(value.lower())[word_slice]
    )


@dataclass(frozen=True)
class PiiType:
    """A kind of personal data.

    Attributes:
        name: what its spans are called.
        trigger: a cheap pattern that any text with such a span has.
        pattern: proposes the spans, leftmost and without overlaps.
        is_well_formed: checks a span's format or checksum, and gives None if there is nothing to check.
        is_listed: whether a gazetteer knows the span.
        cues: words that tend to come shortly before it.
        is_certain: a well-formed span of this kind is reported whatever the votes are, and no other one is.
    """

    name: str
    trigger: str
    pattern: str
    is_well_formed: Callable[[str], bool | None] = _skip_check
    is_listed: Callable[[str], bool | None] = _skip_check
    cues: frozenset[str] = frozenset()
    is_certain: bool = False


_DIGIT = "[0-9]"
_FIRST = slice(1)
_LAST = slice(-1, None)
_ANY = slice(None)
_NAME_PART = r"\p{Lu}\p{Ll}{1,24}+"

# Lookbehinds and bounded quantifiers keep matching time linear in the text length.
PII_TYPES = (
    PiiType(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: True,
        _make_gazetteer_matcher(_MAIL_DOMAINS, _LAST),
        _MAIL_CUES,
        is_certain=True,
    ),
    PiiType(
        "ip",
        _DIGIT,
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4,
        cues=_NETWORK_CUES,
        is_certain=True,
    ),
    PiiType(
        "card",
        _DIGIT,
        r"[0-9](?:[ -]?[0-9]){12,}+",
        _is_card_number,
        lambda value: value.startswith(_CARD_PREFIXES),
        _CARD_CUES,
        is_certain=True,
    ),
    PiiType(
        "phone",
        _DIGIT,
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(_digits(value)) <= 15,
        cues=_PHONE_CUES,
        is_certain=True,
    ),
    PiiType(
        "short_card",
        _DIGIT,
        r"(?<![0-9][ -]?)[0-9](?:[ -]?[0-9]){12,14}+(?![ -]?[0-9])",
        lambda value: _has_valid_luhn_checksum(_digits(value)),
        lambda value: value.startswith(_CARD_PREFIXES),
        _CARD_CUES,
    ),
    PiiType(
        "iban",
        _DIGIT,
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        _is_iban,
        _make_gazetteer_matcher(_IBAN_COUNTRIES, _FIRST),
        _word_set("account bank compte cuenta iban konto transfer"),
    ),
    PiiType(
        "national_id",
        _DIGIT,
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _make_regex_validator(r"(?!000|666|9)...-(?!00)..-(?!0000)...."),
        cues=_word_set("security social ssn taxpayer"),
    ),
    PiiType(
        "local_phone",
        _DIGIT,
        r"(?<![0-9][ ./-]?)(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9](?:[ .-]?[0-9]){5,8}+(?![ .-]?[0-9])",
        _make_regex_validator(
            r"\(?[2-9][0-9]{2}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}|\(?0[1-9](?:[ )./-]*[0-9]){8,10}"
        ),
        cues=_PHONE_CUES,
    ),
    PiiType(
        "ipv6",
        _DIGIT,
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        _is_ipv6,
        cues=_NETWORK_CUES,
    ),
    PiiType(
        "spelled_email",
        r"[\[(]at[\])]",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        lambda _: True,
        _make_gazetteer_matcher(_MAIL_DOMAINS, _LAST),
        _MAIL_CUES,
    ),
    PiiType(
        "secret",
        _DIGIT,
        rf"(?:[=:] ?[\"']?\K|(?<![\w+/-])(?={'|'.join(_API_KEY_PREFIXES)}))[A-Za-z0-9_+/-]{{16,}}+",
        lambda value: None if _looks_random(value) else False,
        lambda value: value.startswith(_API_KEY_PREFIXES),
        _word_set("apikey auth bearer credential key passwd password secret token"),
    ),
    PiiType(
        "street_address",
        _DIGIT,
        rf"\b[0-9]{{1,5}},? (?:(?:rue|avenue|boulevard|calle)(?: \p{{Ll}}{{2,3}}){{0,2}}|{_NAME_PART})"
        rf"(?: {_NAME_PART}){{1,3}}\b",
        is_listed=_make_gazetteer_matcher(_STREET_WORDS, _ANY),
        cues=_word_set(
            "address adresse dirección habite live lives resides vive wohnt"
        ),
    ),
    PiiType(
        "person",
        r"\p{Lu}\p{Ll}+ (?:\p{Lu}\. )?\p{Lu}\p{Ll}",
        rf"\b{_NAME_PART} (?:\p{{Lu}}\. )?{_NAME_PART}(?:-{_NAME_PART})?+\b(?! \p{{Lu}}\p{{Ll}})",
        is_listed=_make_gazetteer_matcher(_GIVEN_NAMES, _FIRST),
        cues=_word_set(
            "appelle author contact dear heiße llamo name named nom nombre patient signed sincerely"
        ),
    ),
)
_PATTERNS = [regex.compile(pii_type.pattern) for pii_type in PII_TYPES]


class Span(NamedTuple):
    """A candidate span with its PII type, code point offsets (end exclusive), text and surrounding context."""

    kind: PiiType
    start: int
    end: int
    value: str
    before: str
    after: str

    def words_before(self, count: int = _CONTEXT_WORDS) -> list[str]:
        """Return the last ``count`` words before the span, lowercased."""
        return _WORD.findall(self.before.lower())[-count:]


def _vote_format(span: Span) -> int:
    return {True: 1, False: -1, None: 0}[span.kind.is_well_formed(span.value)]


def _vote_word_boundary(span: Span) -> int:
    return -(span.before[-1:].isalnum() or span.after.isalnum())


def _vote_placeholder(span: Span) -> int:
    return -(
        regex.fullmatch(r"(\w+) \1|\W*(\d)(?:\W*\2)+", span.value[:_CONTEXT_CHARS])
        is not None
    )


def _vote_gazetteer(span: Span) -> int:
    return int(bool(span.kind.is_listed(span.value)))


def _vote_family_name(span: Span) -> int:
    return int(
        span.kind.name == "person"
        and _make_gazetteer_matcher(_FAMILY_NAMES, _LAST)(span.value)
    )


def _vote_common_word(span: Span) -> int:
    return -(
        span.kind.name == "person"
        and _make_gazetteer_matcher(_NAME_STOP_WORDS, _ANY)(span.value)
    )


def _vote_context_cue(span: Span) -> int:
    return int(not span.kind.cues.isdisjoint(span.words_before()))


def _vote_title(span: Span) -> int:
    return int(
        span.kind.name == "person" and not _TITLES.isdisjoint(span.words_before(1))
    )


def _vote_non_pii_cue(span: Span) -> int:
    return -(not _NON_PII_CUES.isdisjoint(span.words_before(2)))


LABELERS: dict[str, Callable[[Span], int]] = {
    "regex: format": _vote_format,
    "regex: glued to a word": _vote_word_boundary,
    "regex: placeholder": _vote_placeholder,
    "gazetteer: of the kind": _vote_gazetteer,
    "gazetteer: family name": _vote_family_name,
    "gazetteer: common word": _vote_common_word,
    "context: cue": _vote_context_cue,
    "context: title": _vote_title,
    "context: harmless cue": _vote_non_pii_cue,
}

# Additional features that let the classifier score spans on which the labelers abstain or disagree.
SPAN_FEATURES: dict[str, Callable[[Span], bool]] = {
    "is assigned": lambda span: span.before.rstrip(" \"'").endswith((":", "=")),
    "is quoted": lambda span: span.before.endswith(('"', "'", "<", "(")),
    "opens a sentence": lambda span: span.before.rstrip(" ")[-1:] in ".!?\n",
    "is long": lambda span: len(span.value) > 24,
}


def find_candidate_spans(texts: pa.Array) -> Iterator[tuple[int, Span]]:
    """Yield (row index, span) for every candidate, ordered by PII type, row and start offset."""
    triggers = {pii_type.trigger for pii_type in PII_TYPES}
    rows_by_trigger = {
        trigger: np.flatnonzero(pc.match_substring_regex(texts, trigger)).tolist()
        for trigger in triggers
    }
    for pii_type, pattern in zip(PII_TYPES, _PATTERNS):
        for row_index in rows_by_trigger[pii_type.trigger]:
            text = texts[row_index].as_py()
            for start, end in (match.span() for match in pattern.finditer(text)):
                before = text[max(start - _CONTEXT_CHARS, 0) : start]
                yield row_index, Span(
                    pii_type, start, end, text[start:end], before, text[end : end + 1]
                )


def build_feature_vector(span: Span) -> tuple[int, ...]:
    """Return the votes of all ``LABELERS``, followed by the ``SPAN_FEATURES`` values."""
    return tuple(
        int(feature_fn(span))
        for feature_fn in (*LABELERS.values(), *SPAN_FEATURES.values())
    )
