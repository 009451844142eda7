"""Parsers that expand an anchor match to the surrounding PII identifier and validate it.

Each parser takes the text, the anchor's start and end offsets, and ``floor``, the offset before
which the text is already consumed. It returns the candidate as ``(start, end, is_valid)``, or None
if there is none. Invalid candidates are consumed too, so no span is parsed twice for one PII type.
"""

import re
from collections.abc import Callable
from string import ascii_letters, digits
from typing import NamedTuple

Candidate = tuple[int, int, bool] | None

_DIGITS = frozenset(digits)
_LETTERS = frozenset(ascii_letters)
_ALPHANUMERIC = _LETTERS | _DIGITS
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC | set("._%+-")
_HOST_LABEL_CHARS = _ALPHANUMERIC | set("-")
_PHONE_CHARS = _DIGITS | set(" ().-")
_USER_INFO_CHARS = _ALPHANUMERIC | set("-._~%!$&*+=:")
_SECRET_CHARS = _ALPHANUMERIC | set("-._~%!$&*+=/@#^")

# Separators between a keyword and its value, as in `IBAN: `, `account no. ` and `token = "`.
_LABEL_SUFFIX_PATTERN = re.compile(
    r"(?: (?:number|no\.?|id))?[ :#=]{1,4}", re.IGNORECASE
)
_ASSIGNMENT_PATTERN = re.compile(r"""["']? ?[:=] ?["']?""")
_STREET_PREFIX_PATTERN = re.compile(r"\b[0-9]{1,5}[A-Za-z]?(?: [A-Z][a-z]+){1,3}\Z")


def _scan_forward(text: str, pos: int, allowed: frozenset[str]) -> int:
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _scan_backward(text: str, pos: int, allowed: frozenset[str], floor: int) -> int:
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _scan_groups(
    text: str,
    pos: int,
    allowed: frozenset[str],
    separators: str,
    most: int | None = None,
) -> tuple[int, int]:
    """Scan runs of ``allowed`` joined by single ``separators``; return the end offset and count."""
    end, count = pos, 0
    while count != most and (group_end := _scan_forward(text, pos, allowed)) > pos:
        end = group_end
        pos = group_end + 1
        count = count + 1
        if group_end == len(text) or text[group_end] not in separators:
            break
    return end, count


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in _DIGITS]


def _find_value_start(
    text: str, start: int, end: int, separator: re.Pattern
) -> int | None:
    """Return the value's offset if the keyword starts a word and is followed by ``separator``."""
    match = separator.match(text, end)
    return (
        match.end()
        if match and (start == 0 or text[start - 1] not in _LETTERS)
        else None
    )


def _parse_email(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse an email address: a local part, ``@`` and a domain with at least two labels."""
    span_start = _scan_backward(text, start, _EMAIL_LOCAL_CHARS, floor)
    span_end, num_labels = _scan_groups(text, end, _HOST_LABEL_CHARS, ".")
    return (
        (span_start, span_end, True) if span_start < start and num_labels > 1 else None
    )


def _parse_ip_address(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse an IPv4 address: four dot-separated octets, each at most 255."""
    span_start = _scan_backward(text, start, _DIGITS, floor)
    span_end, num_octets = _scan_groups(text, span_start, _DIGITS, ".", most=4)
    if num_octets < 4:
        return None
    octets = (octet.lstrip("0") for octet in text[span_start:span_end].split("."))
    return (
        span_start,
        span_end,
        all((len(octet), octet) <= (3, "255") for octet in octets),
    )


def _parse_card_number(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse 12 to 19 digits passing the Luhn check, allowing single spaces or hyphens between."""
    span_end, _ = _scan_groups(text, start, _DIGITS, " -")
    card_digits = _extract_digits(text[start:span_end])
    checksum = sum(card_digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in card_digits[-2::-2]
    )
    return start, span_end, 12 <= len(card_digits) <= 19 and checksum % 10 == 0


def _parse_phone_digits(text: str, start: int, fewest: int) -> Candidate:
    span_end = _scan_backward(
        text,
        _scan_forward(text, start + 1, _PHONE_CHARS),
        _PHONE_CHARS - _DIGITS,
        start,
    )
    return start, span_end, fewest <= len(_extract_digits(text[start:span_end])) <= 15


def _parse_international_phone(
    text: str, start: int, end: int, floor: int
) -> Candidate:
    """Parse a plus sign followed by 9 to 15 digits, allowing common phone number punctuation."""
    return _parse_phone_digits(text, start, fewest=9)


def _parse_local_phone(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse a phone number of 7 to 15 digits after a keyword or the ``tel:`` scheme."""
    span_start = _find_value_start(text, start, end, _LABEL_SUFFIX_PATTERN)
    return (
        _parse_phone_digits(text, span_start, 7)
        if span_start and text[span_start : span_start + 1] in _PHONE_CHARS
        else None
    )


def _parse_url_credentials(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse the username and optional password between a URL's scheme and host."""
    span_end = _scan_forward(text, end, _USER_INFO_CHARS)
    return (
        (end, span_end, True)
        if span_end > end and text.startswith("@", span_end)
        else None
    )


def _parse_iban(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse the longest run of groups after the keyword with a valid IBAN format and checksum."""
    if not (span_start := _find_value_start(text, start, end, _LABEL_SUFFIX_PATTERN)):
        return None
    groups = text[
        span_start : _scan_groups(text, span_start, _ALPHANUMERIC, " ", most=9)[0]
    ].split()
    while len(iban := "".join(groups)) >= 15:
        if len(iban) <= 34 and iban[:2].isalpha() and iban[2:4].isdigit():
            if (
                int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
                == 1
            ):
                return span_start, span_start + len(" ".join(groups)), True
        groups.pop()
    return None


def _find_labelled_number(text: str, start: int, end: int) -> tuple[int, int] | None:
    if not (span_start := _find_value_start(text, start, end, _LABEL_SUFFIX_PATTERN)):
        return None
    span_end, _ = _scan_groups(text, span_start, _DIGITS, " -")
    return None if text[span_end : span_end + 1] in _LETTERS else (span_start, span_end)


def _parse_account_number(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse an account number of 6 to 20 digits after the keyword."""
    span = _find_labelled_number(text, start, end)
    return span and (*span, 6 <= len(_extract_digits(text[slice(*span)])) <= 20)


def _parse_ssn(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse a nine-digit SSN after the keyword and validate its area, group and serial numbers."""
    if not (span := _find_labelled_number(text, start, end)):
        return None
    ssn_digits = _extract_digits(text[slice(*span)])
    area = ssn_digits[:3]
    group = ssn_digits[3:5]
    serial = ssn_digits[5:]
    is_well_formed = len(ssn_digits) == 9 and all(map(any, (area, group, serial)))
    return *span, is_well_formed and area != [6, 6, 6] and area[0] != 9


def _parse_secret(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse a value assigned to the keyword: at least six characters, and not all letters."""
    if not (span_start := _find_value_start(text, start, end, _ASSIGNMENT_PATTERN)):
        return None
    value = text[span_start : _scan_forward(text, span_start, _SECRET_CHARS)].rstrip(
        "."
    )
    return span_start, span_start + len(value), len(value) >= 6 and not value.isalpha()


def _parse_street_address(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse a house number and up to three capitalized words followed by a street suffix."""
    prefix_match = _STREET_PREFIX_PATTERN.search(text, max(floor, start - 80), start)
    return prefix_match and (
        prefix_match.start(),
        end,
        text[end : end + 1] not in _LETTERS,
    )


class PiiType(NamedTuple):
    """A PII type with its lowercase anchor strings and the parser that expands them."""

    name: str
    anchors: tuple[str, ...]
    expand: Callable[[str, int, int, int], Candidate]


# PII types that are recognized by format alone.
BASE_PII_TYPES = (
    PiiType("email", ("@",), _parse_email),
    PiiType("ip", tuple(f".{digit}" for digit in digits), _parse_ip_address),
    PiiType("card", tuple(digits), _parse_card_number),
    PiiType(
        "phone", tuple(f"+{digit}" for digit in digits), _parse_international_phone
    ),
)

# PII types that require an adjacent URL scheme or keyword.
KEYWORD_PII_TYPES = (
    PiiType("login", ("://",), _parse_url_credentials),
    PiiType(
        "local_phone",
        ("tel", "telephone", "phone", "mobile", "fax"),
        _parse_local_phone,
    ),
    PiiType("iban", ("iban",), _parse_iban),
    PiiType("account", ("account", "acct"), _parse_account_number),
    PiiType("ssn", ("ssn", "social security"), _parse_ssn),
    PiiType(
        "secret",
        ("password", "passwd", "token", "secret", "api_key", "apikey"),
        _parse_secret,
    ),
    PiiType(
        "street",
        (" street", " avenue", " road", " boulevard", " lane", " drive"),
        _parse_street_address,
    ),
)

PII_TYPES = BASE_PII_TYPES + KEYWORD_PII_TYPES
