"""Regex-based detection of PII that can be identified by its format alone."""

import re
from collections.abc import Iterator


def _is_ip(found: bytes) -> bool:
    octets = (octet.lstrip(b"0") for octet in found.split(b"."))
    return all((len(octet), octet) <= (3, b"255") for octet in octets)


def _is_card(found: bytes) -> bool:
    """Return whether the match has 13 to 19 digits and passes the Luhn check."""
    digits = [byte - ord("0") for byte in reversed(_extract_digits(found))]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


def _is_phone(found: bytes) -> bool:
    return 9 <= len(_extract_digits(found)) <= 15


def _extract_digits(found: bytes) -> bytes:
    return re.sub(rb"[^0-9]+", b"", found)


# A match is accepted only if group 1 matched. That group is optional where a long run of leading
# characters would otherwise be rescanned from every position, taking quadratic time.
_PATTERNS = {
    "email": (b"@", rb"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?", bool),
    "ip": (b".", rb"[0-9]+((?:\.[0-9]+){3})?", _is_ip),
    "card": (b"", rb"[0-9]((?:[\x20-]?[0-9])+)", _is_card),
    "phone": (b"+", rb"\+([0-9][\x20().0-9-]+[0-9])", _is_phone),
}

PATTERN_KINDS = tuple(_PATTERNS)


def find_pattern_spans(text: bytes) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start byte, end byte) for each pattern's valid leftmost non-overlapping matches."""
    for kind, (required_substring, pattern, is_valid) in _PATTERNS.items():
        if required_substring in text:
            for match in re.finditer(pattern, text):
                if match[1] and is_valid(match[0]):
                    yield kind, *match.span()
