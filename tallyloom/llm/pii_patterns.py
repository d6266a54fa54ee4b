"""Detect email addresses, IP addresses, card numbers and phone numbers with regexes and validators.

For each kind, matches are leftmost and non-overlapping. A match that fails validation is dropped
without trying a shorter one. All scans take linear time, even on long runs of letters or digits.
"""

import re
from collections.abc import Iterator
from string import ascii_letters, digits

from tallyloom.llm.pii_tagger import Span

PATTERN_KINDS = ["email", "ip", "card", "phone"]

MAILBOX_CHARACTERS = ascii_letters + digits + "._%+-"
MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
IP_ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_pattern_spans(text: str) -> list[Span]:
    """Return all validated matches, sorted by start offset and then in ``PATTERN_KINDS`` order."""
    spans = list(_find_emails(text))
    if any(digit in text for digit in digits):
        for kind, pattern, is_valid in (
            ("ip", IP_ADDRESS, _is_ip),
            ("card", CARD_NUMBER, _is_card),
            ("phone", PHONE_NUMBER, _is_phone),
        ):
            spans += [
                Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
            ]
    return sorted(spans, key=lambda span: span.start)


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain and extend left over the local part, without overlapping earlier emails."""
    min_start = 0
    for domain in MAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Return whether the match has 12 to 19 digits and a valid Luhn checksum."""
    card_digits = [
        int(character) for character in reversed(match) if character.isdigit()
    ]
    doubled = (sum(divmod(2 * digit, 10)) for digit in card_digits[1::2])
    return (
        12 <= len(card_digits) <= 19
        and (sum(card_digits[::2]) + sum(doubled)) % 10 == 0
    )


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15
