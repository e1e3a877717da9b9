"""Validators that filter false positive matches for card numbers, IPs and phone numbers."""

from __future__ import annotations

import re
from contextlib import suppress
from ipaddress import ip_address
from itertools import accumulate

_SHORTEST_CARD, _LONGEST_CARD = 13, 19
# Length of a local phone number. ID and account numbers are longer.
_MIN_NUMBER_DIGITS = 7

_DIGIT_GROUP = re.compile(r"\d+")
_ADDRESS_CHARACTERS = re.compile(r"[0-9A-Fa-f:.]+")


def passes_luhn(digits: str) -> bool:
    """Check whether ``digits`` ends in a valid Luhn check digit."""
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def holds_card(text: str) -> bool:
    """Check whether any consecutive digit groups in ``text`` form a valid card number."""
    groups = _DIGIT_GROUP.findall(text)
    return any(
        _SHORTEST_CARD <= len(digits) <= _LONGEST_CARD and passes_luhn(digits)
        for start in range(len(groups))
        for digits in accumulate(groups[start : start + _LONGEST_CARD])
    )


def holds_ip(text: str) -> bool:
    """Check whether ``text`` contains a valid IPv4 or IPv6 address."""
    for candidate in _ADDRESS_CHARACTERS.findall(text):
        with suppress(ValueError):
            ip_address(candidate.strip("."))
            return True
    return False


def holds_number(text: str) -> bool:
    """Check whether ``text`` contains enough digits to be a personal identifier."""
    return sum(map(str.isdecimal, text)) >= _MIN_NUMBER_DIGITS
