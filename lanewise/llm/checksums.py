"""Checksum and format validators that filter false positives from identifier pattern matches."""

from __future__ import annotations

import ipaddress
from itertools import cycle

# Spanish DNI check letters, indexed by the number modulo 23.
_DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if "0" <= char <= "9"]


def passes_luhn(value: str) -> bool:
    """Validate the Luhn checksum: with every second digit from the right doubled, the digit sum is divisible by 10."""
    products = (
        digit * factor
        for digit, factor in zip(reversed(extract_digits(value)), cycle((1, 2)))
    )
    return sum(sum(divmod(product, 10)) for product in products) % 10 == 0


def is_card(value: str) -> bool:
    return 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value)


def is_phone(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15


def is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6(value: str) -> bool:
    """Check for a valid IPv6 address with at least three groups, which excludes times and ``a::b`` in source code."""
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return sum(map(bool, value.split(":"))) >= 3


def is_iban(value: str) -> bool:
    """Validate an IBAN's length and ISO 7064 mod 97-10 checksum.

    With the first four characters moved to the end, the number modulo 97 must equal 1.
    """
    compact = value.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def is_french_nir(value: str) -> bool:
    """Check that the 13-digit number plus its two-digit checksum is a multiple of 97."""
    number, checksum = divmod(int(value.replace(" ", "")), 100)
    return checksum == 97 - number % 97


def is_spanish_dni(value: str) -> bool:
    return _DNI_LETTERS[int(value[:8]) % 23] == value[-1]


def is_nhs_number(value: str) -> bool:
    """Check that the sum of the digits, weighted from 10 down to 1, is divisible by 11."""
    return (
        sum(digit * (10 - i) for i, digit in enumerate(extract_digits(value))) % 11 == 0
    )


def is_us_ssn(value: str) -> bool:
    """Reject area, group and serial numbers that are never issued. SSNs have no check digit."""
    area, group, serial = (int(part) for part in value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0
