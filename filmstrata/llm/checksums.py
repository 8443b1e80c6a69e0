"""Checksum and range validators that filter out false positives among pattern-matched identifiers."""

import ipaddress


def is_card_number(number: str) -> bool:
    """Return whether the number has 12 to 19 digits and passes the Luhn check."""
    digits = [int(character) for character in reversed(number) if character.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def is_iban(account: str) -> bool:
    """Return whether the account has 15 to 34 characters, ignoring spaces, and passes the ISO 13616 mod-97 check."""
    normalized = account.replace(" ", "")
    digits = "".join(
        str(int(character, 36)) for character in normalized[4:] + normalized[:4]
    )
    return 15 <= len(normalized) <= 34 and int(digits) % 97 == 1


def is_ip_address(address: str) -> bool:
    """Return whether every IPv4 octet is at most 255, allowing any number of leading zeros."""
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all(len(octet) <= 3 and int(octet or "0") <= 255 for octet in octets)


def is_ipv6_address(address: str) -> bool:
    """Return whether the address is valid IPv6, in full or compressed (``::``) notation."""
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return False
    return True


def is_phone_number(number: str) -> bool:
    """Return whether the number has 9 to 15 digits."""
    return 9 <= sum(map(str.isdigit, number)) <= 15


def is_social_security_number(number: str) -> bool:
    """Return whether the area, group and serial numbers are in the valid ranges for a US SSN."""
    area, group, serial = map(int, number.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0
