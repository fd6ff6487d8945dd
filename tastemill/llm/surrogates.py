"""Generate keyed surrogates that preserve an entity's kind, script and format."""

import hmac
import string
from ipaddress import IPv6Address
from random import Random

from tastemill.llm import names
from tastemill.llm.entities import iban_remainder, passes_luhn

_NAME_KINDS = (names.FEMALE, names.MALE, names.GIVEN, names.SURNAME)
_ALPHABETS = {
    "LATIN": string.ascii_lowercase,
    "CYRILLIC": "абвгдежзиклмнопрстуфхцчшэюя",
    "GREEK": "αβγδεζηθικλμνξοπρτυφχψω",
}

# IPv4 octet value ranges, keyed by digit count.
_OCTETS = {1: range(1, 10), 2: range(10, 100), 3: range(100, 256)}

# From this attempt on, a format is treated as nearly exhausted, so IPv4 octets may change their digit count.
FALLBACK_ATTEMPT = 21


def generate_surrogate(secret_key: str, kind: str, value: str, attempt: int) -> str:
    """Generate a surrogate for an entity value. The result is deterministic, but unpredictable without the key."""
    seed = names.split_surname(value)[0] if kind == names.SURNAME else value
    rng = Random(
        hmac.digest(
            secret_key.encode(), f"{kind}\0{attempt}\0{seed}".encode(), "sha256"
        )
    )
    if kind in _NAME_KINDS:
        return names.generate_name(kind, value, rng, attempt)
    if kind == "email":
        address, _, tld = value.rpartition(".")
        return f"{_randomize_characters(address, rng)}.{tld}"
    if kind == "ipv4":
        octet_ranges = (
            _OCTETS[len(octet)] if attempt < FALLBACK_ATTEMPT else range(256)
            for octet in value.split(".")
        )
        return ".".join(str(rng.choice(octets)) for octets in octet_ranges)
    if kind == "ipv6":
        groups = (
            _random_hex(len(group), rng) if group.strip("0") else group
            for group in value.split(":")
        )
        return IPv6Address(":".join(groups)).compressed
    if kind == "mac":
        return f"{rng.getrandbits(48):012x}"
    if kind == "street":
        number, *words = value.lower().split()
        surrogate_words = (
            names.generate_name(names.SURNAME, word, rng, attempt).capitalize()
            for word in words
        )
        return " ".join(
            [
                str(rng.randrange(10 ** (len(number) - 1), 10 ** len(number))),
                *surrogate_words,
            ]
        )
    if kind == "card":
        body = value[0] + _randomize_characters(value[1:-1], rng)
        return rng.choice(
            [
                body + digit
                for digit in string.digits
                if passes_luhn(body + digit) == passes_luhn(value)
            ]
        )
    if kind == "iban":
        country = value[:2]
        account = _randomize_characters(value[4:], rng)
        return f"{country}{98 - iban_remainder(f'{country}00{account}'):02d}{account}"
    if kind == "ssn":
        return f"{rng.randrange(1, 666):03d}{rng.randrange(1, 100):02d}{rng.randrange(1, 10_000):04d}"
    if kind == "secret" and not value.isdigit() and set(value) <= set(string.hexdigits):
        digits = _random_hex(len(value), rng)
        return digits.upper() if value.isupper() else digits
    return _randomize_characters(value, rng)


def _random_hex(length: int, rng: Random) -> str:
    return f"{rng.randrange(16 ** (length - 1), 16**length):x}"


def _randomize_characters(value: str, rng: Random) -> str:
    """Replace digits with random digits, and letters with random letters of the same script and case."""

    def randomize(character: str) -> str:
        if character in string.digits:
            return rng.choice(string.digits)
        if not character.isalpha():
            return character
        letter = rng.choice(
            _ALPHABETS.get(names.get_script(character))
            or _same_script_letters(character)
        )
        return letter.upper() if character.isupper() else letter

    return "".join(map(randomize, value))


def _same_script_letters(letter: str) -> list[str]:
    block = map(chr, range(ord(letter) & ~0x7F, (ord(letter) | 0x7F) + 1))
    return [
        char
        for char in block
        if char.isalpha() and names.get_script(char) == names.get_script(letter)
    ]


def match_mention_format(mention: str, kind: str, surrogate: str) -> str:
    """Format the surrogate to match the case, grouping and punctuation of the original mention."""
    if kind in _NAME_KINDS:
        return surrogate.upper() if mention.isupper() else surrogate.capitalize()
    if kind in ("email", "ipv6"):
        if mention.isupper() or len(mention) != len(surrogate):
            return surrogate.upper() if mention.isupper() else surrogate
        return "".join(
            new.upper() if old.isupper() else new
            for old, new in zip(mention, surrogate)
        )
    if kind in ("secret", "ipv4", "street"):
        return surrogate
    new_chars = list(surrogate.upper() if mention.isupper() else surrogate)
    return "".join(
        new_chars.pop() if old.isalnum() and new_chars else old
        for old in reversed(mention)
    )[::-1]
