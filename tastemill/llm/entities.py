"""Detect personally identifiable information (PII) in text: addresses, numbers, secrets and names."""

from collections.abc import Iterator
from ipaddress import IPv6Address
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tastemill.llm import names

# Phone numbers are identified by their trailing digits, which national and international formats share.
PHONE_DIGITS = 9

_MIN_IBAN_LENGTH = 15
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]"

# Labels that precede a secret or phone number, and prefixes of common access tokens.
_SECRET_LABEL = (
    r"(?i:(?:access|api|private|secret)[_-]?key|passw(?:or)?d|pwd|secret|token)"
)
_SECRET_PREFIX = r"AIza|AKIA|gh[pousr]_|glpat-|hf_|sk[-_](?:live_|test_)?|xox[abps]-"
_PHONE_LABEL = r"(?i:(?:fax|t[eé]l)\.?:?|(?:handy|mobile?|móvil|phone|tel[eé]fono?|t[eé]l[eé]phone)[ ]?:)"

# English street suffixes, which follow the street name.
_STREET_SUFFIX = r"Avenue|Ave\.|Boulevard|Blvd\.|Drive|Lane|Road|Rd\.|Street|St\."

# Every pattern starts at a boundary and uses bounded or possessive quantifiers, so a scan takes linear time.
_STRUCTURED_ENTITY_RE = regex.compile(
    rf"""
      {_SECRET_LABEL} ["']? [ ]{{0,3}} [:=] [ ]{{0,3}} (?:
        ["'] (?P<secret> (?=[^\s"']{{0,64}}\d) [^\s"']{{8,}}+ ) ["']
      | ["']? (?P<secret> (?=[\w+/-]{{0,64}}\d) [\w+/-]{{8,}}+ (?:[.!$%*@^~]++[\w+/-]++)*+ )
      )
    | :// [\w.%-]{{0,64}}+ : (?P<secret> (?=[^\s/@]{{0,64}}[A-Za-z0-9]) [^\s/@]{{4,128}}+ ) @
    | (?<![A-Za-z0-9]) (?:
        (?P<email> [\w\pL\pM] [\w\pL\pM.%+-]{{0,63}}+ @ (?:[\w\pL\pM-]{{1,63}}+\.){{1,8}} \pL{{2,24}}+ )
      | (?:{_SECRET_PREFIX}) (?P<secret> (?=[\w-]{{0,64}}\d) [\w-]{{16,}}+ )
      | A[KS]IA (?P<secret> [A-Z0-9]{{16}} )
      | Bearer[ ] (?P<secret> (?=[\w+/-]{{0,64}}\d) [\w+/-]{{16,}}+ (?:\.[\w+/-]++)*+ )
      | (?<![_-]) (?P<secret> eyJ[\w-]{{8,}}+ (?:\.[\w-]{{8,}}+){{2}} )
      | (?<!\d\.) (?P<ipv4> (?:{_OCTET}\.){{3}} {_OCTET} ) (?!\.\d)
      | (?<!\b{_HEX}{{2}}[:-]) (?P<mac> (?:{_HEX}{{2}}[:-]){{5}} {_HEX}{{2}} ) (?![:-]{_HEX})
      | (?<!:) (?P<ipv6> (?:{_HEX}{{1,4}}+::?){{2,7}} {_HEX}{{1,4}}+ )
      | (?P<iban> [A-Z]{{2}}\d\d (?: [A-Z0-9]{{11,30}} | (?:[ ][A-Z0-9]{{4}}){{2,7}} (?:[ ][0-9]{{1,3}})? ) )
      | (?<!\d[.,]) (?P<card> \d{{13,19}} | \d{{4}} (?:[ -]\d{{4}}){{3}} | \d{{4}}[ -]\d{{6}}[ -]\d{{5}} )
      | (?P<ssn> \d{{3}}-\d\d-\d{{4}} )
      | (?P<phone> (?:\+\d{{1,3}}[ .-]?)? (?:\(\d{{3}}\)[ ]?|\d{{3}}[.-]) \d{{3}}[ .-]\d{{4}}
                 | \+\d (?:[ .()-]{{0,2}}\d){{7,13}} )
      | {_PHONE_LABEL} [ ]{{0,3}} (?P<phone> \(?\d (?:[ ./()-]{{0,3}}\d){{6,13}} )
      | (?P<street> [1-9]\d{{0,4}} (?:[ ][A-Z][a-z]{{2,20}}+){{1,3}} ) [ ] (?:{_STREET_SUFFIX})
      ) (?![A-Za-z0-9])
    """.replace(r"\d", "[0-9]").replace(r"[\w", "[A-Za-z0-9_"),
    regex.VERBOSE,
)

# The body of a PEM private key, the only format that spans multiple lines.
_PRIVATE_KEY_MARKER = "PRIVATE KEY-----"
_BASE64 = "[A-Za-z0-9+/]"
_PRIVATE_KEY_RE = regex.compile(
    rf"-----BEGIN [A-Z ]{{0,20}}{_PRIVATE_KEY_MARKER}\s*+({_BASE64}{{8,}}+(?:\r?\n{_BASE64}++)*+)"
)

_NAME = r"(?=[\p{Latin}\p{Cyrillic}\p{Greek}])(?:\p{Lu}['’])?(?:\p{Lu}[\p{Ll}\pM]{1,30}+-?){1,3}(?<!-)(?!\pL)"

# Initials and particles allowed between the parts of a name. These are not replaced.
_INFIX = r"(?: \p{Lu}\.){0,3}(?: (?:da|de|del|di|van|van den|van der|von))?"
_PERSON_NAME_RE = regex.compile(
    r"(?<!\pL)(?:(?P<title>\L<titles>)\.?(?: \L<titles>\.?)*|(?P<name>\L<given>))"
    rf"(?:{_INFIX} (?P<name>{_NAME})){{1,2}}",
    titles=list(names.TITLES),
    given=[name.capitalize() for name in names.GENDERS],
)
_CAPITALIZED_WORD_RE = regex.compile(
    r"(?<![\pL\pM])\p{Lu}[\pL\pM]*+(?:['’-]\p{Lu}[\pL\pM]*+)*"
)

# Prefilters that a line must pass for the patterns above to match. Arrow evaluates these much faster.
_FORMAT_HINT = r"[0-9@]|[:-][A-Fa-f]+[:-]|A[KS]IA"
_NAME_HINT = rf"(?:{'|'.join([*names.TITLES, *map(str.capitalize, names.GENDERS)])})\.?{_INFIX} \p{{Lu}}"
_CANDIDATE_LINE_RE = regex.compile(rf"(?m)^(?=[^\n]*?(?:{_FORMAT_HINT}))[^\n]*")


class Mention(NamedTuple):
    """An entity mention spanning characters ``start`` to ``end``.

    ``value`` is the canonical form shared by all mentions of the entity, regardless of formatting.
    """

    start: int
    end: int
    kind: str
    value: str


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def iban_remainder(iban: str) -> int:
    """Return the ISO 7064 mod-97 checksum of an IBAN, which is 1 if the check digits are valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def find_mentions(texts: pa.Array) -> Iterator[tuple[int, str, list[Mention]]]:
    """Yield ``(index, text, mentions)`` for each text with mentions, which are sorted and non-overlapping."""
    may_have_structured = np.asarray(pc.match_substring_regex(texts, _FORMAT_HINT))
    may_have_names = np.asarray(pc.match_substring_regex(texts, _NAME_HINT))
    for index in np.flatnonzero(may_have_structured | may_have_names).tolist():
        text, mentions = texts[index].as_py(), []
        candidates = (
            list(_find_structured_mentions(text)) if may_have_structured[index] else []
        )
        candidates += _find_person_mentions(text) if may_have_names[index] else []
        for mention in sorted(candidates, key=lambda m: (m.start, -m.end)):
            if not mentions or mention.start >= mentions[-1].end:
                mentions.append(mention)
        if mentions:
            yield index, text, mentions


def _find_structured_mentions(text: str) -> Iterator[Mention]:
    for key_match in (
        _PRIVATE_KEY_RE.finditer(text) if _PRIVATE_KEY_MARKER in text else ()
    ):
        yield Mention(*key_match.span(1), "secret", key_match[1])
    for line in _CANDIDATE_LINE_RE.finditer(text):
        start, stop = line.span()
        while match := _STRUCTURED_ENTITY_RE.search(text, start, stop):
            kind = match.lastgroup
            if mention := _validate_match(kind, match.start(kind), match[kind]):
                yield mention
            # A match that fails validation may overlap a real entity, so resume the search inside it.
            start = mention.end if mention else match.start() + 1


def _validate_match(kind: str, start: int, raw_value: str) -> Mention | None:
    """Return the mention for a match, or None if it is invalid.

    Words after an IBAN can be matched as extra groups, so they are trimmed until the checksum passes.
    """
    while not (value := _canonicalize(kind, raw_value)):
        raw_value = raw_value.rpartition(" ")[0]
        if kind != "iban" or len(raw_value.replace(" ", "")) < _MIN_IBAN_LENGTH:
            return None
    return Mention(start, start + len(raw_value), kind, value)


def _canonicalize(kind: str, raw_value: str) -> str | None:
    """Return the entity's canonical value, or None if it fails validation for its kind."""
    if kind in ("secret", "ipv4", "street"):
        return raw_value
    if kind == "email":
        return raw_value.lower()
    if kind == "ipv6":
        try:
            return IPv6Address(raw_value).compressed
        except ValueError:
            return None
    compact = "".join(filter(str.isalnum, raw_value))
    if kind == "phone":
        return compact[-min(PHONE_DIGITS, len(compact) - 1) :]
    if kind == "mac":
        return None if compact.isdigit() and "-" in raw_value else compact.lower()
    if kind == "iban":
        return compact if iban_remainder(compact) == 1 else None
    # A mistyped card number is still sensitive, so standard 16-digit numbers skip the Luhn check.
    return (
        compact
        if kind != "card"
        or len(compact) == 16
        or compact[0] > "1"
        and passes_luhn(compact)
        else None
    )


def _find_person_mentions(text: str) -> Iterator[Mention]:
    """Find person names introduced by a title or common given name, and yield all their occurrences."""
    kind_by_name = {}
    for match in _PERSON_NAME_RE.finditer(text):
        *given_names, last_name = (name.lower() for name in match.captures("name"))
        default_kind = names.TITLES.get(match["title"], names.SURNAME)
        for name in given_names:
            kind_by_name.setdefault(name, names.GENDERS.get(name, default_kind))
        kind_by_name.setdefault(last_name, names.GENDERS.get(last_name, names.SURNAME))
    for word in _CAPITALIZED_WORD_RE.finditer(text) if kind_by_name else ():
        if (name := word[0].lower()) in kind_by_name and names.get_script(
            name[0]
        ) in names.STYLES:
            yield Mention(*word.span(), kind_by_name[name], name)
