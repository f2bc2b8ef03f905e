"""PII kind definitions: candidate patterns, validators and labeling rules."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass


@dataclass(frozen=True)
class PiiKind:
    """Detection and labeling rules for one kind of PII.

    ``pattern`` extracts candidate spans from texts that match ``trigger``, a much cheaper prefilter. If the
    pattern has a group named ``ahead``, the span extends to its end, so a lookahead can yield overlapping spans.
    Matches that fail ``check`` are dropped. Valid matches of a ``base`` kind are PII regardless of the votes.

    The regex labeler votes for spans matching ``typical`` and against those matching ``doubtful``. The gazetteer
    labeler looks up the substring captured by ``entry`` in ``known`` (positive) and ``common`` (negative). The
    context labeler votes for spans preceded by one of the ``cues``.
    """

    name: str
    pattern: str
    trigger: str
    typical: str
    cues: tuple[str, ...]
    doubtful: str = r"^\W*(\w)(?:\W|\1)*+$"
    entry: str = "^(.*)$"
    known: tuple[str, ...] = ()
    common: tuple[str, ...] = ()
    check: Callable[[str], bool] | None = None
    base: bool = False


def _extract_digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


def _has_valid_octets(match: str) -> bool:
    return all(
        len(octet) <= 3 and int(octet or 0) <= 255
        for octet in (part.lstrip("0") for part in match.split("."))
    )


def _passes_luhn(match: str) -> bool:
    digits = _extract_digits(match)
    weighted_digits = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return (
        16 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0
    )


def _has_phone_length(match: str) -> bool:
    return 8 <= len(_extract_digits(match)) <= 15


def _passes_mod_97(match: str) -> bool:
    iban = match.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


# Context keywords indicating that the code or number after them is a non-personal identifier.
NEGATIVE_CUES = (
    "version",
    "build",
    "commit",
    "sha",
    "checksum",
    "hash",
    "isbn",
    "order",
    "invoice",
    "serial",
    "sku",
    "tracking",
)

# Common given names.
_GIVEN_NAMES = (
    "ahmed",
    "aisha",
    "alice",
    "amanda",
    "ana",
    "andreas",
    "andrew",
    "anna",
    "antonio",
    "barbara",
    "bob",
    "brian",
    "carlos",
    "carmen",
    "charles",
    "claire",
    "daniel",
    "david",
    "elena",
    "elizabeth",
    "emily",
    "emma",
    "fatima",
    "george",
    "hannah",
    "hans",
    "isabel",
    "ivan",
    "james",
    "jane",
    "javier",
    "jean",
    "jennifer",
    "jessica",
    "john",
    "josé",
    "joseph",
    "juan",
    "julia",
    "karen",
    "kevin",
    "klaus",
    "laura",
    "linda",
    "lisa",
    "lucas",
    "luis",
    "maria",
    "marie",
    "mark",
    "mary",
    "matthew",
    "michael",
    "miguel",
    "mohammed",
    "nancy",
    "olga",
    "olivia",
    "omar",
    "patricia",
    "paul",
    "pedro",
    "peter",
    "pierre",
    "priya",
    "richard",
    "robert",
    "sarah",
    "sophie",
    "stefan",
    "steven",
    "susan",
    "thomas",
    "william",
    "yuki",
)
_TITLES = (
    "mr",
    "mrs",
    "ms",
    "miss",
    "dr",
    "prof",
    "herr",
    "frau",
    "madame",
    "monsieur",
    "señor",
    "señora",
    "dear",
)

# Words that are often capitalised but are not personal names.
_NAME_STOPWORDS = (
    "a",
    "an",
    "and",
    "at",
    "by",
    "call",
    "contact",
    "for",
    "from",
    "general",
    "in",
    "new",
    "north",
    "of",
    "on",
    "public",
    "south",
    "the",
    "this",
    "to",
    "united",
    "with",
)
_STREET_TYPES = (
    "street",
    "st",
    "avenue",
    "ave",
    "road",
    "rd",
    "boulevard",
    "blvd",
    "lane",
    "drive",
    "court",
    "way",
)
_PHONE_CUES = ("phone", "tel", "telephone", "telefon", "call", "mobile", "cell", "fax")

# The email and ip lookbehinds do not affect the matches; they avoid retrying a long run at every start position.
PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger="@",
        typical=r"\.[A-Za-z]{2,}$",
        entry=r"\.([^.]+)$",
        known=("com", "org", "net", "edu", "gov", "io", "de", "es", "fr", "uk"),
        cues=("email", "mail", "mailto", "contact", "write"),
        base=True,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        trigger=r"[0-9]\.[0-9]+\.[0-9]",
        typical=r"^[1-9][0-9]{1,2}\.",
        common=("0.0.0.0", "127.0.0.1", "255.255.255.0", "255.255.255.255"),
        cues=("ip", "host", "address", "client", "server"),
        check=_has_valid_octets,
        base=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        trigger=r"(?:[0-9][ -]?){16}",
        typical=r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
        entry="^(.)",
        known=("3", "4", "5", "6"),
        cues=("card", "visa", "mastercard", "credit", "debit"),
        check=_passes_luhn,
        base=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        trigger=r"\+[0-9]",
        typical=r"^\+[1-9][0-9]{0,2}[ (.-]",
        cues=_PHONE_CUES,
        check=_has_phone_length,
        base=True,
    ),
    PiiKind(
        "local_phone",
        r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ ./-]?)[0-9]{3,4}[ .-]?[0-9]{4}(?![\w-])",
        trigger=r"[0-9]{3}[ .-]?[0-9]{4}",
        typical=r"^(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}$",
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "spelled_email",
        r"(?i)(?<![\w.+-])[\w.+-]++(?: at | ?[\[(]at[\])] ?)[\w-]++(?:(?: dot | ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        trigger=r"(?i)[\[(]at[\])]| dot ",
        typical=r"(?i)[\[(]at[\])]",
        entry=r"(?i)(?:dot\W+|\.)(\w+)$",
        known=("com", "org", "net", "edu", "gov"),
        cues=("email", "mail", "contact", "write"),
    ),
    PiiKind(
        "national_id",
        r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])",
        trigger=r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}",
        typical="-",
        doubtful="^(?:000|666)|0000$",
        cues=("ssn", "social", "security", "taxpayer", "passport"),
    ),
    PiiKind(
        "bank_account",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        trigger=r"[A-Z]{2}[0-9]{2}",
        typical=r"^.{15,}$",
        entry="^(..)",
        known=(
            "at",
            "be",
            "ch",
            "de",
            "es",
            "fr",
            "gb",
            "ie",
            "it",
            "nl",
            "pl",
            "pt",
            "se",
        ),
        cues=("iban", "account", "konto", "compte", "cuenta"),
        check=_passes_mod_97,
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+",
        trigger=r"[0-9][A-Za-z0-9_-]{9}|[A-Za-z0-9_-]{9}[0-9]",
        typical=r"^(?:AKIA[A-Z0-9]{16}|[a-z]{2,4}[_-](?:[a-z]{4}[_-])?[A-Za-z0-9]{20,})$",
        doubtful=r"^[a-z0-9]{1,12}(?:[_-][a-z0-9]{1,12}){3,}+$",
        entry="^([A-Za-z]{2,4})",
        known=("akia", "aiza", "gho", "ghp", "sk", "xoxb", "xoxp"),
        cues=("token", "key", "secret", "password", "passwd", "bearer", "apikey"),
    ),
    PiiKind(
        "address",
        r"\b[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}",
        trigger=r"[0-9] \p{Lu}",
        typical=r" (?:Street|Avenue|Road|Boulevard)\b",
        entry=r"(\S+)$",
        known=_STREET_TYPES,
        cues=("address", "lives", "live", "resides", "ship", "deliver"),
    ),
    PiiKind(
        "name",
        r"\p{Lu}(?<!\w.)\p{Ll}++(?= (?P<ahead>\p{Lu}\p{Ll}++)\b)",
        trigger=r"\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}",
        typical=r"(?:sson|ski|ska|vich|ova)$",
        doubtful=r"^(\S+) \1$",
        entry=r"^(\S+)",
        known=_GIVEN_NAMES,
        common=(*_NAME_STOPWORDS, *_TITLES),
        cues=(*_TITLES, "name", "named", "signed", "sincerely", "regards"),
    ),
)
