"""PII span extraction, weak-supervision labeling functions and span features."""

import re
from collections.abc import Iterator
from typing import NamedTuple

FOR, AGAINST, ABSTAIN = 1, -1, 0
CONTEXT_CHARACTERS = 40
CONTEXT_WORDS = 3

# High-confidence PII kinds. The email pattern also consumes runs that are not addresses, and the IP
# pattern only starts where digits start; both keep the search linear without changing the results.
BASE_PATTERNS = {
    "email": re.compile(
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
    ),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}

# Ambiguous PII kinds: loose patterns generate candidates, and the regex labeler uses strict ones.
_AT = r"(?:@| ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_NAME = r"[A-ZÀ-Þ][a-zß-ÿ]{1,20}"
_STREET = r"(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Way)"
LOOSE_PATTERNS = {
    "mailbox": re.compile(rf"(?<![\w.+-])[\w.+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++"),
    "code": re.compile(
        r"(?<![\w-])(?=[\w-]{20})(?=[\w-]*?\d)(?=[\w-]*?[A-Za-z])[\w-]++"
    ),
    "account": re.compile(
        r"(?<!\w)(?:[A-Z]{2}\d\d(?: [A-Z0-9]{4}){3,7}(?: \d{1,3})?|(?:\d{4}[ -]?){3}\d{1,7})(?!\w)"
    ),
    "address": re.compile(rf"(?<![\w.-])\d{{1,5}}(?: {_NAME}){{2,4}}\b"),
    "number": re.compile(r"(?<![\w+(])[+(]?\d(?:[ ().-]{0,2}\d){6,14}(?!\w)"),
    "person": re.compile(rf"[A-ZÀ-Þ](?<!\w\w)[a-zß-ÿ]{{1,20}}+(?: {_NAME}){{1,2}}\b"),
}
STRICT_PATTERNS = {
    "mailbox": re.compile(r".*[^\W\d_]{2}"),
    "code": re.compile(
        r"[0-9a-fA-F]{32,}|[A-Z]{2}\d\d[A-Z0-9]{16,30}|AKIA[A-Z0-9]{16}|[a-z]{2,4}[_-]\w{20,}"
    ),
    "account": re.compile(r"[A-Z].*|(?:\d{4}[ -]?){3}\d{4}"),
    "address": re.compile(rf".* {_STREET}"),
    "number": re.compile(
        r"\+.*|\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}|\d{3}-\d\d-\d{4}"
        r"|(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.|$)){4}"
    ),
    "person": re.compile(r"(?:Mr|Mrs|Ms|Dr|Prof|Dear) .*"),
}
NON_PII_NUMBER_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d.*|\d\d?\.\d\d?\.\d{4}|\d{4} ?- ?\d{4}|\d+\.\d+|\d{1,3}(?: \d{3})+"
)
DIGIT = re.compile("[0-9]")

# Gazetteers of common given names, family names, and words in place and company names.
GIVEN_NAMES = frozenset(
    """alice ana anna carlos carmen charles daniel david elizabeth emma hans james jane jean
    jennifer john jose joseph juan julia laura linda luis maria marie mary michael patricia paul
    peter pierre richard robert sarah sophie susan thomas william""".split()
)
FAMILY_NAMES = frozenset(
    """anderson bernard brown chen davis doe dubois fischer garcia gonzalez johnson jones kim lee
    lopez martin martinez meyer miller müller nguyen patel rodriguez schmidt schneider singh smith
    taylor wang weber williams wilson""".split()
)
PUBLIC_ENTITY_WORDS = frozenset(
    """bank city college company county general inc international island license ltd museum
    national new north park public river saint san south states united university""".split()
)
MAIL_HOSTS = frozenset("aol gmail gmx hotmail icloud mail outlook proton yahoo".split())

# Context words that indicate each PII kind, and context words that indicate non-PII.
POSITIVE_CUES = {
    "mailbox": frozenset("contact email mail mailto write".split()),
    "code": frozenset("apikey bearer iban key passwd password secret token".split()),
    "account": frozenset("account amex card credit debit iban mastercard visa".split()),
    "address": frozenset("address deliver home lives resides ship".split()),
    "number": frozenset(
        "born call cell fax ip mobile passport phone ssn tel telephone".split()
    ),
    "person": frozenset(
        "contact dear dr mr mrs ms name named prof regards signed".split()
    ),
}
NEGATIVE_CUES = frozenset(
    "build checksum commit doi hash invoice isbn md order release serial sha sku version".split()
)


class Span(NamedTuple):
    """A text span with code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class Candidate(NamedTuple):
    """A possible PII span, with the text and context words used by the labelers and classifier."""

    span: Span
    value: str
    before: list[str]
    after: list[str]


def find_base_spans(text: str) -> Iterator[Span]:
    """Yield high-confidence spans: each base pattern's leftmost matches that pass validation."""
    has_digit = DIGIT.search(text)
    for kind, pattern in BASE_PATTERNS.items():
        if "@" in text if kind == "email" else has_digit:
            matches = pattern.finditer(text)
            yield from (Span(kind, *m.span()) for m in matches if _is_valid(kind, m[0]))


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield high-recall candidates by kind, then start offset. Different kinds may overlap."""
    has_digit = DIGIT.search(text)
    may_match = {
        "mailbox": "@" in text or "at]" in text or "at)" in text,
        "person": True,
    }
    for kind, pattern in LOOSE_PATTERNS.items():
        if may_match.get(kind, has_digit):
            for match in pattern.finditer(text):
                start, end = match.span()
                before = _words(text[max(0, start - CONTEXT_CHARACTERS) : start])[
                    -CONTEXT_WORDS:
                ]
                after = _words(text[end : end + CONTEXT_CHARACTERS])[:1]
                yield Candidate(Span(kind, start, end), match[0], before, after)


def strict_format(candidate: Candidate) -> int:
    """Regex labeler: vote PII if the span matches the strict pattern for its kind."""
    return (
        FOR
        if STRICT_PATTERNS[candidate.span.kind].fullmatch(candidate.value)
        else ABSTAIN
    )


def harmless_format(candidate: Candidate) -> int:
    """Regex labeler: vote non-PII if the span is a date, a year range or an amount."""
    return AGAINST if NON_PII_NUMBER_PATTERN.fullmatch(candidate.value) else ABSTAIN


def validated(candidate: Candidate) -> int:
    """Regex labeler: vote PII if the whole span matches a base pattern and passes validation."""
    full_range = (0, len(candidate.value))
    return (
        FOR
        if any(span[1:] == full_range for span in find_base_spans(candidate.value))
        else ABSTAIN
    )


def known_name(candidate: Candidate) -> int:
    """Gazetteer labeler: vote PII if given and family names are both known, non-PII if neither."""
    if candidate.span.kind != "person":
        return ABSTAIN
    words = candidate.value.lower().split()
    n_known = sum(not names.isdisjoint(words) for names in (GIVEN_NAMES, FAMILY_NAMES))
    return (AGAINST, ABSTAIN, FOR)[n_known]


def known_entity(candidate: Candidate) -> int:
    """Gazetteer labeler: vote PII for email providers, non-PII for places and organisations."""
    words = _words(candidate.value)
    if candidate.span.kind == "mailbox":
        return ABSTAIN if MAIL_HOSTS.isdisjoint(words) else FOR
    is_public = candidate.span.kind == "person" and not PUBLIC_ENTITY_WORDS.isdisjoint(
        words
    )
    return AGAINST if is_public else ABSTAIN


def personal_context(candidate: Candidate) -> int:
    """Context labeler: vote PII if a preceding word is a positive cue for the span's kind."""
    return (
        ABSTAIN
        if POSITIVE_CUES[candidate.span.kind].isdisjoint(candidate.before)
        else FOR
    )


def impersonal_context(candidate: Candidate) -> int:
    """Context labeler: vote non-PII if a preceding word is a negative cue."""
    return ABSTAIN if NEGATIVE_CUES.isdisjoint(candidate.before) else AGAINST


LABELERS = (
    strict_format,
    harmless_format,
    validated,
    known_name,
    known_entity,
    personal_context,
    impersonal_context,
)


def votes(candidate: Candidate) -> list[int]:
    """Return each labeler's vote on the candidate."""
    return [labeler(candidate) for labeler in LABELERS]


def traits(candidate: Candidate) -> list[str]:
    """Extract shape and context features so the classifier can generalise beyond the labelers."""
    kind, value = candidate.span.kind, candidate.value
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"\d", "9", value))
    return [
        f"{kind} shape {shape[:CONTEXT_CHARACTERS]}",
        f"{kind} length {len(value).bit_length()}",
        *(f"{kind} follows {word}" for word in candidate.before),
        *(f"{kind} precedes {word}" for word in candidate.after),
    ]


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", text.lower())


def _is_valid(kind: str, value: str) -> bool:
    if kind == "email":
        return "@" in value
    if kind == "ip":
        octets = (octet.lstrip("0") or "0" for octet in value.split("."))
        return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    digits = DIGIT.findall(value)
    if kind == "phone":
        return 8 <= len(digits) <= 15
    return 16 <= len(digits) <= 19 and _passes_luhn(digits)


def _passes_luhn(digits: list[str]) -> bool:
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(number, 10)) for number in weighted) % 10 == 0
