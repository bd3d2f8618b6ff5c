"""Weak-supervision labeling functions for candidate spans, based on format, word lists and context.

Each votes 1 for PII, -1 for non-PII, or 0 to abstain. The weight of each function is learned.
"""

from __future__ import annotations

import re
import unicodedata

from vigia.llm.span_candidates import (
    KEY_PREFIXES,
    TITLES,
    Candidate,
    extract_digits,
    is_card,
    is_ip,
    is_phone,
)

# The typical format of each PII kind.
_TYPICAL_PATTERNS = {
    "email": r".+(?:\.|[\])] ?)[A-Za-z]{2,12}",
    "ip": r"(?:(?:0|[1-9][0-9]{0,2})\.){3}[1-9][0-9]{0,2}",
    "card": r"[2-6][0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}",
    "phone": r"\+.+|\([0-9]{2,3}\) ?[0-9]{3,4}[ .-][0-9]{4}|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}",
    "secret": r"(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])[^\s_-]{8,}",
    "bank_account": r"[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{1,4})+",
    "national_id": r"[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{4}[0-9]{6}[HM][A-Z]{5}[A-Z0-9][0-9]",
    "address": r".+",
}
# A repeated character or word, a sequence of years, a UUID, or a loopback, broadcast or netmask IP.
_NON_PII_PATTERN = (
    r"\W*(\w)(?:\W*\1)*\W*|(\w+)(?: \2)+|(?:(?:19|20)[0-9]{2}\W){2,}(?:19|20)[0-9]{2}"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|(?:127|255)(?:\.[0-9]+){3}"
)

# Common given names and surnames, without accents.
_GIVEN_NAMES = frozenset(
    """alejandro ana andrea anna antonio barbara carlos carmen charles claire daniel david diego
    elena elizabeth emily emma fernando francisco francois gabriela guadalupe hans isabel james
    jane javier jean jennifer jesus john jorge jose joseph juan julia karen klaus laura linda lucia
    luis manuel margaret maria marie mary michael miguel monika nathalie pablo patricia paul pedro
    peter pierre richard robert rosa sabine sarah sofia sophie stefan susan thomas ursula william
    wolfgang""".split()
)
_SURNAMES = frozenset(
    """anderson becker bernard brown cruz davis diaz dubois durand fernandez fischer flores garcia
    gomez gonzalez gutierrez hernandez hoffmann jackson jimenez johnson jones lefebvre leroy lopez
    martin martinez meyer miller moore morales moreau muller ortiz perez ramirez reyes rivera
    rodriguez ruiz sanchez schmidt schneider smith taylor thompson torres vazquez wagner weber
    williams wilson""".split()
)
# Words indicating that a capitalised phrase names an organisation, place or other non-person entity.
_NON_PERSON_WORDS = frozenset(
    """act agency airport association avenida avenue banco bank calle city college company
    corporation council department foundation group hospital hotel inc institute instituto lake
    licence license ltd ministry museum national public republic river road saint san santa school
    states street the united universidad university version""".split()
)
# Common top-level domains of email addresses.
_EMAIL_TLDS = frozenset("com de edu es fr gov io mx net org uk".split())

# Keywords that typically precede each PII kind, in English, Spanish, French and German.
_CONTEXT_KEYWORDS = {
    "email": "contact correo courriel email escribe mail write",
    "ip": "client from host ip login",
    "card": "amex card carte credit credito debit karte mastercard tarjeta visa",
    "phone": "call cel cell celular fax llama mobile phone tel telefon telefono telephone whatsapp",
    "secret": "apikey bearer clave contrasena key passwd password passwort pwd secret token",
    "bank_account": "account clabe compte cuenta iban konto",
    "national_id": "curp dni nss pasaporte passport rfc security ssn",
    "birth_date": "birth birthday born dob geboren nacida nacido nacimiento nacio naissance",
    "address": "address adresse direccion domicilio lives vive",
    "name": "atentamente cliente customer dear llamo name named nombre patient signed sincerely",
}
# Keywords that typically precede a non-personal number or code.
_NEGATIVE_KEYWORDS = frozenset(
    """build checksum commit digest factura folio hash invoice isbn md5 order pedido release
    section serial sha1 sha256 sku ticket tracking version""".split()
)


def plain_words(text: str) -> list[str]:
    """Split `text` into lowercase alphanumeric tokens with accents removed."""
    decomposed = unicodedata.normalize("NFD", text.lower())
    return re.findall(r"[^\W_]+", re.sub(r"[\u0300-\u036f]", "", decomposed))


def usual_form(span: Candidate) -> int:
    """Vote PII if the span matches the typical format for its kind."""
    return int(
        span.kind in _TYPICAL_PATTERNS
        and bool(re.fullmatch(_TYPICAL_PATTERNS[span.kind], span.text))
    )


def harmless_form(span: Candidate) -> int:
    """Vote non-PII for placeholders and other common false positives."""
    return -bool(re.fullmatch(_NON_PII_PATTERN, span.text))


def check_digits(span: Candidate) -> int:
    """Vote PII if the digits pass validation and non-PII if they fail; abstain if none applies."""
    validators = {"ip": is_ip, "card": is_card}
    if span.text.startswith("+"):
        validators["phone"] = is_phone
    if len(span.text) > 12:
        validators["bank_account"] = _is_valid_bank_account
    return (
        0
        if span.kind not in validators
        else 1 if validators[span.kind](span.text) else -1
    )


def given_name(span: Candidate) -> int:
    """Vote PII if a name has a known given name and ends in a plausible surname."""
    words = plain_words(span.text) if span.kind == "name" else []
    return int(
        not _GIVEN_NAMES.isdisjoint(words[:-1]) and words[-1] not in _NON_PERSON_WORDS
    )


def surname(span: Candidate) -> int:
    """Vote PII if a name ends in a known surname."""
    return int(
        span.kind == "name" and not _SURNAMES.isdisjoint(plain_words(span.text)[-1:])
    )


def thing_name(span: Candidate) -> int:
    """Vote non-PII if a name refers to an organisation, a place or a published work."""
    return -(
        span.kind == "name" and not _NON_PERSON_WORDS.isdisjoint(plain_words(span.text))
    )


def known_issuer(span: Candidate) -> int:
    """Vote PII for an email with a common TLD, or a secret with a well-known key prefix."""
    if span.kind == "email":
        return int(not _EMAIL_TLDS.isdisjoint(plain_words(span.text)[-1:]))
    return int(span.kind == "secret" and bool(re.match(KEY_PREFIXES, span.text)))


def cue(span: Candidate) -> int:
    """Vote PII if any of the three preceding words is a context keyword for the span's kind."""
    return int(
        not set(_CONTEXT_KEYWORDS[span.kind].split()).isdisjoint(
            plain_words(span.before)[-3:]
        )
    )


def introduced(span: Candidate) -> int:
    """Vote PII for a name after an honorific, or a quoted secret after an assignment."""
    prefix_pattern = {"name": rf"\b(?:{TITLES})\.? $", "secret": r"[:=] ?[\"']$"}.get(
        span.kind
    )
    return int(bool(prefix_pattern and re.search(prefix_pattern, span.before)))


def counter_cue(span: Candidate) -> int:
    """Vote non-PII if either of the two preceding words is a negative keyword."""
    return -(not _NEGATIVE_KEYWORDS.isdisjoint(plain_words(span.before)[-2:]))


LABELERS = (
    *(usual_form, harmless_form, check_digits),
    *(given_name, surname, thing_name, known_issuer),
    *(cue, introduced, counter_cue),
)


def _is_valid_bank_account(text: str) -> bool:
    """Validate the checksum as a Mexican CLABE if `text` is all digits, otherwise as an IBAN."""
    if text == extract_digits(text):
        return (
            sum(int(digit) * (3, 7, 1)[i % 3] for i, digit in enumerate(text)) % 10 == 0
        )
    iban = text.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
