"""Find personal data in texts: mail and network addresses, cards, phones, bank accounts, identity numbers, birth dates.

Patterns propose spans and checks on their digits confirm them (Luhn for cards, mod 97 for bank accounts).
Every confirmed span has a score, which words nearby raise or lower. Kinds whose form alone proves
little, such as a date, count only where such words make up for it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from salesmart.llm.words import text_slices

LEAST_SCORE = 0.6
# How far from a span its context words may be, in characters, and what each direction is worth.
NEARBY = 40
RAISED, LOWERED = 0.35, 0.3

_DIGITS = re.compile("[0-9]")
_DOTTED = re.compile(r"[0-9][0-9.]{6,}")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_IDENTITY = re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_LOCAL = re.compile(r"\(?0[0-9]{1,4}\)?[\x20/.-]?[0-9](?:[\x20/.-]?[0-9]){5,10}(?![0-9])|\(?[2-9][0-9]{2}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])")
_BIRTH = re.compile(r"(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9](?![0-9-])|[0-3]?[0-9][./][01]?[0-9][./](?:19|20)[0-9]{2}(?![0-9])")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others by Luhn's rule."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod_97(account: str) -> bool:
    """Whether the check digits of an international bank account number are right."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def mails(text: str) -> Iterator[tuple[int, int]]:
    # Each @ is looked at once, so long runs of letters take no longer than others.
    free, at = 0, text.find("@")
    while at >= 0:
        if domain := _DOMAIN.match(text, at + 1):
            start = free + len(text[free:at].rstrip(_MAILBOX))
            if start < at:
                yield start, domain.end()
        free = max(at + 1, domain.end() if domain and start < at else 0)
        at = text.find("@", free)


def addresses(text: str) -> Iterator[tuple[int, int]]:
    for run in _DOTTED.finditer(text):
        for m in _IP.finditer(text, run.start(), run.end()):
            if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
                yield m.span()


def cards(text: str) -> Iterator[tuple[int, int]]:
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = "".join(_DIGITS.findall(m[0]))
            if 14 <= len(digits) <= 19 and luhn(digits):
                yield m.span()


def phones(text: str) -> Iterator[tuple[int, int]]:
    for m in _PHONE.finditer(text):
        if 10 <= len(_DIGITS.findall(m[0])) <= 15:
            yield m.span()


def accounts(text: str) -> Iterator[tuple[int, int]]:
    for m in _IBAN.finditer(text):
        found = m[0]
        # Capital letters that follow the number look like a part of it.
        while len(found) >= 15 and not mod_97(found.replace(" ", "")):
            found = found.rpartition(" ")[0]
        if len(found) >= 15 and not text[m.start() - 1:m.start()].isalnum():
            yield m.start(), m.start() + len(found)


def identities(text: str) -> Iterator[tuple[int, int]]:
    for start, end in alone(_IDENTITY, text):
        area, group, serial = text[start:end].split("-")
        if area not in ("000", "666") and area < "900" and group != "00" and serial != "0000":
            yield start, end


def alone(pattern: re.Pattern[str], text: str) -> Iterator[tuple[int, int]]:
    """Matches that don't continue a number."""
    for m in pattern.finditer(text):
        if not m.start() or text[m.start() - 1] not in "0123456789+-./":
            yield m.span()


class Kind(NamedTuple):
    name: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    score: float  # of a confirmed span without any context
    raised_by: re.Pattern[str]
    lowered_by: re.Pattern[str]


def words(listed: str) -> re.Pattern[str]:
    return re.compile(rf"(?<!\w)(?:{'|'.join(listed.split())})(?!\w)", re.I)


_NUMBERED = words("order invoice tracking isbn part serial version release bestellnummer rechnung commande facture pedido factura")
_PHONED = words("phone telephone tel call fax mobile cell telefon mobil handy anrufen téléphone portable appelez teléfono móvil llame")
# Kinds in the order in which spans with the same start are listed. The first four always count.
KINDS = (
    Kind("email", mails, 0.9, words("mail email e-mail contact write kontakt courriel correo"), words("example")),
    Kind("ip", addresses, 0.7, words("ip address host server login client adresse dirección"), _NUMBERED),
    Kind("card", cards, 0.8, words("card credit visa mastercard amex payment karte kreditkarte carte tarjeta"), _NUMBERED),
    Kind("phone", phones, 0.8, _PHONED, _NUMBERED),
    Kind("iban", accounts, 0.9, words("iban account bank konto compte cuenta"), _NUMBERED),
    Kind("identity", identities, 0.4, words("ssn social security identity tax"), _NUMBERED),
    Kind("local_phone", lambda text: alone(_LOCAL, text), 0.3, _PHONED, _NUMBERED),
    Kind("birth", lambda text: alone(_BIRTH, text), 0.3, words("born birth birthday birthdate dob geboren geburtsdatum née? naissance nacid[oa] nacimiento"), _NUMBERED),
)
BASE_KINDS = tuple(kind.name for kind in KINDS[:4])


def find_personal_data(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """`docs` with spans, an array of (kind, start, end, score), and redacted, the text with <kind> in their place.

    Mail and network addresses, cards and phones with a country code always count; other kinds need `least_score`.
    Places count code points from 0, the end exclusive. Spans come in order of their start, then of their kind as
    listed in KINDS. A null text has no spans and stays null; repeated rows each get their own. Columns of `docs`
    with the names of new ones are replaced.
    """
    docs = docs.drop("spans", "redacted")
    new = StructType.fromDDL("spans array<struct<kind:string,start:bigint,end:bigint,score:double>>, redacted string")
    return docs.mapInArrow(lambda batches: scan_batches(batches, least_score), StructType([*docs.schema, *new]))


def scan_batches(batches: Iterator[pa.RecordBatch], least_score: float) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
    for part in text_slices(batches):
        texts = part.column("text").to_pylist()
        found = [find(text or "", least_score) for text in texts]
        spans = [[{"kind": KINDS[k].name, "start": start, "end": end, "score": score} for start, k, end, score in spans] for spans in found]
        hidden = [redact(text, spans) if spans else text for text, spans in zip(texts, found)]
        yield part.append_column("spans", pa.array(spans, kind)).append_column("redacted", pa.array(hidden, pa.string()))


def find(text: str, least_score: float = LEAST_SCORE) -> list[tuple[int, int, int, float]]:
    """(start, kind's number, end, score) of all personal data, in order."""
    base = [(start, k, end, score(text, start, end, KINDS[k])) for k in range(len(BASE_KINDS)) for start, end in KINDS[k].propose(text)]
    taken = sorted((start, end) for start, _, end, _ in base)
    more = []
    for k in range(len(BASE_KINDS), len(KINDS)):
        for start, end in KINDS[k].propose(text):
            if (sure := score(text, start, end, KINDS[k])) >= least_score:
                more.append((start, k, end, sure))
    return sorted(base + apart(more, taken))


def apart(spans: list[tuple[int, int, int, float]], taken: list[tuple[int, int]]) -> list[tuple[int, int, int, float]]:
    """The spans that share no character with those already `taken`, nor with one before them."""
    out, i, free = [], 0, 0
    for span in sorted(spans):
        while i < len(taken) and taken[i][0] < span[2]:
            free = max(free, taken[i][1])
            i += 1
        if span[0] >= free:
            out.append(span)
            free = span[2]
    return out


def score(text: str, start: int, end: int, kind: Kind) -> float:
    nearby = f"{text[max(0, start - NEARBY):start]} \n {text[end:end + NEARBY]}"
    sure = kind.score + RAISED * bool(kind.raised_by.search(nearby)) - LOWERED * bool(kind.lowered_by.search(nearby))
    return round(min(1.0, max(0.0, sure)), 2)


def redact(text: str, spans: list[tuple[int, int, int, float]]) -> str:
    """The text with each group of overlapping spans replaced by the kind of the first."""
    out, at = [], 0
    for start, k, end, _ in spans:
        if start >= at:
            out += [text[at:start], f"<{KINDS[k].name}>"]
        at = max(at, end)
    return "".join(out) + text[at:]
