"""Personal data in texts: anchors found in one scan, expanded by parsers for what stands around them.

An Aho-Corasick automaton finds all anchors of a text together: at-signs, plus
signs, digits, address schemes and words that announce an account or a phone
number. For each anchor a parser looks at its surroundings only, finds where the
address or number begins and ends, and checks it (ranges, lengths, check digits).

Plain finds are the e-mail addresses, IPv4 addresses, card and phone numbers that
their patterns define. Wider finds come on top: e-mail addresses with accented
letters, IPv6 hosts, logins inside addresses, bank accounts, and phone numbers
without a country code after a cue.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shopgrid.llm.tables import prepare
from shopgrid.llm.words import text_slices

#: Kinds of finds, in the order in which those with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "account", "login")
PLAIN = KINDS[:4]

#: Words before an account number or a phone number.
ACCOUNT_CUES = ("account", "acct", "konto", "compte", "cuenta")
PHONE_CUES = ("tel:", "phone", "telefon", "téléphone", "teléfono")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Letters of alphabets that put spaces between words may belong to an address; those of other scripts end it.
_WIDE_DOMAIN = re.compile(r"[A-Za-z0-9À-ӿ-]+(?:\.[A-Za-z0-9À-ӿ-]+)+")
_IP = re.compile(r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_DIGITS = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_NUMBER_AFTER_CUE = re.compile(r"(?: ?(?:no|nr|number|nummer|numéro|número)\b\.?)? ?[:#] ?([0-9](?:[ -]?[0-9]){5,17})(?![0-9])", re.IGNORECASE)
_PHONE_AFTER_CUE = re.compile(r"[:.]? ?(\(?0[0-9][ ()/0-9-]{4,18}[0-9])(?![0-9])")
_LOGIN = re.compile(r"([^\s/@:?#]+:[^\s/@?#]+)@")
_IPV6_HOST = re.compile(r"(?:[^\s/@?#]+@)?\[([0-9A-Fa-f:.]+)\]")

Span = tuple[int, int, int]  # start, place in KINDS, end


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def iban_end(text: str) -> int:
    """Length of the bank account number that text begins with, 0 if its check digits are wrong.

    A capitalised word that follows may look like the last group, so groups are given up from the end.
    """
    while len(compact := text.replace(" ", "")) >= 15:
        if len(compact) <= 34 and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1:
            return len(text)
        if " " not in text:
            break
        text = text.rpartition(" ")[0]
    return 0


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    """The automaton of all anchors; each gives its length and what to look for."""
    found = ahocorasick.Automaton()
    for word, kind in [("@", "at"), ("+", "plus"), ("://", "scheme"), *((str(d), "digit") for d in range(10))]:
        found.add_word(word, (len(word), kind))
    for cues, kind in ((ACCOUNT_CUES, "account"), (PHONE_CUES, "phone")):
        for cue in cues:
            for spelt in (cue, cue.capitalize(), cue.upper()):
                found.add_word(spelt, (len(spelt), kind))
    found.make_automaton()
    return found


def personal_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Plain finds and wider finds of a text, each by start and kind.

    Finds of one kind that belong to the plain ones never overlap: each begins
    after the last candidate of its kind, valid or not.
    """
    plain, wider = [], set()
    free = dict.fromkeys(("email", "wide", "ip", "card"), 0)

    def local_start(at: int, lowest: int, wide: bool) -> int:
        while at > lowest and (text[at - 1] in _LOCAL or wide and "À" <= text[at - 1] <= "ӿ"):
            at -= 1
        return at

    for last, (length, kind) in anchors().iter(text):
        at, after = last - length + 1, last + 1
        if kind == "digit":
            if at >= free["card"]:
                free["card"] = end = _CARD.match(text, at).end()
                if end - at >= 14:
                    digits = text[at:end].replace(" ", "").replace("-", "")
                    if 14 <= len(digits) <= 19 and luhn(digits):
                        plain.append((at, 2, end))
                if at >= 2 and end - at >= 2 and text[at - 2].isupper() and (found := _IBAN.match(text, at - 2)) and not text[at - 3:at - 2].isalnum():
                    if size := iban_end(found[0]):
                        wider.add((at - 2, 4, at - 2 + size))
            if at >= free["ip"]:
                found = _IP.match(text, at)
                free["ip"] = (found or _DIGITS.match(text, at)).end()
                parts = [part.lstrip("0") or "0" for part in found[0].split(".")] if found else []
                if found and all(len(part) <= 3 and int(part) <= 255 for part in parts):
                    plain.append((at, 1, found.end()))
        elif kind == "at":
            begin, found = local_start(at, free["email"], False), _DOMAIN.match(text, after)
            if begin < at and found:
                plain.append((begin, 0, found.end()))
                free["email"] = found.end()
            begin, found = local_start(at, free["wide"], True), _WIDE_DOMAIN.match(text, after)
            if begin < at and found:
                wider.add((begin, 0, found.end()))
                free["wide"] = found.end()
        elif kind == "plus":
            found = _PHONE.match(text, at)
            if found and 10 <= sum(map(str.isdigit, found[0])) <= 15:
                plain.append((at, 3, found.end()))
        elif kind == "scheme":
            if found := _LOGIN.match(text, after):
                wider.add((after, 5, found.end(1)))
            if found := _IPV6_HOST.match(text, after):
                try:
                    ipaddress.IPv6Address(found[1])
                except ValueError:
                    continue
                wider.add((found.start(1), 1, found.end(1)))
        elif kind == "account":
            if found := _NUMBER_AFTER_CUE.match(text, after):
                wider.add((found.start(1), 4, found.end(1)))
        elif found := _PHONE_AFTER_CUE.match(text, after):
            if 7 <= sum(map(str.isdigit, found[1])) <= 15:
                wider.add((found.start(1), 3, found.end(1)))
    return sorted(plain), sorted(wider.difference(plain))


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            rows = []
            for text in part.column("text"):
                plain, wider = personal_spans(text.as_py() or "")
                counts = [sum(kind == k for _, kind, _ in plain) for k in range(len(PLAIN))]
                rows.append((*counts, hashlib.sha256(written(plain).encode()).hexdigest(), written(sorted(plain + wider))))
            columns = dict(zip(("n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"), map(list, zip(*rows))))
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), **columns})


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every row's whole text.

    The counts and base_sha256, a digest of their places, are those of the plain
    finds; spans lists plain and wider finds as ``kind:start:end`` in characters,
    end exclusive. A null or empty text has none. Only doc_id and text are read,
    and repeated rows stay.
    """
    prepare(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        _found, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def documents_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """E-mail and network addresses, card, phone and account numbers in all documents."""
    return find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
