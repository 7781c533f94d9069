"""Personal data in texts: patterns propose, checksums confirm, context scores.

Patterns propose spans of several kinds. Where a kind has a checksum (Luhn for
payment cards, mod 97 for bank accounts) a span must pass it. E-mail and IP
addresses, cards and international phone numbers are certain enough to be
always reported. The weaker kinds (bank accounts, national phone and identity
numbers) start from a base score, gain when a word that belongs to them stands
nearby, and are reported from ``REPORT_FROM`` on.

All patterns run in linear time, also over very long runs of one character.
Offsets count code points; a span's end is exclusive.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column

from bestknown.llm.columns import batch_column

CERTAIN = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Not starting inside a run of digits leaves every match as it is and the scan linear.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_DIGIT = re.compile(r"[0-9]")

# Weaker kinds: pattern, base score, and words nearby that raise it to certainty.
_ACCOUNT = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_LOCAL_PHONE = re.compile(r"(?<![0-9+-])(?:\([0-9]{3}\) ?|[0-9]{3}[-. ])[0-9]{3}[-. ][0-9]{4}(?![0-9-])")
_IDENTITY = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
WEAKER = {
    "account": (_ACCOUNT, 0.6, ("iban", "account", "bank", "transfer", "konto", "compte", "cuenta")),
    "local_phone": (_LOCAL_PHONE, 0.3, ("phone", "call", "tel", "mobile", "fax", "telefon", "téléphone", "teléfono")),
    "identity": (_IDENTITY, 0.3, ("ssn", "social security", "identity", "passport", "tax id")),
}
# Characters of an account by country code, from the registry of ISO 13616.
ACCOUNT_CHARS = {c[:2]: int(c[2:]) for c in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 ES24 FI18 FK18 FO18 "
    "FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 "
    "MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 "
    "SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30"
).split()}
# The words nearby count as whole words.
_CONTEXT = {kind: re.compile(rf"\b(?:{'|'.join(words)})\b", re.IGNORECASE) for kind, (_, _, words) in WEAKER.items()}
CONTEXT_CHARS = 60
CONTEXT_GAIN = 0.4
REPORT_FROM = 0.6

RESULT = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn check of payment cards."""
    total = sum(map(int, digits[-1::-2])) + sum(d // 10 + d % 10 for d in (2 * int(c) for c in digits[-2::-2]))
    return total % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an international bank account number leaves 1 modulo 97."""
    own = account.replace(" ", "")
    return 15 <= len(own) <= 34 and int("".join(str(int(c, 36)) for c in own[4:] + own[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost e-mail addresses, found from their at signs."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            end = m.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Bank accounts that pass their checksum.

    The pattern also takes in capital words and numbers that follow an account,
    or starts at a code before it. So a match is cut where the country's length
    is reached; for other countries every end of a group is tried, the last
    first. The search goes on behind an account, or inside a match without one.
    """
    m = _ACCOUNT.search(text)
    while m:
        ends = [m.end(), *(m.start() + i for i in range(len(m[0]) - 1, 0, -1) if m[0][i] == " ")]
        chars = ACCOUNT_CHARS.get(m[0][:2])
        ends = [e for e in ends if e - m.start() - text.count(" ", m.start(), e) == chars] or (ends[:1] if chars else ends)
        end = next((e for e in ends if mod_97(text[m.start() : e])), None)
        if end:
            yield m.start(), end
        m = _ACCOUNT.search(text, end or m.start() + 1)


def certain_spans(text: str) -> list[tuple[str, int, int]]:
    """E-mail and IP addresses, cards and phones, by kind and then start."""
    out = [("email", *s) for s in _emails(text)] if "@" in text else []
    if not _DIGIT.search(text):
        return out
    out += [("ip", m.start(), m.end()) for m in _IP.finditer(text) if all(len(own := p.lstrip("0")) <= 3 and int(own or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            out.append(("card", m.start(), m.end()))
    if "+" in text:
        out += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return out


def weaker_spans(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Spans of the weaker kinds that score high enough and overlap no span found before."""
    out: list[tuple[str, int, int]] = []
    if not _DIGIT.search(text):
        return out
    free = sorted((s, e) for _, s, e in taken)
    for kind, (pattern, score, _) in WEAKER.items():
        for start, end in _accounts(text) if kind == "account" else (m.span() for m in pattern.finditer(text)):
            near = text[max(0, start - CONTEXT_CHARS) : end + CONTEXT_CHARS]
            own = score + CONTEXT_GAIN * bool(_CONTEXT[kind].search(near))
            if own >= REPORT_FROM and not any(s < end and start < e for s, e in free):
                out.append((kind, start, end))
    return out


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """All spans of a text as (kind, start, end), the certain kinds first."""
    certain = certain_spans(text)
    return certain + weaker_spans(text, certain)


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join([f"{k}:{s}:{e}" for k, s, e in spans])


def personal_data(text: Column) -> Column:
    """Struct of ``RESULT``: counts of the certain kinds, a digest of their spans, all spans.

    Spans are written ``kind:start:end`` and joined by commas. NULL and empty
    texts have none.
    """

    def rows(texts: pa.Array) -> pa.Array:
        counts: list[list[int]] = [[] for _ in CERTAIN]
        digests, spans = [], []
        for t in texts:
            certain = certain_spans(own := t.as_py() or "")
            kinds = [k for k, _, _ in certain]
            for column, kind in zip(counts, CERTAIN):
                column.append(kinds.count(kind))
            digests.append(hashlib.sha256(_joined(certain).encode()).hexdigest())
            spans.append(_joined(certain + weaker_spans(own, certain)))
        names = [c.split()[0] for c in RESULT.split(", ")]
        return pa.StructArray.from_arrays([*(pa.array(c, pa.int64()) for c in counts), pa.array(digests, pa.string()), pa.array(spans, pa.string())], names)

    return batch_column(rows, RESULT, text)


def mask(text: str) -> str:
    """The text with every span replaced by its kind in angle brackets.

    Overlapping spans are replaced together, named after the first.
    """
    out, at = [], 0
    for kind, start, end in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def masked(text: Column) -> Column:
    """Texts with personal data masked; NULL stays NULL."""
    return batch_column(lambda texts: pa.array([None if (own := t.as_py()) is None else mask(own) for t in texts], pa.string()), "string", text)
