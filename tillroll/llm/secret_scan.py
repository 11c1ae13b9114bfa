"""Finding credentials in texts: keyword automaton, anchored expressions, checksums.

One Aho-Corasick pass over a text finds the places where a credential could
begin.  Only there is the expression of that kind tried, anchored at the hit,
and kinds whose format embeds a checksum count only if it is right.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def _crc_suffix_holds(token: str) -> bool:
    """Whether the last six characters are the base-62 CRC-32 of the thirty before them."""
    body, suffix = token[-36:-6], token[-6:]
    value = 0
    for c in suffix:
        value = value * 62 + _BASE62.index(c)
    return value == zlib.crc32(body.encode())


def _base58_check_holds(token: str) -> bool:
    """Whether the last four bytes are the double SHA-256 of those before them."""
    value = 0
    for c in token:
        value = value * 58 + _BASE58.index(c)
    raw = value.to_bytes(82, "big") if value < 1 << 656 else b""
    return bool(raw) and hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


@dataclass(frozen=True)
class Kind:
    """A credential format.

    ``keywords`` are the lower-case strings it can begin with.  A match of
    ``pattern`` counts if its group ``group`` has ``least`` characters and
    ``check`` accepts it; text inside any match is not searched again for the
    same kind.
    """

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    group: int = 0
    least: int = 0
    check: Callable[[str], bool] | None = None


#: A run of this many characters from 0-9 and a-f, as the class view spells it.
_HEX_RUN = "\x01" * 24

KINDS = (
    Kind(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        group=2,
        least=6,
    ),
    Kind("access", ("akia",), re.compile(r"AKIA[A-Z0-9]+"), least=20),
    Kind("hex", (_HEX_RUN,), re.compile(r"[0-9a-f]+"), least=24),
    Kind("github", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(r"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), check=_crc_suffix_holds),
    Kind("npm", ("npm_",), re.compile(r"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), check=_crc_suffix_holds),
    Kind("wallet", ("xprv",), re.compile(r"xprv[1-9A-HJ-NP-Za-km-z]{107}(?![A-Za-z0-9])"), check=_base58_check_holds),
)

#: Kinds that every scan reports in its base columns.
BASE_KINDS = ("assign", "access", "hex")

_CLASSES = bytes(1 if chr(i) in "0123456789abcdef" else 32 for i in range(256))


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for number, kind in enumerate(KINDS):
        for keyword in kind.keywords:
            automaton.add_word(keyword, (number, len(keyword)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every credential, by start, then kind in the order of ``KINDS``.

    Positions count code points and ends are exclusive.  Null has none.
    """
    if not text:
        return []
    # Both views keep every character's position: U+0130 alone would grow when lowered.
    lowered = text.replace("İ", "i").lower()
    classes = text.encode("latin-1", "replace").translate(_CLASSES).decode("latin-1")
    resume = [0] * len(KINDS)
    found = []
    for view in (lowered, classes):
        for end, (number, length) in _automaton().iter(view):
            start = end + 1 - length
            if start < resume[number]:
                continue
            kind = KINDS[number]
            match = kind.pattern.match(text, start)
            if not match:
                continue
            resume[number] = match.end()
            if len(match[kind.group]) >= kind.least and (kind.check is None or kind.check(match[0])):
                found.append((start, number, match.end()))
    return [(KINDS[number].name, start, end) for start, number, end in sorted(found)]


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def secrets_in(texts: pa.Array) -> pa.Array:
    """:func:`find_secrets` of a column."""
    names = ("kind", "start", "end")
    return pa.array([[dict(zip(names, s, strict=True)) for s in find_secrets(t.as_py())] for t in texts], _SPANS)


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key as ``doc_id`` and ``secrets``, an array of (kind, start, end).

    Whole texts are searched.  Null and empty texts have an empty array;
    repeated rows give repeated results; other columns are ignored.
    """
    find = F.arrow_udf(secrets_in, "array<struct<kind: string, start: bigint, end: bigint>>")
    return docs.select(F.col(key).alias("doc_id"), find(F.col(text)).alias("secrets"))
