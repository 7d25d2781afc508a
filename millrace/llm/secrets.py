"""Find credentials in texts, and blank them out.

Three patterns find what looks like a credential by its form. Other strings are judged
by novelty: how many bytes a string adds when its surroundings are compressed with it,
with a dictionary of common identifiers at hand. Names and words compress well; keys do
not. Incompressible strings near a telling word are reported too, and so are those that
go on from a finding: the next line of a key, or the next part of a dotted token.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from millrace.llm.texts import annotate, utf8
from millrace.sources.tables import read_table

ASSIGNED = re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                      rb"""([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{32,}")
KINDS = ["assign", "access", "hex", "novel"]

CANDIDATE = re.compile(rb"[A-Za-z0-9+/_=-]{20,}")
TELLING = re.compile(rb"(?i:auth|bearer|credential|private|signature|session|passphrase|pwd|"
                     rb"access|secret|token|key)")
# A shorter value, or one without a digit, is judged if a telling word is its name.
VALUE = re.compile(rb"""[:=]\x20*["']?([A-Za-z0-9+/_-][A-Za-z0-9+/_=-]{7,})""")
NAME = re.compile(TELLING.pattern + rb"""["']?\x20*\Z""")
# What stands between the parts of one credential: a line break, perhaps in quoted or
# escaped text, or a dot.
BREAK = rb"""(?:(?:\\n)?["',+\x20\t]*\\?\r?\n["'>#*\s]*|\\(?:r\\)?|\.)"""
GOES_ON = re.compile(BREAK)
# The last line of a key block can be short; a checksum may follow it.
LAST_LINE = re.compile(BREAK + rb"([A-Za-z0-9+/=]+(?:\s+=[A-Za-z0-9+/]{4})?)(?=(?:\\[rn]|[\s\"',+>#*])*-----END)")
KEY_BLOCK = re.compile(rb"PRIVATE KEY[A-Z\x20]*-----\s*(?:[A-Za-z-]+:[^\n]*\n\s*)*")
CONTEXT_BYTES = 64
# Share of its own length that a candidate must add to the compressed surroundings.
MIN_NOVELTY = 0.6

# Words that long identifiers in code and configuration are made of.
IDENTIFIER_WORDS = """
abstract access account action active address after array async attribute authentication
authorization available background base64 before boolean buffer button callback certificate
change character client collection column command component configuration connection constant
container content context controller convert create credential current customer database default
definition delete description destination development directory document download element
encoding environment exception execute expected extension factory filter format function
generator google-site-verification handler header hidden history identifier implementation
import index information initialize input instance integer interface internal iterator javascript
language length library listener manager maximum message method minimum module notification
number object operation option output package parameter password permission pointer previous
private process production property protected protocol provider public reference register
repository request resource response result schema security selector sequence server service
session signature source status string structure subscription template temporary timestamp
transaction transform undefined update username validation value variable version viewport window
"""


def _novelty(text: bytes, start: int, end: int, dictionary: zstandard.ZstdCompressionDict) -> float:
    """Bytes that the candidate adds to its compressed surroundings, per byte of it."""
    packer = zstandard.ZstdCompressor(level=6, dict_data=dictionary, write_content_size=False)
    left, right = text[max(0, start - CONTEXT_BYTES):start], text[end:end + CONTEXT_BYTES]
    with_it = len(packer.compress(left + text[start:end] + right))
    return (with_it - len(packer.compress(left + right))) / (end - start)


def find_secrets(text: bytes, dictionary: zstandard.ZstdCompressionDict) -> list[tuple]:
    """``(start, kind number, end)`` of every finding, in bytes and in order."""
    found = []
    lower = text.lower()
    # A plain search rules out most texts before the slower pattern.
    if any(word in lower for word in (b"passw", b"secret", b"token", b"api")):
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[1]) >= 8]
    if b"AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    for match in VALUE.finditer(text):
        start, end = match.span(1)
        if NAME.search(text, max(0, match.start() - CONTEXT_BYTES), match.start()) and \
                not any(a < end and start < b for a, _, b in found) and \
                _novelty(text, start, end, dictionary) >= MIN_NOVELTY:
            found.append((start, 3, end))
    # Where a string would start that goes on from a finding or opens a key block.
    sensitive = {m.end() for m in KEY_BLOCK.finditer(text)} if b"PRIVATE KEY" in text else set()
    sensitive |= {m.end() for _, _, end in found if (m := GOES_ON.match(text, end))}
    novel = []
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        if start not in sensitive and \
                not (re.search(rb"[0-9]", match[0]) and re.search(rb"[A-Za-z]", match[0])):
            continue
        if any(a < end and start < b for a, _, b in found):
            continue
        if (start in sensitive or TELLING.search(text, max(0, start - CONTEXT_BYTES), start)) and \
                _novelty(text, start, end, dictionary) >= MIN_NOVELTY:
            novel.append((start, 3, end))
            if last := LAST_LINE.match(text, end):
                found.append((last.start(1), 3, last.end(1)))
            elif following := GOES_ON.match(text, end):
                sensitive.add(following.end())
    return sorted(found + novel)


def _spans(text: bytes, found: list[tuple]) -> list[str]:
    """``kind:start:end`` in characters."""
    places, last, chars = {}, 0, 0
    for byte in sorted({byte for start, _, end in found for byte in (start, end)}):
        chars += len(text[last:byte].decode("utf-8", "replace"))
        places[byte], last = chars, byte
    return [f"{KINDS[kind]}:{places[start]}:{places[end]}" for start, kind, end in found]


def _dictionary() -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(
        IDENTIFIER_WORDS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def secret_spans(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Findings in each text, one row per row of ``docs``; a null text is empty.

    ``n_assign``, ``n_access`` and ``n_hex`` count the findings of each pattern.
    ``spans`` lists all findings as ``kind:start:end`` in characters, end exclusive, by
    start and then kind. ``base_sha256`` digests that list without novel strings.
    """
    def make():
        dictionary = _dictionary()

        def describe(utf8: bytes) -> tuple:
            found = find_secrets(utf8, dictionary)
            spans = _spans(utf8, found)
            base = ",".join(s for s, f in zip(spans, found) if f[1] < 3)
            return (*(sum(f[1] == kind for f in found) for kind in range(3)),
                    hashlib.sha256(base.encode()).hexdigest(), ",".join(spans))
        return describe

    return annotate(docs, [doc_id], utf8(text), {"n_assign": "long", "n_access": "long", "n_hex": "long",
                                         "base_sha256": "string", "spans": "string"}, make)


def redact(docs: DataFrame, text: str, mask: str = "[redacted]") -> DataFrame:
    """``docs`` with every finding in ``text`` replaced by ``mask``; other rows and columns stay.

    Findings that overlap are replaced as one. A null text stays null.
    """
    names = docs.columns
    position = names.index(text)

    def run(batches):
        dictionary = _dictionary()
        for batch in batches:
            clean = []
            for value in batch.column(position):
                utf8 = (value.as_py() or "").encode()
                parts, at = [], 0
                for start, _, end in find_secrets(utf8, dictionary):
                    if start >= at:
                        parts += [utf8[at:start], mask.encode()]
                    at = max(at, end)
                clean.append("".join(p.decode() for p in (*parts, utf8[at:])) if parts else value.as_py())
            yield batch.set_column(position, names[position], pa.array(clean, pa.string()))

    return docs.mapInArrow(run, docs.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secret_spans(read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                        "doc_id", "text")
