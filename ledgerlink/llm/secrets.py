"""Find credentials in texts: by their form, and by how little they resemble their context.

Three patterns find assigned secrets, access key ids and long hexadecimal strings.  Other
secrets have no fixed form.  For those, strings of letters and digits near a word such as
"credential" are compressed together with the text around them, by a compressor that knows
common identifiers; the bytes that a string adds say how much of it is new.  Names and
numbers that the context repeats add little, random keys nearly all they hold.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ledgerlink.llm.text import text_slices

ASSIGNED = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "novel")

_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: An equals sign that gives a value to the name before it, unlike those that end a string.
_ASSIGNS = re.compile(r"=(?=[^=])")
_SENSITIVE = re.compile(r"(?ai:key|secret|token|passw|credential|auth|bearer|private|signature)")
_DIGIT, _LETTER = re.compile(r"[0-9]"), re.compile(r"[A-Za-z]")
#: What may stand between the lines of one key, also where the key is a string in code.
_BREAK = re.compile(r"""(?:\s|\\|["'+])*""")
#: The short last line of a key block.
_LAST_LINE = re.compile(r"""(?:\s|\\[nr]|["'+])+([A-Za-z0-9+/=]{1,15})(?=(?:\s|\\[nr]|["'+])+-----END)""")
#: Identifiers of everyday code and configuration, known to the compressor beforehand.
IDENTIFIERS = (b"import return function const class public private static void string integer "
               b"username password secret token api_key access_key client_id client_secret "
               b"authorization bearer basic credential signature certificate private_key public_key "
               b"https://www.example.com/index.html http://localhost:8080/ application/json charset=utf-8 "
               b"0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 2024-01-01T00:00:00 ")


class _Covered:
    """What spans cover; whether they touch a range takes one search, however many there are."""

    def __init__(self, spans: list[tuple[str, int, int]]):
        ordered = sorted((start, end) for _, start, end in spans)
        self._starts = [start for start, _ in ordered]
        self._reach = [0, *accumulate((end for _, end in ordered), max)]

    def touches(self, a: int, b: int) -> bool:
        return self._reach[bisect_left(self._starts, b)] > a


class SecretScanner:
    """Finds spans ``(kind, start, end)`` in code points, the end exclusive.

    A string counts as new from ``novelty`` compressed bytes for each of its characters on.
    """

    def __init__(self, context: int = 200, near: int = 48, novelty: float = 0.55):
        primed = zstandard.ZstdCompressionDict(IDENTIFIERS, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._compressor = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False)
        self._context, self._near, self._novelty = context, near, novelty

    def base(self, text: str) -> list[tuple[str, int, int]]:
        """Spans found by their form, those of each kind not overlapping."""
        found = [("assign", m.start(), m.end()) for m in ASSIGNED.finditer(text) if m.end() - m.start(1) >= 12]
        found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
        return found + [("hex", *m.span()) for m in HEXADECIMAL.finditer(text)]

    def novel(self, text: str, known: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
        """Strings in sensitive context that the text around them does not explain.

        In ``name=value`` the value is such a string, and the name is part of its context.
        Where no value is reported, the whole is measured as one string.  A string that
        follows another one in sensitive context, as the lines of a key do, shares that context.
        """
        covered, out, upto = _Covered(known), [], -1
        for m in _CANDIDATE.finditer(text):
            a, b = m.span()
            follows = upto >= 0 and _BREAK.fullmatch(text, upto, a) is not None
            cuts = [a, *(c.end() for c in _ASSIGNS.finditer(text, a, b)), b]
            parts = [(x, y) for x, y in zip(cuts, cuts[1:]) if y - x >= 16] if len(cuts) > 2 else []
            found = [p for p in parts if self._is_novel(text, *p, covered, follows)]
            if not found and self._is_novel(text, a, b, covered, follows):
                found = [(a, b)]
            out += [("novel", *p) for p in found]
            if found and (last := _LAST_LINE.match(text, b)) and not covered.touches(*last.span(1)):
                out.append(("novel", *last.span(1)))
            if follows or found or covered.touches(a, b) or self._in_context(text, a):
                upto = b
        return out

    def _in_context(self, text: str, a: int) -> bool:
        return _SENSITIVE.search(text, max(0, a - self._near), a) is not None

    def _is_novel(self, text: str, a: int, b: int, covered: _Covered, follows: bool) -> bool:
        return bool(_DIGIT.search(text, a, b) and _LETTER.search(text, a, b)
                    and not covered.touches(a, b) and (follows or self._in_context(text, a))
                    and self._added(text, a, b) >= self._novelty * (b - a))

    def _added(self, text: str, a: int, b: int) -> int:
        """Compressed bytes that the string adds to the text on both sides of it."""
        around = (text[max(0, a - self._context):a] + text[b:b + self._context]).encode("utf-8", "replace")
        alone = len(self._compressor.compress(around))
        return len(self._compressor.compress(around + b" " + text[a:b].encode())) - alone

    def __call__(self, text: str | None) -> list[tuple[str, int, int]]:
        """All spans of a text by start, then kind; none for a null text."""
        if not text:
            return []
        found = self.base(text)
        return sorted(found + self.novel(text, found), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()),
                              StructField("end", LongType())]))


def with_secrets(docs: DataFrame, text: str = "text", redacted: str | None = None,
                 mark: str = "[secret]") -> DataFrame:
    """Add ``secrets``, the spans found in every text, in order.

    With ``redacted``, that column is set to the text with every span replaced by ``mark``
    (spans that overlap or touch become one mark); it may be the text column itself.  A
    null or empty text has no secrets and stays as it is.
    """
    new = ["secrets"] + ([redacted] if redacted else [])
    kept = [f for f in docs.schema.fields if f.name not in new]
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def hide(value: str | None, spans: list[tuple[str, int, int]]) -> str | None:
        if not spans:
            return value
        out, done, upto = [], 0, -1
        for _, a, b in spans:
            if a > upto:
                out += [value[done:a], mark]
            done = upto = max(upto, b)
        return "".join(out) + value[done:]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = SecretScanner()
        for rows, _, _ in text_slices(batches, text):
            values = rows.column(rows.schema.get_field_index(text)).to_pylist()
            found = [scanner(v) for v in values]
            columns = [rows.column(rows.schema.get_field_index(f.name)) for f in kept]
            columns.append(pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in found], kinds))
            if redacted:
                columns.append(pa.array([hide(v, s) for v, s in zip(values, found)], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in kept] + new)

    fields = [StructField("secrets", SPANS)] + ([StructField(redacted, StringType())] if redacted else [])
    return docs.mapInArrow(scan, StructType(kept + fields))
