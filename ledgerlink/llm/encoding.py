"""Encode texts with a BPE tokenizer and decode them again, reusing what documents share.

Texts are cut into chunks where a rolling hash of the last bytes says so, hence copies
and near copies of a passage are cut at the same places.  Every distinct chunk is encoded
once in a task; what a chunk yields is the tokens of its inner words.  A cut may fall
inside a word, so the joint between chunks is repaired: the text around it is encoded
again, widened over as many chunks as needed until it has white space at both ends.  From
there on the tokens agree with those of the whole text, as none of them spans white space.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from ledgerlink.llm.text import SpanHasher, with_text_columns
from ledgerlink.llm.words import WordEncoder, read_tokenizer

#: Bytes that decide on a cut, and the hash bits that must be zero: chunks of about 512 bytes.
CUT_WIDTH, CUT_BITS = 16, 9
_SPACE = b" \t\n\r\x0b\x0c"


def chunk_edges(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks start and end: at text edges and where the rolling hash says so."""
    if len(data) <= CUT_WIDTH:
        return np.unique(offsets)
    hit = np.flatnonzero(SpanHasher(data).rolling(CUT_WIDTH) >> np.uint64(64 - CUT_BITS) == 0)
    return np.union1d(offsets, hit + CUT_WIDTH)


def split_chunk(chunk: bytes) -> tuple[bytes, list[bytes], bytes] | None:
    """The parts of words at a chunk's ends and the whole words between them; None for a
    chunk without white space, which is a part of one word."""
    words = chunk.split()
    if len(words) == 1 and len(words[0]) == len(chunk):
        return None
    head = words.pop(0) if words and chunk[0] not in _SPACE else b""
    tail = words.pop() if words and chunk[-1] not in _SPACE else b""
    return head, words, tail


class ChunkEncoder:
    """Encodes many texts at a time; remembers chunks up to ``max_bytes`` of text."""

    def __init__(self, content: str, max_bytes: int = 4 << 20):
        self._words = WordEncoder(content)
        self._max = max_bytes
        self._held = 0
        # By chunk: its parts of words, and the ids and tokens between them.
        self._known: dict[bytes, tuple[bytes, bytes, str, bytes] | None] = {}

    def decode(self, ids: bytes) -> str:
        """Tokens one space apart, as the library joins them without a decoder."""
        return " ".join(map(self._words.tokens.__getitem__, np.frombuffer(ids, "<i4").tolist()))

    def _learn(self, chunks: Iterable[bytes]) -> dict[bytes, tuple[bytes, list[bytes], bytes] | None]:
        if self._held > self._max:
            self._known.clear()
            self._held = 0
        return {c: split_chunk(c) for c in chunks if c not in self._known}

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> list:
        edges = chunk_edges(data, offsets)
        raw, cut = data.tobytes(), edges.tolist()
        chunks = [raw[a:b] for a, b in zip(cut, cut[1:])]
        first = np.searchsorted(edges, offsets).tolist()
        new = self._learn(set(chunks))
        ends = {c: x if x is None else (x[0], x[2]) for c, x in new.items()}

        texts: list[list[tuple[bool, bytes]]] = []  # chunks (True) and joints (False) in order
        for a, b in zip(first, first[1:]):
            row, joint = [], b""
            for chunk in chunks[a:b]:
                if chunk in ends:
                    found = ends[chunk]
                else:
                    known = self._known[chunk]
                    found = known if known is None else (known[0], known[3])
                if found is None:
                    joint += chunk
                    continue
                if joint or found[0]:
                    row.append((False, joint + found[0]))
                row.append((True, chunk))
                joint = found[1]
            if joint:
                row.append((False, joint))
            texts.append(row)

        self._words.learn({w for x in new.values() if x for w in x[1]}
                          | {w for row in texts for whole, w in row if not whole})
        of = self._words.ids
        for chunk, found in new.items():
            self._held += len(chunk)
            if found is None:
                self._known[chunk] = None
                continue
            ids = b"".join(map(of.__getitem__, found[1]))
            self._known[chunk] = (found[0], ids, self.decode(ids), found[2])

        ids_of, decoded = [], []
        for row in texts:
            parts = [self._known[x][1:3] if whole else (of[x], self.decode(of[x])) for whole, x in row]
            ids_of.append(b"".join([p[0] for p in parts]))
            decoded.append(" ".join([p[1] for p in parts if p[1]]))
        starts = np.cumsum([0] + [len(x) // 4 for x in ids_of]).astype(np.int32)
        values = pa.array(np.frombuffer(b"".join(ids_of), "<i4"))
        return [pa.ListArray.from_arrays(pa.array(starts), values), pa.array(decoded, pa.string())]


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``decoded``, the text that these ids decode to.

    ``tokenizer`` is the path of a tokenizer file that the driver can read.  Special
    tokens are not added; those spelled out in a text are kept as the library keeps them.
    A text that is null, empty or only white space has no ids and decodes to the empty text.
    """
    content = read_tokenizer(tokenizer)
    return with_text_columns(
        docs, [StructField("token_ids", ArrayType(IntegerType())), StructField("decoded", StringType())],
        lambda: ChunkEncoder(content), text)
