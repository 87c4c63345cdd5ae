"""Encode words with a public tokenizer file, each distinct piece once.

For tokenizers that drop white space and mark the ends of words (``</w>``), a text's
tokens are those of its words in a row, so no word needs to be encoded twice in a task.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

import numpy as np
import regex
from tokenizers import Tokenizer

#: How the tokenizer splits lower-cased words into the pieces that it encodes apart.
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file on the driver, to be sent to the tasks (a few MB)."""
    with open(path, encoding="utf-8") as file:
        content = file.read()
    spec = json.loads(content)
    pattern = json.dumps(spec.get("pre_tokenizer"), ensure_ascii=False)
    if spec["model"].get("end_of_word_suffix") != "</w>" or json.dumps(PIECE) not in pattern:
        raise ValueError(f"{path}: only tokenizers that drop white space and mark word ends are supported")
    return content


class WordEncoder:
    """Token ids of words, as little-endian 32-bit numbers, remembered by word.

    At most ``max_words`` words are remembered; beyond that the memory starts afresh.
    """

    def __init__(self, content: str, max_words: int = 300_000):
        self._tokenizer = Tokenizer.from_str(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        size = self._tokenizer.get_vocab_size()
        self.tokens = [self._tokenizer.id_to_token(i) or "" for i in range(size)]
        self._ends = np.array([t.endswith("</w>") for t in self.tokens])
        self._piece = regex.compile(PIECE)
        # Printable Latin-1 words without special tokens: lower-casing and composing
        # characters work alike in Python and in the tokenizer there.
        self._plain = regex.compile(r"(?!.*<\|)[!-~\xa1-\xff]+")
        self._max = max_words
        self.ids: dict[bytes, bytes] = {}

    def learn(self, words: Iterable[bytes]) -> list[bytes]:
        """Encode the words that are not remembered yet; returns them."""
        if len(self.ids) > self._max:
            self.ids.clear()
        new = [w for w in words if w not in self.ids]
        split, other = [], []
        for word in new:
            text = word.decode("utf-8", "replace")
            if self._plain.fullmatch(text):
                split.append((word, self._piece.findall(text.lower())))
            else:
                other.append((word, text))
        pieces = list({p for _, found in split for p in found})
        known = dict(zip(pieces, self._encode_pieces(pieces)))
        for word, found in split:
            self.ids[word] = known[found[0]] if len(found) == 1 else b"".join(known[p] for p in found)
        for word, text in other:
            self.ids[word] = self._encode(text)
        return new

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<i4").tobytes()

    def _encode_pieces(self, pieces: list[str], at_once: int = 2000) -> list[bytes]:
        """Pieces are encoded in one text, a space apart, and told apart by their ends."""
        out: list[bytes] = []
        for i in range(0, len(pieces), at_once):
            part = pieces[i:i + at_once]
            ids = np.array(self._tokenizer.encode(" ".join(part), add_special_tokens=False).ids, "<i4")
            ends = np.flatnonzero(self._ends[ids]) + 1
            if len(ends) != len(part):
                out += [self._encode(p) for p in part]
                continue
            raw, cut = ids.tobytes(), [0, *(ends * 4).tolist()]
            out += [raw[a:b] for a, b in zip(cut, cut[1:])]
        return out
