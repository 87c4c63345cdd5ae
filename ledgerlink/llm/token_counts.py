"""Count the tokens of texts without producing them.

The words of many texts are grouped by their hash; each distinct word is encoded once in
a task and leaves only its number of tokens, which is then joined to the words of every
text and summed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField

from ledgerlink.llm.text import SpanHasher, per_text, with_text_columns, word_spans
from ledgerlink.llm.words import WordEncoder, read_tokenizer


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", max_words: int = 2_000_000) -> DataFrame:
    """Add ``n_tokens``, the number of ids that the tokenizer file gives a text.

    Begin, end and special tokens are not added.  A text that is null, empty or only
    white space has none.  A task remembers the counts of up to about ``max_words`` words.
    """
    content = read_tokenizer(tokenizer)

    def start():
        encoder = WordEncoder(content, max_words=0)
        known: dict[int, int] = {}

        def count(data: np.ndarray, offsets: np.ndarray) -> list:
            starts, ends, firsts = word_spans(data, offsets)
            distinct, at, which = np.unique(SpanHasher(data)(starts, ends), return_index=True,
                                            return_inverse=True)
            if len(known) > max_words:
                known.clear()
            keys = distinct.tolist()
            new = [i for i, k in enumerate(keys) if k not in known]
            raw = data.tobytes()
            words = [raw[a:b] for a, b in zip(starts[at[new]].tolist(), ends[at[new]].tolist())] if new else []
            encoder.learn(words)
            known.update((keys[i], len(encoder.ids[w]) // 4) for i, w in zip(new, words))
            tokens = np.fromiter(map(known.__getitem__, keys), np.int64, len(keys))
            return [per_text(tokens[which], firsts)]
        return count

    return with_text_columns(docs, [StructField("n_tokens", LongType())], start, text)
