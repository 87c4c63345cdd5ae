"""Join documents whose sets of word n-grams are nearly the same.

Texts with equal sets are joined first and go on as one.  Min-hash keys then gather texts
that may be similar; a pair at the threshold shares none with a probability below 1e-9.
Inside each gathering every pair is decided: tiles of texts of similar size hold hashed
bitmaps, whose differing bits bound the overlap of two sets from above, and pairs that
pass have their sorted sets intersected.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm.text import LOWER, SpanHasher, mix, owner, text_slices, word_spans
from ledgerlink.llm.tiles import Groups, tiles, to_tiles
from ledgerlink.operators.clusters import components
from ledgerlink.session import checkpoint_root

#: Bits of a bitmap, and of a hashed n-gram.
BITMAP_BITS, HASH_BITS = 1024, 48
#: Minima that make up one min-hash key.
KEY_MINIMA = 6


def ngram_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct n-grams of each text, sorted, and where each text's begin.
    A text with fewer words has one, of all its words; one without words has none."""
    folded = LOWER[data]
    starts, ends, firsts = word_spans(folded, offsets)
    word, text = SpanHasher(folded)(starts, ends), owner(firsts)
    count = np.diff(firsts)
    grams = max(0, len(word) - words + 1)
    total = np.zeros(grams, np.uint64)
    for i in range(words):
        total = mix(total + word[i:i + grams])
    inside = text[:grams] == text[len(word) - grams:] if grams else np.zeros(0, bool)
    hashed, of = total[inside], text[:grams][inside]
    short = np.flatnonzero((count > 0) & (count < words))
    whole = count[short].astype(np.uint64)
    for i in range(words - 1):
        there = count[short] > i
        whole[there] = mix(whole[there] + word[firsts[short[there]] + i])
    hashed, of = np.concatenate([hashed, whole]), np.concatenate([of, short])
    both = np.unique((of.astype(np.uint64) << np.uint64(HASH_BITS)) | (hashed >> np.uint64(64 - HASH_BITS)))
    of = (both >> np.uint64(HASH_BITS)).astype(np.int64)
    return both & np.uint64((1 << HASH_BITS) - 1), np.searchsorted(of, np.arange(len(offsets)))


def _sketch(grams: np.ndarray, firsts: np.ndarray, keys: int) -> np.ndarray:
    """Min-hash keys of every set that is not empty."""
    full = firsts[:-1][np.diff(firsts) > 0]
    out = np.zeros((len(full), keys), np.uint64)
    if not len(full):
        return out
    factors = mix(np.arange(1, keys * KEY_MINIMA + 1, dtype=np.uint64)) | np.uint64(1)
    for i, factor in enumerate(factors):
        least = np.minimum.reduceat(grams * factor, full)
        out[:, i // KEY_MINIMA] = mix(out[:, i // KEY_MINIMA] + least + np.uint64(i))
    return out


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """A bit is set if an odd number of a set's members fall on it, so two bitmaps differ
    in at most as many bits as the sets differ in members."""
    bits = np.zeros((len(sets), BITMAP_BITS), np.uint8)
    for i, members in enumerate(sets):
        bits[i] = np.bincount((members & np.uint64(BITMAP_BITS - 1)).astype(np.int64), minlength=BITMAP_BITS) & 1
    return np.packbits(bits, axis=1).view(np.uint64)


def similar_sets(sets: list[np.ndarray], side: np.ndarray, within: bool, per_mille: int) -> list[tuple[int, int]]:
    """Links between sets of one tile that join all that are similar, directly or in steps."""
    size = np.array([len(s) for s in sets])
    order = np.argsort(size, kind="stable")
    size, side, bits = size[order], side[order], _bitmaps(sets)[order]
    upto = np.searchsorted(size, size * 1000 // per_mille, side="right")
    groups, links = Groups(len(sets)), []
    for i in range(len(sets)):
        others = np.arange(i + 1, upto[i])
        others = others[(groups.of[others] != groups.of[i]) & (within | (side[others] != side[i]))]
        if not len(others):
            continue
        differ = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1, dtype=np.int64)
        both = size[i] + size[others]
        most = (both - differ) // 2
        for j in others[1000 * most >= per_mille * (both - most)].tolist():
            if groups.of[j] == groups.of[i]:
                continue
            small, large = sets[order[i]], sets[order[j]]
            at = np.minimum(np.searchsorted(large, small), len(large) - 1)
            common = int((large[at] == small).sum())
            if 1000 * common >= per_mille * (len(small) + len(large) - common):
                groups.join(i, np.array([j]))
                links.append((int(order[i]), int(order[j])))
    return links


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", words: int = 5,
                    similarity: float = 0.8, block_rows: int = 500) -> DataFrame:
    """``id, n_shingles, component_id`` for every row: the size of the text's set of word
    n-grams (A-Z lower-cased) and the smallest id reachable over links.

    Two texts are linked if the Jaccard similarity of their sets is at least
    ``similarity``, to three decimals.  A text that is null, empty or without words has an
    empty set and is linked with nothing.
    """
    per_mille = round(similarity * 1000)
    keys = math.ceil(math.log(1e-9) / math.log(1 - similarity ** KEY_MINIMA))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "_text"):
            grams, firsts = ngram_sets(data, offsets, words)
            size = np.diff(firsts)
            raw, cut = grams.tobytes(), (firsts * 8).tolist()
            digest = [hashlib.blake2b(raw[a:b], digest_size=16).digest() if b > a else None
                      for a, b in zip(cut, cut[1:])]
            starts = np.concatenate([[0], np.cumsum(np.where(size > 0, keys, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(size.astype(np.int64)), pa.array(digest, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(starts), pa.array(_sketch(grams, firsts, keys).ravel().view(np.int64)))],
                ["id", "n_shingles", "digest", "keys"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in tiles(batches):
            names, sets = [], []
            for rows, data, offsets in text_slices(iter(tile.to_batches()), "_text"):
                grams, firsts = ngram_sets(data, offsets, words)
                names += rows.column(rows.schema.get_field_index("id")).to_pylist()
                sets += [grams[a:b].copy() for a, b in zip(firsts[:-1], firsts[1:])]
            links = similar_sets(sets, tile["side"].to_numpy(), tile["within"][0].as_py(), per_mille)
            if links:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([names[i] for i, _ in links], pa.int64()),
                     pa.array([names[j] for _, j in links], pa.int64())], ["u", "v"])

    checkpoint_root(docs.sparkSession)
    plain = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("_text"))
    sketched = plain.select("id", "_text").mapInArrow(
        sketch, "id long, n_shingles long, digest binary, keys array<long>").checkpoint()
    different = (sketched.where(F.col("n_shingles") > 0).groupBy("digest")
                 .agg(F.min("id").alias("first"), F.first("keys").alias("keys"), F.first("n_shingles").alias("size")))
    posted = different.select("first", F.explode("keys").alias("key"))
    hubs = posted.groupBy("key").agg(F.min("first").alias("hub"), F.count("*").alias("n")).where("n > 1")
    near = posted.join(hubs, "key").where("first != hub").select(F.col("first").alias("u"), F.col("hub").alias("v"))
    gathered = components(near.distinct().checkpoint())
    band = F.floor(F.log(F.col("size")) / (-math.log(similarity) * (1 + 1e-9))).cast("int")
    candidates = (gathered.join(different.select("first", "size"), F.col("node") == F.col("first"))
                  .select("node", F.col("component").alias("gathering"), band.alias("band"))
                  .join(plain, F.col("node") == F.col("id")).select("id", "gathering", "band", "_text"))
    links = to_tiles(candidates, "gathering", "band", "id", block_rows).mapInArrow(compare, "u long, v long")
    joined = components(links)
    return (sketched.select("id", "n_shingles", "digest")
            .join(different.select(F.col("digest").alias("_digest"), "first"), F.col("digest") == F.col("_digest"), "left")
            .join(joined, F.col("first") == F.col("node"), "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.coalesce("component", "first", "id").alias("component_id")))
