"""Splitting texts into words, on Arrow arrays inside tasks and in Spark SQL.

A word is a run of characters other than the space and the five ASCII control
characters tab to carriage return.  A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 4 << 20
# Odd multiplier of the polynomial hash over word hashes, and the constant
# of the finishing mix.
STEP = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xBF58476D1CE4E5B9)


def word_count(text: Column) -> Column:
    """Number of words of a text column as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


class Words(NamedTuple):
    """The words of several texts, end to end.

    ``codes[offsets[i]:offsets[i + 1]]`` are the words of text ``i``, as
    positions in ``vocabulary``.
    """

    codes: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``max_bytes`` of text.

    A text longer than that is a piece of its own; no text is cut.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        piece = np.cumsum(np.asarray(lengths, dtype=np.int64)) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def filled(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The texts as one array without nulls."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], "string")
    return pc.fill_null(texts, "")


def flat_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and where each text's words start."""
    trimmed = pc.ascii_trim_whitespace(filled(texts))
    lists = pc.ascii_split_whitespace(trimmed)
    empty = np.asarray(pc.equal(trimmed, ""))
    counts = np.asarray(pc.list_value_length(lists), dtype=np.int64) - empty
    flat = pc.list_flatten(lists)
    if empty.any():
        flat = flat.filter(pc.not_equal(flat, ""))
    return flat, np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def split_words(texts: pa.Array) -> Words:
    flat, offsets = flat_words(texts)
    encoded = flat.dictionary_encode()
    return Words(np.asarray(encoded.indices), encoded.dictionary, offsets)


def hash_vocabulary(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word."""
    digest = xxhash.xxh64_intdigest
    return np.fromiter(map(digest, vocabulary.to_pylist()), np.uint64, len(vocabulary))


def window_hashes(hashes: np.ndarray, offsets: np.ndarray,
                  width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` consecutive words that lies in one text.

    Returns the positions at which such runs start and their hashes.
    """
    total = len(hashes) - width + 1
    if total <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    mixed = np.zeros(total, np.uint64)
    for k in range(width):
        mixed *= STEP
        mixed += hashes[k:k + total]
    mixed ^= mixed >> np.uint64(32)
    mixed *= MIX
    mixed ^= mixed >> np.uint64(29)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    starts = np.flatnonzero(np.arange(total) + width <= ends[:total])
    return starts, mixed[starts]


def covered(starts: np.ndarray, width: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a run of ``width`` words at ``starts``."""
    edges = np.bincount(starts, minlength=total + width + 1)
    edges[width:] -= edges[:-width].copy() if len(starts) else 0
    return np.cumsum(edges)[:total] > 0


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values of each text; 0 for a text without words."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    full = np.diff(offsets) > 0
    if full.any():
        out[full] = np.add.reduceat(values, offsets[:-1][full], axis=0)
    return out
