"""Remove long passages that an earlier document already holds.

Every document is parsed into factors, stretches that can be copied from a document
with a smaller id, and the words between them, which stay.  A factor is at least
``min_words`` long; it is followed word by word for as long as one source has the
next ``min_words`` words too.  Runs of words across the end of a factor are looked
up like all others, so no repeated run is missed where the source changes.

The documents are dealt into blocks of a few megabytes, and sources are found
wherever they are in two steps.  First each block lists its anchors: of the short
runs inside ``min_words`` consecutive words, the one with the smallest hash.  Equal
passages have equal anchors, and neighbouring ones mostly share theirs, so these
are about a quarter of the words.  Only where an anchor occurs again, the runs of
``min_words`` words themselves are listed, and the first document of each is found.

What is shuffled is the text once, the anchors, and the runs of repeated passages:
rows in proportion to the text.  A passage that very many documents share costs one
row per block, not one per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.words import Words, covered, filled, hash_vocabulary, split_words, window_hashes

# Text per block; a task holds one block with its hashes in memory.
BLOCK_BYTES = 8 << 20
NO_ID = np.iinfo(np.int64).max
# Odd multiplier that turns the hashes of words into a second, independent set.
SECOND = np.uint64(0xD6E8FEB86659FD93)
ANCHORS = "block long, anchor long, times long"
RUNS = "run long, run_check long, first_id long, several boolean, block long"
PARSED = ("doc_id long, n_words long, kept_text string, "
          "factors array<struct<first_word: long, n_words: long, source_id: long>>")


def _hashed_words(table: pa.Table) -> tuple[Words, np.ndarray]:
    words = split_words(filled(table.column("text")))
    return words, hash_vocabulary(words.vocabulary)[words.codes]


def _ids(table: pa.Table, offsets: np.ndarray) -> np.ndarray:
    """The document id of every word, a null one greater than any other."""
    return np.repeat(np.asarray(table.column("doc_id").fill_null(NO_ID), dtype=np.int64), np.diff(offsets))


def _anchors(hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of ``width`` words start, and the smallest hash of a short run in each."""
    short = width // 2 + 1
    at, found = window_hashes(hashes, offsets, short)
    by_word = np.zeros(len(hashes), np.uint64)
    by_word[at] = found
    starts = at[at + width <= np.repeat(offsets[1:], np.diff(offsets))[at]]
    lowest = by_word[starts]
    for shift in range(1, width - short + 1):
        np.minimum(lowest, by_word[starts + shift], out=lowest)
    return starts, lowest


def _runs(hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where runs of ``width`` words start, and two 64-bit hashes of each."""
    starts, run = window_hashes(hashes, offsets, width)
    other = (hashes ^ (hashes >> np.uint64(31))) * SECOND
    return starts, run, window_hashes(other ^ (other >> np.uint64(29)), offsets, width)[1]


def _list_anchors(table: pa.Table, width: int) -> pa.Table:
    """The distinct anchors of a block and how many places have each."""
    words, hashes = _hashed_words(table)
    starts, anchors = _anchors(hashes, words.offsets, width)
    # one place is the anchor of several runs in a row
    opens = np.ones(len(starts), bool)
    opens[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)
    found, times = np.unique(anchors[opens], return_counts=True)
    return pa.table({"block": pa.array(np.full(len(found), table.column("block")[0].as_py(), np.int64)),
                     "anchor": pa.array(found.view(np.int64)), "times": pa.array(times.astype(np.int64))})


def _list_runs(table: pa.Table, shared: pa.Table, width: int) -> pa.Table:
    """The distinct runs of a block around shared anchors.

    Each comes with its smallest document and whether it has several.  The rows of a document
    follow each other, which packs their equal columns well in the shuffle.
    """
    words, hashes = _hashed_words(table)
    _, anchors = _anchors(hashes, words.offsets, width)
    near = np.isin(anchors, np.asarray(shared.column("anchor"), dtype=np.int64).view(np.uint64))
    starts, run, check = _runs(hashes, words.offsets, width)
    run, check, ids = run[near], check[near], _ids(table, words.offsets)[starts[near]]
    order = np.lexsort((ids, check, run))
    run, check, ids = run[order], check[order], ids[order]
    edge = np.ones(len(run) + 1, bool)
    edge[1:-1] = (run[1:] != run[:-1]) | (check[1:] != check[:-1])
    first, last = np.flatnonzero(edge[:-1]), np.flatnonzero(edge[1:])
    several = ids[last] > ids[first]
    by_document = np.lexsort((several, ids[first]))
    first, several = first[by_document], several[by_document]
    return pa.table({"run": pa.array(run[first].view(np.int64)), "run_check": pa.array(check[first].view(np.int64)),
                     "first_id": pa.array(ids[first]), "several": pa.array(several),
                     "block": pa.array(np.full(len(first), table.column("block")[0].as_py(), np.int64))})


def _parse(table: pa.Table, earlier: pa.Table, width: int) -> pa.Table:
    """Parse the documents of a block into factors and keep the words outside them."""
    words, hashes = _hashed_words(table)
    offsets, total = words.offsets, len(words.codes)
    copied, source = np.zeros(total, bool), np.zeros(total, np.int64)
    if earlier.num_rows:
        starts, run = window_hashes(hashes, offsets, width)
        known = np.asarray(earlier.column("run"), dtype=np.int64).view(np.uint64)
        order = np.argsort(known)
        known, known_source = known[order], np.asarray(earlier.column("source_id"), dtype=np.int64)[order]
        at = np.minimum(np.searchsorted(known, run), len(known) - 1)
        found = (known[at] == run) & (known_source[at] < _ids(table, offsets)[starts])
        starts, sources = starts[found], known_source[at][found]
        copied = covered(starts, width, total)
        # a word belongs to the first run over it, so a factor ends before the next one begins
        inside = np.flatnonzero(copied)
        source[inside] = sources[np.searchsorted(starts, inside - width + 1)]
    texts, factors = [], []
    vocabulary = np.array(words.vocabulary.to_pylist(), dtype=object)
    for begin, end in zip(offsets, offsets[1:]):
        span, origin = copied[begin:end], source[begin:end]
        edge = np.ones(end - begin + 1, bool)
        edge[1:-1] = (span[1:] != span[:-1]) | (origin[1:] != origin[:-1])
        cuts = np.flatnonzero(edge)
        factors.append([{"first_word": int(a), "n_words": int(b - a), "source_id": int(origin[a])}
                        for a, b in zip(cuts, cuts[1:]) if span[a]])
        texts.append(" ".join(vocabulary[words.codes[begin:end][~span]]))
    return pa.table({
        "doc_id": table.column("doc_id"), "n_words": pa.array(np.diff(offsets)),
        "kept_text": pa.array(texts, pa.string()),
        "factors": pa.array(factors, pa.list_(pa.struct([(name, pa.int64()) for name in
                                                         ("first_word", "n_words", "source_id")])))})


def remove_repeated_passages(docs: DataFrame, min_words: int = 13,
                             block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Drop every run of ``min_words`` words that starts in a smaller document too.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per document: ``doc_id``, ``n_words`` before removal, ``kept_text`` (the
    kept words joined by one space) and ``factors`` (first word and length of
    each duplicate span, and the smallest document that has the runs in it).  Runs
    are judged on the given texts.  A null text has no words.  A document without
    id comes after all others and is never a source for another; rows that share an
    id are not sources for each other.  Runs of different blocks are compared by 128-bit
    hashes; half of each finds the repeated runs again in their own block.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                         F.coalesce("text", F.lit("")).alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    blocked = source.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("long").alias("block"),
                            "doc_id", "text")
    texts = blocked.groupBy("block")
    # a window over an anchor or run holds at most one row per block
    anchors = texts.applyInArrow(lambda table: _list_anchors(table, min_words), ANCHORS)
    shared = (anchors.withColumn("times", F.sum("times").over(Window.partitionBy("anchor")))
                     .where("times > 1").select("block", "anchor"))
    runs = texts.cogroup(shared.groupBy("block")).applyInArrow(
        lambda table, known: _list_runs(table, known, min_words), RUNS)
    earlier = (runs.withColumn("source_id", F.min("first_id").over(Window.partitionBy("run", "run_check")))
                   .where("several or source_id < first_id").select("run", "source_id", "block"))
    return texts.cogroup(earlier.groupBy("block")).applyInArrow(
        lambda table, known: _parse(table, known, min_words), PARSED)
