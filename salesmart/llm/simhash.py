"""Near-duplicate documents by SimHash fingerprints.

Each document gets a 64-bit fingerprint of its word shingles; documents whose
fingerprints differ in at most two bits are linked, and linked documents form
groups.  Two such fingerprints agree in at least six of their eight bytes, so
links are found through an inverted index over byte positions: a fingerprint is
filed under the bytes at four of its positions at a time, for six choices of
positions such that any two differing bytes leave one choice untouched.  Pairs
that meet under an entry are tallied by shared positional bytes, those that
reach six are kept, and their bit distance is verified.

An entry that many fingerprints share is not paired up.  Its fingerprints are
filed again under every value one bit away; those that meet there differ in at
most two bits and are linked to the smallest of them.  This joins the same
groups with a bounded number of rows per fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.tables import stored
from salesmart.llm.words import flat_words, text_slices
from salesmart.operators.graph import connected_components

SEED = 42
# Four byte positions are two of the four 16-bit quarters of a fingerprint.
# Two differing bytes lie in two quarters at most, which leaves two others.
QUARTERS = [0xFFFF << shift for shift in (0, 16, 32, 48)]
ENTRIES = [a | b for a, b in combinations(QUARTERS, 2)]
# Entries with more fingerprints than this are linked through their neighbours.
PAIRED = 64
# Eight byte-wide counters fit a 64-bit number; each can count to 255.
LANES = np.uint64(0x0101010101010101)
LANE_LIMIT = 255


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def shingle_hashes(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle of every text, and the number per text."""
    words, offsets = flat_words(pc.ascii_lower(texts))
    counts = np.diff(offsets)
    joined = b" ".join(words.cast("binary").to_pylist())
    lengths = np.asarray(pc.binary_length(words), dtype=np.int64) + 1
    ends = np.concatenate([[0], np.cumsum(lengths)])
    shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(shingles)])
    inner = np.arange(first[-1]) - np.repeat(first[:-1], shingles)
    start = np.repeat(offsets[:-1], shingles) + inner
    stop = np.minimum(start + shingle, np.repeat(offsets[1:], shingles))
    parts = map(joined.__getitem__, map(slice, ends[start].tolist(), (ends[stop] - 1).tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), np.uint64, len(start))
    return hashes, shingles


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per text, the bits set in over half of its hashes; 0 for no hash."""
    out = np.zeros(len(counts), np.uint64)
    full = counts > 0
    if not full.any():
        return out
    sizes = counts[full]
    begin = np.cumsum(sizes) - sizes
    runs = -(-sizes // LANE_LIMIT)
    run_begin = np.cumsum(runs) - runs
    inner = np.arange(runs.sum()) - np.repeat(run_begin, runs)
    starts = np.repeat(begin, runs) + inner * LANE_LIMIT
    bits = np.zeros(len(sizes), np.uint64)
    for shift in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & LANES, starts)
        tally = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64),
                                run_begin, axis=0)
        for byte in range(8):
            over = 2 * tally[:, byte] > sizes
            bits |= over.astype(np.uint64) << np.uint64(8 * byte + shift)
    out[full] = bits
    return out


def _fingerprint(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for piece in text_slices(batches):
        bits = majority_bits(*shingle_hashes(piece.column("text"), shingle))
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), piece.column("text_hash"), pa.array(bits.view(np.int64))],
            names=["doc_id", "text_hash", "bits"])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, a hash of the text, and the fingerprint of every document.

    Texts are lower-cased (A-Z only); a text with fewer words than a shingle is
    one shingle, a null or blank text has fingerprint 0.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                         text_hash().alias("text_hash"))
    return source.mapInArrow(partial(_fingerprint, shingle=shingle),
                             "doc_id long, text_hash long, bits long")


def text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links between distinct fingerprints that connect every group."""
    filed = distinct.select("bits", F.explode(F.array(*[
        F.struct(F.lit(i).alias("entry"), F.col("bits").bitwiseAND(F.lit(_signed(mask))).alias("key"))
        for i, mask in enumerate(ENTRIES)])).alias("at")).select("at.entry", "at.key", "bits")
    shared = filed.groupBy("entry", "key").agg(F.count("*").alias("size")).where("size > 1")
    met = stored(filed.join(shared, ["entry", "key"]), "simhash-entries")

    left = met.where(F.col("size") <= PAIRED).select("entry", "key", F.col("bits").alias("src"))
    differ = F.col("src").bitwiseXOR(F.col("dst"))
    same_bytes = sum((differ.bitwiseAND(F.lit(_signed(0xFF << (8 * i)))) == 0).cast("int")
                     for i in range(8))
    pairs = (left.join(left.withColumnRenamed("src", "dst"), ["entry", "key"])
                 .where(F.col("src") < F.col("dst"))
                 .where(same_bytes >= 8 - max_bits)
                 .where(F.bit_count(differ) <= max_bits)
                 .select("src", "dst"))

    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)) for i in range(64)])
    near = (met.where(F.col("size") > PAIRED).select("bits").distinct()
               .select("bits", F.explode(flips).alias("flip"))
               .select("bits", F.col("bits").bitwiseXOR(F.col("flip")).alias("near")))
    together = Window.partitionBy("near")
    if max_bits == 2:
        hub = F.min("bits").over(together)
    else:  # one bit: only the value itself is within reach of all that meet
        hub = F.max(F.when(F.col("bits") == F.col("near"), F.col("bits"))).over(together)
    through = near.withColumn("dst", hub).where("bits <> dst").select(F.col("bits").alias("src"), "dst")
    return pairs.unionByName(through).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per document: ``doc_id, text_hash, bits, component, component_id``,
    where ``component`` is the smallest fingerprint in the document's group and
    ``component_id`` the smallest id, null if all ids of the group are null.
    Repeated rows and ids stay; an empty table gives an empty result.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    marked = stored(fingerprints(docs, shingle), "simhash-fingerprints")
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    links = stored(_links(distinct, max_bits), "simhash-links")
    ends = links.select(F.col("src").alias("v")).union(links.select("dst")).distinct()
    groups = connected_components(ends, links).withColumnRenamed("v", "bits")
    named = distinct.join(groups, "bits", "left").withColumn(
        "component", F.coalesce("component", "bits"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(named.join(smallest, "component").select("bits", "component", "component_id"), "bits") \
                 .select("doc_id", "text_hash", "bits", "component", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents left when one of each near-duplicate group stays.

    The document with the smallest id stays, a null id being the last choice;
    between texts of one id the one with the smallest text hash, and between
    repeated rows any one.  Returns the columns of ``docs``.
    """
    groups = near_duplicates(docs, shingle, max_bits)
    key = F.struct(F.col("doc_id").isNull().alias("__no_id"),
                   F.coalesce("doc_id", F.lit(0)).cast("long").alias("__id"),
                   F.col("text_hash").alias("__text"))
    stays = groups.groupBy("component").agg(F.min(key).alias("k")).select("k.*")
    keyed = docs.withColumns({"__no_id": F.col("doc_id").isNull(),
                              "__id": F.coalesce("doc_id", F.lit(0)).cast("long"),
                              "__text": text_hash()})
    names = ["__no_id", "__id", "__text"]
    first = Window.partitionBy(*names).orderBy(*names)
    return (keyed.join(stays, names, "left_semi")
                 .withColumn("__row", F.row_number().over(first)).where("__row = 1")
                 .drop(*names, "__row"))
