"""Group the spelling variants of words, by a dictionary of trie-node pairs.

The words form two tries, one read forwards and one backwards.  A word is known by
its pairs of nodes: the prefix before a place and the suffix behind it.  Two words
that differ in one letter have a pair in common if that letter is skipped in both;
if one has a letter more, the pair that skips it is the other's pair at the place
where it would be inserted.  So all words one edit apart meet in a join of number
pairs.  At most one word for each letter of the alphabet meets under a pair.

Nodes are numbered by a running sum over the letters that lead to them, so a path has
the same number in every task and needs no table of nodes; every pair found is
checked against the words themselves.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tables import stored
from salesmart.llm.words import text_slices

LETTERS = r"A-Za-zÀ-ÿ"
# Distinct words a task counts before it hands them on.
COUNTED = 1 << 17
# Letters of words whose nodes are numbered together.
LETTERS_AT_ONCE = 1 << 18
STEP = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xBF58476D1CE4E5B9)


def _count(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    run = re.compile(f"[{LETTERS}]{{{shortest},}}")
    seen: Counter[str] = Counter()
    pack = lambda: pa.RecordBatch.from_arrays(
        [pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])
    for piece in text_slices(batches):
        for text in pc.ascii_lower(piece.column("text")):
            if text.is_valid:
                seen.update(found[0] for found in run.finditer(text.as_py()))
        if len(seen) > COUNTED:
            yield pack()
            seen.clear()
    yield pack()


def count_words(docs: DataFrame, shortest: int = 6, least: int = 5) -> DataFrame:
    """Words of all texts with at least ``shortest`` letters and ``least`` occurrences.

    A word is a longest run of Latin letters; only A to Z are lower-cased.  ``docs``
    has ``text``; a null text has no words, repeated rows count each.  Returns
    ``word, n``.
    """
    counts = docs.select("text").mapInArrow(partial(_count, shortest=shortest), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _node_pairs(words: list[str], numbers: np.ndarray) -> dict[str, np.ndarray]:
    """The node pairs of words, with a letter skipped and without.

    ``skips`` is 0 for a pair without a skipped letter, 2 for one that skips the
    first of several equal letters, or a single one, and 1 for the others: skipping
    any of equal letters gives the same word.
    """
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    powers = np.multiply.accumulate(np.full(sizes.max(initial=0) + 1, STEP))
    weight = (letters + np.uint64(1)) * MIX
    weight ^= weight >> np.uint64(31)
    place = np.arange(len(letters)) - np.repeat(starts[:-1], sizes)
    running = lambda terms: np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
    forward = running(weight * powers[place])
    backward = running(weight * powers[np.repeat(sizes, sizes) - 1 - place])
    before = lambda at, word: forward[at] - forward[starts[word]]
    behind = lambda at, word: backward[starts[word + 1]] - backward[at]

    skipped, owner = np.arange(len(letters)), np.repeat(np.arange(len(words)), sizes)
    fresh = np.ones(len(letters), bool)
    fresh[1:] = (letters[1:] != letters[:-1]) | (place[1:] == 0)
    gap_owner = np.repeat(np.arange(len(words)), sizes + 1)
    gap = np.arange(len(gap_owner)) - gap_owner  # one more place than letters in each word
    return {"prefix": np.concatenate([before(skipped, owner), before(gap, gap_owner)]).view(np.int64),
            "suffix": np.concatenate([behind(skipped + 1, owner), behind(gap, gap_owner)]).view(np.int64),
            "skips": np.concatenate([1 + fresh, np.zeros(len(gap), np.int64)]).astype(np.int32),
            "number": numbers[np.concatenate([owner, gap_owner])],
            "place": np.concatenate([place, gap - starts[:-1][gap_owner]]).astype(np.int32)}


def _number_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in text_slices(batches, "word", LETTERS_AT_ONCE):
        pairs = _node_pairs(piece.column("word").to_pylist(), np.asarray(piece.column("number")))
        yield pa.RecordBatch.from_pydict(pairs)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by one letter inserted, deleted or replaced.

    ``words`` has distinct ``number`` and ``word``.  Returns ``number, near``, each
    pair in both directions.
    """
    pairs = stored(words.select("number", "word").mapInArrow(
        _number_nodes, "prefix long, suffix long, skips int, number long, place int"), "trie-node-pairs")
    met = lambda skips: pairs.where(skips).select("prefix", "suffix", F.col("number").alias("near"))
    skipping = lambda skips: pairs.where(skips).select("prefix", "suffix", "number", "place")
    replaced = skipping("skips > 0").join(met("skips > 0"), ["prefix", "suffix"]).where("number <> near")
    longer = skipping("skips = 2").join(met("skips = 0"), ["prefix", "suffix"])
    found = replaced.select("number", "near", "place", F.lit(True).alias("replaced")).unionByName(
        longer.select("number", "near", "place", F.lit(False).alias("replaced")))
    spelt = lambda name: words.select(F.col("number").alias(name), F.col("word").alias(f"{name}_word"))
    skip = lambda word: F.concat(F.substring(word, F.lit(1), F.col("place")), F.substring(word, F.col("place") + 2, F.length(word)))
    same = skip("number_word") == F.when(F.col("replaced"), skip("near_word")).otherwise(F.col("near_word"))
    checked = found.join(spelt("number"), "number").join(spelt("near"), "near").where(same)
    both_ways = F.array(F.struct("number", "near"), F.struct(F.col("near").alias("number"), F.col("number").alias("near")))
    ways = F.when(F.col("replaced"), F.slice(both_ways, 1, 1)).otherwise(both_ways)  # a replacement is found from both words
    return checked.select(F.explode(ways).alias("pair")).select("pair.*")


def group_variants(counts: DataFrame, times: int = 5) -> DataFrame:
    """The usual form of every word, and the word that its forms lead to.

    ``counts`` has distinct ``word`` and its number of occurrences ``n``; null words
    are left out.  A word's form is the most frequent word one edit away, the first in
    code-point order among equals, if it is at least ``times`` as frequent; else null.
    Returns ``word, form, root, n, n_near, form_n``: ``root`` follows the forms to the
    last one and is the word itself if it has none, ``n_near`` counts the words one
    edit away.  An empty table gives no rows.
    """
    if times < 2:
        raise ValueError("times must be at least 2, or forms could lead in circles")
    words = stored(counts.where(F.col("word").isNotNull()).select("word", "n")
                         .withColumn("number", F.monotonically_increasing_id()), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near_word").alias("word")))
    near = (near_words(words).join(words.select(F.col("number").alias("near"), F.col("word").alias("near_word"),
                                                F.col("n").alias("near_n")), "near")
                             .groupBy("number").agg(F.count("*").alias("n_near"), best.alias("best")))
    usual = -F.col("best.n") >= times * F.col("n")
    judged = stored(words.join(near, "number", "left").select(
        "word", F.when(usual, F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, -F.col("best.n")).alias("form_n")),
        "spelling-forms")
    # every form is more frequent than its word, so chains are short; each round doubles the steps taken
    roots = judged.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = stored(roots, "spelling-roots")
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            break
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
