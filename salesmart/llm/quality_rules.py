"""Rule-based quality filter with a learned verdict.

Every document is reduced to statistics of its words and lines.  Fixed rules
reject texts that are very short or largely repeated; for the rest, gradient-
boosted trees over the statistics decide.  Chosen statistics can only count
against a text (more symbols, more repetition), which the trees keep as monotonic
constraints.  The trees are flattened into node arrays, so a task scores
all its texts together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tables import labelled_sample
from salesmart.llm.words import (covered, filled, hash_vocabulary, split_words, sums, text_slices,
                                 window_hashes)

WINDOW = 8
LEAST_WORDS = 20
# Percent of words that may lie in repeated windows.
MOST_REPEATED = 30
SYMBOLS = r"[#*$%&|<>]"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Statistics the trees see, and whether more of one may only lower (-1) or do
# anything (0) to the score.
FEATURES = {"log_words": 0, "word_length": 0, "symbol_share": -1, "dup_line_share": -1,
            "repeat_share": -1, "echo_share": -1, "upper_share": -1, "distinct_share": 0}
TREES, DEPTH, BINS, RATE, LEAST_ROWS = 60, 3, 32, 0.2, 5
TRAINING_ROWS = 6000
KEEP_FROM = 0.5


class Forest(NamedTuple):
    """Complete binary trees: node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    value: np.ndarray  # trees x leaves
    start: float


def statistics(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The counts named in ``COUNTS``, and the features of the trees, per text."""
    texts = filled(texts)
    words = split_words(texts)
    total, n = len(words.codes), np.diff(words.offsets)
    per_word = lambda values: sums(np.asarray(values, dtype=np.int64)[words.codes], words.offsets)
    vocabulary = words.vocabulary
    chars = per_word(pc.utf8_length(vocabulary))
    symbols = per_word(pc.count_substring_regex(vocabulary, SYMBOLS))
    shouted = per_word(pc.and_(pc.utf8_is_upper(vocabulary), pc.greater(pc.utf8_length(vocabulary), 1)))

    lines = pc.split_pattern(texts, "\n")
    flat = pc.list_flatten(lines)
    owner = np.repeat(np.arange(len(texts)), np.asarray(pc.list_value_length(lines), dtype=np.int64))
    worded = np.asarray(pc.not_equal(pc.ascii_trim_whitespace(flat), ""), dtype=bool)
    code = np.asarray(flat.dictionary_encode().indices, dtype=np.int64)
    place = (owner * (len(flat) + 1) + code)[worded]
    n_lines = np.bincount(owner[worded], minlength=len(texts))
    distinct_lines = np.bincount(np.unique(place) // (len(flat) + 1), minlength=len(texts))

    # windows found twice in one text have equal hashes and the same owner
    starts, hashes = window_hashes(hash_vocabulary(vocabulary)[words.codes], words.offsets, WINDOW)
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), n)
    hashes = hashes ^ (text[starts] * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    twice = np.zeros(len(starts), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    repeated = sums(covered(np.sort(starts[twice]), WINDOW, total).astype(np.int64), words.offsets)

    echo = np.concatenate([[False], words.codes[1:] == words.codes[:-1]])[:total].astype(np.int64)
    echo[words.offsets[:-1][n > 0]] = 0
    held = np.unique(text.astype(np.int64) * (len(vocabulary) + 1) + words.codes)
    distinct = np.bincount(held // (len(vocabulary) + 1), minlength=len(texts))
    counts = dict(zip(COUNTS, (n, chars, symbols, n_lines - distinct_lines, repeated)))
    some, some_lines = np.maximum(n, 1), np.maximum(n_lines, 1)
    features = np.column_stack([
        np.log1p(n), chars / some, symbols / some, counts["n_dup_lines"] / some_lines,
        repeated / some, sums(echo, words.offsets) / some, shouted / some, distinct / some])
    return counts, features


def _grow(x: np.ndarray, edges: list[np.ndarray], slope: np.ndarray, curve: np.ndarray,
          signs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One tree of binned rows ``x``, fitted to the loss's slope and curvature."""
    inner = 2 ** DEPTH - 1
    feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
    value = np.zeros(2 ** DEPTH)
    best_value = lambda g, h, low, high: np.clip(-g / (h + 1.0), low, high)

    def split(node: int, rows: np.ndarray, low: float, high: float) -> None:
        g, h = slope[rows].sum(), curve[rows].sum()
        if node >= inner:
            value[node - inner] = best_value(g, h, low, high)
            return
        gain_of = lambda g, h, v: -(g * v + 0.5 * (h + 1.0) * v * v)
        own = best_value(g, h, low, high)
        best, choice = 1e-6, None
        for f, sign in enumerate(signs):
            cells = x[rows, f]
            count = np.cumsum(np.bincount(cells, minlength=BINS))[:-1]
            left_g = np.cumsum(np.bincount(cells, slope[rows], BINS))[:-1]
            left_h = np.cumsum(np.bincount(cells, curve[rows], BINS))[:-1]
            left, right = best_value(left_g, left_h, low, high), best_value(g - left_g, h - left_h, low, high)
            gain = gain_of(left_g, left_h, left) + gain_of(g - left_g, h - left_h, right) - gain_of(g, h, own)
            gain[(count < LEAST_ROWS) | (len(rows) - count < LEAST_ROWS) | (sign * (right - left) < 0)] = 0
            at = int(np.argmax(gain))
            if gain[at] > best and at < len(edges[f]):
                best, choice = gain[at], (f, at, left[at], right[at])
        if choice is None:  # every row goes left
            split(2 * node + 1, rows, low, high)
            return
        f, at, left, right = choice
        feature[node], threshold[node] = f, edges[f][at]
        # both sides keep to their side of the middle, so later splits stay monotonic
        middle = (left + right) / 2
        goes_left = x[rows, f] <= at
        bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle)),
                  0: ((low, high), (low, high))}[int(signs[f])]
        split(2 * node + 1, rows[goes_left], *bounds[0])
        split(2 * node + 2, rows[~goes_left], *bounds[1])

    split(0, np.arange(len(x)), -4.0, 4.0)
    return feature, threshold, value


def fit(features: np.ndarray, labels: np.ndarray) -> Forest:
    """Boost trees on the log loss; with one label only, the share of good texts decides."""
    labels = np.asarray(labels, float)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(share / (1 - share)))
    trees = []
    if len(np.unique(labels)) == 2:
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in features.T]
        binned = np.column_stack([np.searchsorted(e, c) for e, c in zip(edges, features.T)])
        signs = np.array(list(FEATURES.values()))
        logits = np.full(len(labels), start)
        for _ in range(TREES):
            chance = 1 / (1 + np.exp(-logits))
            feature, threshold, value = _grow(binned, edges, chance - labels, chance * (1 - chance), signs)
            trees.append((feature, threshold, RATE * value))
            logits += _descend(features, *trees[-1])
    if not trees:
        trees = [(np.zeros(2 ** DEPTH - 1, np.int64), np.full(2 ** DEPTH - 1, np.inf), np.zeros(2 ** DEPTH))]
    return Forest(*map(np.stack, zip(*trees)), start)


def _descend(x: np.ndarray, feature: np.ndarray, threshold: np.ndarray, value: np.ndarray) -> np.ndarray:
    node, rows = np.zeros(len(x), np.int64), np.arange(len(x))
    for _ in range(DEPTH):
        node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
    return value[node - len(feature)]


def good_chance(forest: Forest, features: np.ndarray) -> np.ndarray:
    """Probability that texts with these features are good."""
    logits = forest.start + sum(
        _descend(features, *tree) for tree in zip(forest.feature, forest.threshold, forest.value))
    return 1 / (1 + np.exp(-logits))


def train(docs: DataFrame, labels: DataFrame, learn: Column | None = None,
          rows: int = TRAINING_ROWS) -> Forest:
    """Fit on at most ``rows`` documents that ``labels.quality`` marks."""
    learn = F.lit(True) if learn is None else learn
    sample = labelled_sample(docs, labels, "quality", learn, rows)
    texts = sample.column("text")
    features = [statistics(texts.slice(i, 256))[1] for i in range(0, max(len(texts), 1), 256)]
    return fit(np.vstack(features), np.asarray(sample.column("label")))


def apply_rules(docs: DataFrame, forest: Forest) -> DataFrame:
    """Statistics and verdict of every document, one row each.

    Returns ``doc_id``, the counts ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols``, ``n_dup_lines`` (lines with a word that repeat an
    earlier line) and ``n_repeat_words`` (words in eight-word windows found twice
    or more), ``base_failed`` (the fixed rules reject it), ``score`` and ``kept``.
    A null text has no words and fails.  Columns other than ``doc_id`` and
    ``text`` are ignored; repeated rows get a row each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(forest))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = Forest(*shared.value)
        for piece in text_slices(batches):
            counts, features = statistics(piece.column("text"))
            n, score = counts["n_words"], good_chance(fitted, features)
            failed = (n < LEAST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED * n)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), *(pa.array(counts[c]) for c in COUNTS), pa.array(failed),
                 pa.array(~failed & (score >= KEEP_FROM)), pa.array(score)],
                names=["doc_id", *COUNTS, "base_failed", "kept", "score"])

    schema = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS),
                        "base_failed boolean", "kept boolean", "score double"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(apply, schema)
