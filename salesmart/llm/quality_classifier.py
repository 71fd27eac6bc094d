"""Score the quality of documents with random-indexing word vectors.

Words and their shapes (``Abc!!`` has shape ``Aa!!``) are terms.  Every term has a
sparse random index vector, and its word vector is the sum of the index vectors
met around it in the whole corpus, labelled or not.  A document is the mean and the spread of
the vectors of its words, how often a word's index vector equals the one before
it, and its length; a two-layer network turns that into a logit, which a
temperature fitted on texts kept aside makes a probability.

Terms are hashed into a fixed number of slots, so the model has the same size
whatever the corpus, and unseen words still count by their shape.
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
from salesmart.llm.words import hash_vocabulary, split_words, sums, text_slices

SLOTS = 1 << 15
SIZE = 24
# Non-zero entries of an index vector.
ONES = 4
# Neighbours on each side that shape a word vector.
REACH = 2
HIDDEN = 32
PUNCTUATION = ".,;:!?\"'()"
# Most labelled documents the model is fitted on.
TRAINING_ROWS = 4000


class Model(NamedTuple):
    word_vectors: np.ndarray
    shape_vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: float
    temperature: float


def shapes(words: pa.Array) -> pa.Array:
    """Words with each run of small letters, capitals and digits written as one character."""
    for kind, sign in ((r"[\p{Ll}\p{Lo}]+", "a"), (r"\p{Lu}+", "A"), (r"\p{Nd}+", "0")):
        words = pc.replace_substring_regex(words, kind, sign)
    return words


def _slots(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The slot of each word, without case and punctuation around it, and of its shape."""
    slots = lambda texts: (hash_vocabulary(texts) % np.uint64(SLOTS)).astype(np.int64)
    kinds = shapes(vocabulary).dictionary_encode()
    return (slots(pc.utf8_trim(pc.utf8_lower(vocabulary), PUNCTUATION)),
            slots(kinds.dictionary)[np.asarray(kinds.indices)])


def _index_vectors(seed: int) -> np.ndarray:
    """Sparse random vectors of -1, 0 and 1, one per slot."""
    rng = np.random.default_rng(seed)
    vectors = np.zeros((SLOTS, SIZE), np.float32)
    places = rng.random((SLOTS, SIZE)).argpartition(ONES, axis=1)[:, :ONES]
    np.put_along_axis(vectors, places, rng.choice(np.float32([-1, 1]), (SLOTS, ONES)), axis=1)
    return vectors


def _context_sums(terms: np.ndarray, offsets: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Sum the index vectors of each term's neighbours, as whole numbers."""
    places = np.nonzero(index)[1].reshape(SLOTS, ONES)
    signs = np.take_along_axis(index, places, axis=1)
    total = np.zeros(SLOTS * SIZE)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    for gap in range(1, REACH + 1):
        near = np.flatnonzero(text[gap:] == text[:-gap])
        for at, other in ((near, near + gap), (near + gap, near)):
            cells = terms[at][:, None] * SIZE + places[terms[other]]
            total += np.bincount(cells.ravel(), signs[terms[other]].ravel(), SLOTS * SIZE)
    return total.reshape(SLOTS, SIZE).astype(np.int64)


def context_vectors(docs: DataFrame, seed: int = 11) -> list[np.ndarray]:
    """Vectors of words and of shapes, learned from all documents; unit length, zero if unseen.

    A task hands on one sum per slot it has met, so neither the tasks nor the
    result grow with the corpus.  Sums of whole numbers do not depend on order.
    """
    names = [f"v{k}" for k in range(SIZE)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = [_index_vectors(seed + i) for i in range(2)]
        total = np.zeros((2, SLOTS, SIZE), np.int64)
        for piece in text_slices(batches):
            words = split_words(piece.column("text"))
            for i, slots in enumerate(_slots(words.vocabulary)):
                total[i] += _context_sums(slots[words.codes], words.offsets, index[i])
        total = total.reshape(-1, SIZE)
        met = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(met), *(pa.array(total[met, k]) for k in range(SIZE))],
                                         names=["slot", *names])

    sums_of_slots = (docs.select("text").mapInArrow(add_up, ", ".join(f"{n} long" for n in ["slot", *names]))
                         .groupBy("slot").agg(*[F.sum(n).alias(n) for n in names]).toArrow())
    vectors = np.zeros((2 * SLOTS, SIZE))
    vectors[np.asarray(sums_of_slots.column("slot"), dtype=np.int64)] = np.column_stack(
        [np.asarray(sums_of_slots.column(n), dtype=float) for n in names])
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return list((vectors / np.maximum(length, 1e-9)).astype(np.float32).reshape(2, SLOTS, SIZE))


def _pooled(texts: pa.Array, word_vectors: np.ndarray, shape_vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of the vectors of each text, its echoes and its length."""
    words = split_words(texts)
    word_slots, shape_slots = _slots(words.vocabulary)
    vectors = np.hstack([word_vectors[word_slots], shape_vectors[shape_slots]])
    counts = np.diff(words.offsets)
    size = np.maximum(counts, 1)[:, None]
    mean = sums(vectors[words.codes], words.offsets) / size
    spread = np.sqrt(np.maximum(sums((vectors ** 2)[words.codes], words.offsets) / size - mean ** 2, 0))
    slots = word_slots[words.codes]
    echo = np.concatenate([[False], slots[1:] == slots[:-1]])[:len(slots)].astype(float)
    echo[words.offsets[:-1][counts > 0]] = 0
    return np.hstack([mean, spread, sums(echo, words.offsets)[:, None] / size,
                      np.log1p(counts)[:, None]])


def _logits(model: Model, pooled: np.ndarray) -> np.ndarray:
    inner = np.tanh((pooled - model.centre) / model.scale @ model.inner + model.inner_bias)
    return inner @ model.outer + model.outer_bias


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(texts: pa.Array, labels: np.ndarray, vectors: list[np.ndarray], seed: int = 11, steps: int = 400) -> Model:
    """Fit network and temperature on labelled texts, given the vectors of words and shapes.

    One text in five is kept aside for the temperature.  With no text, or only
    one label, the model answers with the share of good texts.
    """
    rng = np.random.default_rng(seed)
    labels = np.asarray(labels, float)
    parts = [_pooled(texts.slice(i, 256), *vectors) for i in range(0, max(len(texts), 1), 256)]
    x = np.vstack(parts)
    centre = x.mean(0) if len(x) else np.zeros(x.shape[1])
    scale = x.std(0) + 0.05 if len(x) else np.ones(x.shape[1])
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start = Model(*vectors, centre, scale, rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)),
                  np.zeros(HIDDEN), np.zeros(HIDDEN), float(np.log(share / (1 - share))), 1.0)
    if len(np.unique(labels)) < 2:
        return start
    aside = rng.random(len(labels)) < 0.2
    if len(np.unique(labels[~aside])) < 2:
        aside[:] = False
    z, y = ((x - centre) / scale)[~aside], labels[~aside]
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())) ** 0.5
    weight /= weight.sum()
    params = [start.inner, start.inner_bias, rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    first, second = ([np.zeros_like(p) for p in params] for _ in range(2))
    for step in range(1, steps + 1):  # Adam on all rows
        hidden = np.tanh(z @ params[0] + params[1])
        error = (_sigmoid(hidden @ params[2] + params[3]) - y) * weight
        back = np.outer(error, params[2]) * (1 - hidden ** 2)
        slopes = [z.T @ back + 1e-4 * params[0], back.sum(0),
                  hidden.T @ error + 1e-4 * params[2], np.array([error.sum()])]
        for p, g, m, v in zip(params, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    model = start._replace(inner=params[0], inner_bias=params[1], outer=params[2],
                           outer_bias=float(params[3][0]))
    if aside.any():
        logits, y = _logits(model, x[aside]), labels[aside]
        tried = np.geomspace(0.5, 8, 41)
        loss = [np.mean(np.logaddexp(0, logits / t) - y * logits / t) for t in tried]
        model = model._replace(temperature=float(tried[int(np.argmin(loss))]))
    return model


def score_texts(model: Model, texts: pa.Array) -> np.ndarray:
    """Probability that each text is good."""
    pooled = _pooled(texts, model.word_vectors, model.shape_vectors)
    return _sigmoid(_logits(model, pooled) / model.temperature)


def train(docs: DataFrame, labels: DataFrame, learn: Column,
          rows: int = TRAINING_ROWS) -> Model:
    """Fit on at most ``rows`` documents that ``labels.quality`` marks, where ``learn`` holds.

    The word vectors need no labels and are learned from all of ``docs``.
    """
    sample = labelled_sample(docs, labels, "quality", learn, rows)
    return fit(sample.column("text"), np.asarray(sample.column("label")), context_vectors(docs))


def with_quality(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``text_hash`` and quality ``score`` (0 to 1) of every document.

    Only ``text`` is scored, whole; a null or empty text counts as a text
    without words.  Repeated rows are scored each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = Model(*shared.value)
        for piece in text_slices(batches, max_bytes=1 << 20):
            scores = pa.array(score_texts(fitted, piece.column("text")))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("text_hash"), scores],
                names=["doc_id", "text_hash", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")) \
               .mapInArrow(score, "doc_id long, text_hash long, score double")


def keep_good(docs: DataFrame, model: Model, threshold: float) -> DataFrame:
    """The documents whose score reaches ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = Model(*shared.value)
        for piece in text_slices(batches, max_bytes=1 << 20):
            yield piece.filter(pa.array(score_texts(fitted, piece.column("text")) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
