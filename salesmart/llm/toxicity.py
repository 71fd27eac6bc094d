"""Toxic documents, and the sentences that make them toxic.

Only documents carry labels, so sentences are learned as instances of a bag: a
sentence has a probability from the weights of its words, a document is toxic
unless all of its sentences are clean (noisy-or), and the weights are fitted so
that documents come out as labelled.  The same weights then point at the
offending sentences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tables import labelled_sample
from salesmart.llm.words import Words, filled, split_words, sums, text_slices

SLOTS = 1 << 17
# Most labelled documents the model is fitted on.
TRAINING_ROWS = 6000
# Log-odds of a sentence without telling words; low, as texts have many.
START_BIAS = -7.0
# A word is learned from if it is this many standard errors more common in
# toxic documents than in others.
TELLING = 4.0
OFFENDING = 0.5
# Toxic documents are rare, so each counts as several.
TOXIC_WEIGHT = 4.0
LETTERS = re.compile(r"[^\W_]+")
# Lengths of the starts of a word that count as its stems.
STEMS = (4, 5, 6)
# Loss per unit of weight, relative to the mean loss of a document.
SHRINK = 2e-5
SCORED = "doc_id long, text_hash long, score double, offending array<struct<sentence: long, text: string>>"


def _sentences(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words, where each sentence starts, and the sentences before each text.

    A sentence ends after a word that ends in ``.``, ``!`` or ``?``, and at a
    line break.
    """
    # a lone full stop marks each line break
    words = split_words(pc.replace_substring(filled(texts), "\n", " . "))
    ends = np.asarray(pc.match_substring_regex(words.vocabulary, r"[.!?][\"')\]]*$"), dtype=bool)
    after = np.concatenate([[True], ends[words.codes][:-1]]) if len(words.codes) else np.empty(0, bool)
    after[words.offsets[:-1][np.diff(words.offsets) > 0]] = True
    starts = np.flatnonzero(after)
    return words, np.append(starts, len(words.codes)), np.searchsorted(starts, words.offsets)


def _parts(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the plain lower-case words in each word and of their stems, and offsets.

    A stem is the start of a word, so that inflected and compound forms count too.
    """
    slot = lambda text: xxhash.xxh64_intdigest(text) % SLOTS
    found = []
    for word in pc.utf8_lower(vocabulary).to_pylist():
        parts = [word] if word.isalpha() else LETTERS.findall(word)
        found.append({slot(part[:n]) for part in parts for n in (*STEMS, None)})
    slots = np.fromiter((s for parts in found for s in parts), np.int64)
    return slots, np.concatenate([[0], np.cumsum([len(parts) for parts in found])]).astype(np.int64)


def _chance(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -40, 40)))


def _noisy_or(chances: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Chance that at least one sentence of each text is toxic."""
    return -np.expm1(sums(np.log1p(-np.minimum(chances, 1 - 1e-12)), offsets))


def _spelled(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every sentence of some texts as slots, with its number, and each sentence's text."""
    words, starts, texts_at = _sentences(texts)
    slots, inner = _parts(words.vocabulary)
    lengths = np.diff(inner)[words.codes]
    begin = np.concatenate([[0], np.cumsum(lengths)])
    spelled = slots[np.arange(begin[-1]) - np.repeat(begin[:-1] - inner[words.codes], lengths)]
    sentence = np.repeat(np.arange(len(starts) - 1), np.diff(begin[starts]))
    document = np.repeat(np.arange(len(texts)), np.diff(texts_at))
    return spelled.astype(np.int32), sentence.astype(np.int32), document.astype(np.int32)


def _telling(held: dict[int, np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Which slots more toxic than other documents hold, beyond chance."""
    toxic, clean = labels.sum(), len(labels) - labels.sum()
    share = np.clip((held[0] + held[1]) / len(labels), 1e-12, 1 - 1e-12)
    error = np.sqrt(share * (1 - share) * (1 / toxic + 1 / clean))
    return held[1] / toxic - held[0] / clean > TELLING * error


def fit(texts: pa.Array, labels: np.ndarray, steps: int = 400) -> np.ndarray:
    """Word weights, followed by the bias, from texts and their labels.

    Weights start at 0, never fall below it and are pulled back to it.  Without
    both labels no word has a weight.
    """
    weights, bias = np.zeros(SLOTS), START_BIAS
    labels = np.asarray(labels, int)
    if len(np.unique(labels)) < 2:
        return np.append(weights, bias)
    held = {0: np.zeros(SLOTS), 1: np.zeros(SLOTS)}
    parts, sentences, documents = [], 0, []
    for first in range(0, len(texts), 256):
        spelled, sentence, document = _spelled(texts.slice(first, 256))
        pairs = np.unique(document[sentence].astype(np.int64) * SLOTS + spelled)
        owner = labels[first + pairs // SLOTS]
        for label in held:
            held[label] += np.bincount(pairs[owner == label] % SLOTS, minlength=SLOTS)
        parts.append((spelled, sentence + sentences))
        documents.append(document + first)
        sentences += len(document)
    telling, document = _telling(held, labels), np.concatenate(documents)
    spelled, sentence = (np.concatenate(x) for x in zip(*[(w[telling[w]], s[telling[w]]) for w, s in parts]))
    del parts
    slots = np.flatnonzero(telling)
    column = np.searchsorted(slots, spelled)
    texts_at = np.searchsorted(document, np.arange(len(labels) + 1))
    w, first, second = np.zeros(len(slots) + 1), np.zeros(len(slots) + 1), np.zeros(len(slots) + 1)
    w[-1] = bias
    for step in range(1, steps + 1):  # Adam on all rows
        chances = _chance(np.bincount(sentence, w[:-1][column], sentences) + w[-1])
        toxic = np.clip(_noisy_or(chances, texts_at), 1e-6, 1 - 1e-9)
        # slope of the log loss by each sentence's log-odds
        pull = np.where(labels == 1, -TOXIC_WEIGHT * (1 - toxic) / toxic, 1.0)[document] * chances
        slope = np.append(np.bincount(column, pull[sentence], len(slots)), pull.sum()) / len(labels)
        slope[:-1] += SHRINK
        first += 0.1 * (slope - first)
        second += 0.01 * (slope ** 2 - second)
        w -= 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
        w[:-1] = np.maximum(w[:-1], 0)
    weights[slots] = w[:-1]
    return np.append(weights, w[-1])


def score_texts(weights: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
    """Toxicity of each text, and its offending sentences by number and words."""
    words, starts, texts_at = _sentences(texts)
    slots, inner = _parts(words.vocabulary)
    value = sums(weights[slots], inner)
    chances = _chance(sums(value[words.codes], starts) + weights[-1])
    offending: list[list[dict]] = [[] for _ in range(len(texts))]
    for s in np.flatnonzero(chances >= OFFENDING):
        text = int(np.searchsorted(texts_at, s, side="right")) - 1
        said = words.vocabulary.take(pa.array(words.codes[starts[s]:starts[s + 1]])).to_pylist()
        offending[text].append({"sentence": int(s - texts_at[text]), "text": " ".join(said)})
    return _noisy_or(chances, texts_at), offending


def train(docs: DataFrame, labels: DataFrame, learn: Column, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Fit on at most ``rows`` documents that ``labels.toxic`` marks, where ``learn`` holds."""
    sample = labelled_sample(docs, labels, "toxic", learn, rows)
    return fit(sample.column("text").combine_chunks(), np.asarray(sample.column("label")))


def with_toxicity(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Toxicity ``score`` (0 to 1) and ``offending`` sentences of every document.

    Whole texts are scored.  A null or empty text has no sentence and score 0.
    Sentences are numbered from 0 within their text.  Repeated rows are scored
    each; columns other than ``doc_id`` and ``text`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("sentence", pa.int64()), ("text", pa.string())]))
        for piece in text_slices(batches):
            scores, offending = score_texts(shared.value, piece.column("text"))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("text_hash"), pa.array(scores),
                 pa.array(offending, kind)], names=["doc_id", "text_hash", "score", "offending"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")) \
               .mapInArrow(score, SCORED)
