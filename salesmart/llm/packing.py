"""Pack documents into training sequences with a steady mix of sources.

The tokens of each source queue up, cut into quanta of a fixed length.  Sequences
are filled by deficit round-robin: in every round a source earns tokens in
proportion to its target, hands over the whole quanta it can afford and keeps the
rest as a deficit for the next round.  A source that deserves less than a quantum
a round thus comes up every few rounds, and the shares hold over any stretch of
sequences.

No task walks the rounds one by one.  The round in which a quantum is handed over
follows from its number in the queue, and that number from the quanta that earlier
tasks put into the same queue; so deficits carry over from task to task.  Quanta
divide a sequence evenly, which lets each task cut and check-sum its own tokens
before their places are known.  The unfinished quantum that a task leaves in a queue
travels with its tokens and goes into the last sequences, cut wherever those end.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.tables import running_total, stored

SEQUENCE = 1024
QUANTUM = 128
# Id that closes every document.
CLOSING_ID = 0
TOKEN_BYTES = 4
# Longer texts are encoded in parts, to bound memory.
PART_CHARS = 1 << 20
ROWS_OUT = 1 << 15
# How byte-level tokenisers split a text before pairing bytes.
WORD_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BREAK = re.compile(r"(?<=\S) ")
PIECES = ("doc_id long, queue string, task int, quantum long, inner int, start long, length int, "
          "crc long, doc_tokens long, ids binary")


def _byte_pairs(spec: dict) -> tiktoken.Encoding | None:
    """A faster encoder with the same ids, if the tokeniser is a plain byte-pair one."""
    split, model = spec["pre_tokenizer"] or {}, spec["model"]
    if split != {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True} \
            or spec["normalizer"] or model["type"] != "BPE" or model["dropout"]:
        return None
    vocabulary, special = model["vocab"], {t["content"]: t["id"] for t in spec["added_tokens"]}
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    if sorted(merged, key=vocabulary.__getitem__) != merged:
        return None
    # such files write a byte as its Latin-1 letter, or as one from U+0100 on where there is none
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(0x100) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(map(byte.__getitem__, word)): i for word, i in vocabulary.items() if word not in special}
    return tiktoken.Encoding("byte pairs", pat_str=WORD_SPLIT, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Token ids of texts as little-endian 32-bit numbers, for a ``tokenizers`` file's content."""

    def __init__(self, tokenizer: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks in parallel
        self._exact = tokenizers.Tokenizer.from_str(tokenizer)
        self._fast = _byte_pairs(json.loads(tokenizer))

    def _part(self, text: str) -> bytes:
        if self._fast:
            try:
                return self._fast.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
            except ValueError:  # a run of spaces too long for its splitting rule
                pass
        return np.array(self._exact.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        # no token runs from a word into the space behind it, so long texts are cut there
        parts, start = [], 0
        while len(text) - start > PART_CHARS and (cut := BREAK.search(text, start + PART_CHARS)):
            parts.append(self._part(text[start:cut.start()]))
            start = cut.start()
        parts.append(self._part(text[start:]))
        return b"".join(parts)


def _cut(batches: Iterator[pa.RecordBatch], tokenizer: str, quantum: int, closing: bytes) -> Iterator[pa.RecordBatch]:
    """The pieces of every document, each inside one quantum of its queue."""
    schema = pa.schema([("doc_id", pa.int64()), ("queue", pa.string()), ("task", pa.int32()),
                        ("quantum", pa.int64()), ("inner", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int32()), ("crc", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())])
    pack = lambda rows: pa.RecordBatch.from_arrays(
        [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)], schema=schema)
    encode, task = Encoder(tokenizer), TaskContext.get().partitionId()
    filled: dict[str, int] = {}  # tokens in each queue so far
    waiting: dict[str, list[tuple]] = {}  # pieces of its unfinished quantum
    ready: list[tuple] = []
    for batch in batches:
        for doc_id, queue, text in zip(*(batch.column(c) for c in ("doc_id", "queue", "text"))):
            doc_id, queue = doc_id.as_py(), queue.as_py()
            ids = memoryview(encode(text.as_py() or "") + closing)
            total, at, start = len(ids) // TOKEN_BYTES, filled.get(queue, 0), 0
            held = waiting.setdefault(queue, [])
            while start < total:
                number, inner = divmod(at, quantum)
                length = min(quantum - inner, total - start)
                piece = ids[start * TOKEN_BYTES:(start + length) * TOKEN_BYTES]
                row = (doc_id, queue, task, number, inner, start, length, zlib.crc32(piece), total)
                at, start = at + length, start + length
                if inner + length == quantum:
                    ready.extend((*r[:-1], None) for r in held)
                    held.clear()
                    ready.append((*row, None))
                else:
                    held.append((*row, bytes(piece)))
                if len(ready) >= ROWS_OUT:
                    yield pack(ready)
                    ready.clear()
            filled[queue] = at
    ready.extend(row for held in waiting.values() for row in held)
    for first in range(0, len(ready), ROWS_OUT):
        yield pack(ready[first:first + ROWS_OUT])


def _rounds(pieces: DataFrame, targets: DataFrame | None, per_round: int) -> DataFrame:
    """The round in which each task's first quantum of a queue is due, and rounds per quantum."""
    filled = F.max(F.when(F.col("ids").isNull(), F.col("quantum") + 1))
    counts = pieces.groupBy("queue", "task").agg(F.coalesce(filled, F.lit(0)).alias("quanta"))
    earlier = Window.partitionBy("queue").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    whole = counts.groupBy("queue").agg(F.greatest(F.sum("quanta"), F.lit(1)).cast("double").alias("weight"))
    if targets is not None:
        named = targets.groupBy(_queue(F.col("source")).alias("queue")).agg(
            F.max("weight").cast("double").alias("weight"))
        whole = whole.select("queue").join(named, "queue", "left")
    per_quantum = whole.agg(F.sum("weight")).scalar() / (F.nullif(F.col("weight"), F.lit(0.0)) * per_round)
    # a queue starts with part of a quantum, so that small sources don't all come up at once
    head_start = F.pmod(F.xxhash64("queue"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return (counts.select("queue", "task", F.coalesce(F.sum("quanta").over(earlier), F.lit(0)).alias("earlier"))
                  .join(whole.select("queue", per_quantum.alias("per_quantum")), "queue")
                  .select("queue", "task", "per_quantum", (F.col("earlier") + head_start).alias("earlier")))


def _queue(source: Column) -> Column:
    """A name for a source's queue that is never null."""
    return F.coalesce(F.concat(F.lit("+"), source.cast("string")), F.lit("-"))


def pack(docs: DataFrame, tokenizer_file: str | None = None, source: str = "source",
         targets: DataFrame | None = None, sequence: int = SEQUENCE, quantum: int = QUANTUM) -> DataFrame:
    """Where every token of every document goes: a row for each piece of a document.

    ``docs`` has ``doc_id``, ``text`` and the source column; other columns are
    ignored.  ``tokenizer_file`` is a file of the ``tokenizers`` library, by default
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.  A document is
    its tokens and a closing 0; a null text is an empty one.  ``targets`` gives each
    ``source`` a ``weight``; by default a source's share of every sequence is its
    share of the corpus, so that all queues end together.  With targets a queue may
    run dry, and the others share its place; sources without a weight come last.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``:
    tokens ``start`` to ``start + length`` of the document stand in the sequence from
    ``offset`` on.  Every sequence but the last is full.  A null source is a source of
    its own, repeated rows are packed each, an empty table gives no rows.
    """
    if sequence % quantum:
        raise ValueError("a sequence must hold a whole number of quanta")
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _queue(F.col(source)).alias("queue"), "text")
    pieces = stored(texts.mapInArrow(
        partial(_cut, tokenizer=tokenizer, quantum=quantum, closing=CLOSING_ID.to_bytes(TOKEN_BYTES, "little")),
        PIECES), "packing-pieces")
    due = (pieces.join(_rounds(pieces, targets, sequence // quantum), ["queue", "task"])
                 .withColumn("round", F.floor((F.col("earlier") + F.col("quantum")) * F.col("per_quantum")))
                 .withColumn("last", F.col("ids").isNotNull() | F.col("round").isNull())
                 .drop("earlier", "per_quantum"))
    order = [F.col("ids").isNotNull(), F.col("last"), *map(F.col, ("round", "queue", "task", "quantum", "inner"))]
    placed = running_total(due, order, "length", "at", "packing-order")
    stop = F.col("at") + F.col("length")
    number = F.explode(F.sequence(F.expr(f"at div {sequence}"), F.expr(f"(at + length - 1) div {sequence}")))
    first, last = F.greatest(F.col("at"), F.col("n") * sequence), F.least(stop, (F.col("n") + 1) * sequence)
    skipped, length = F.col("first") - F.col("at"), F.col("last") - F.col("first")
    own = F.substring("ids", (skipped * TOKEN_BYTES + 1).cast("int"), (length * TOKEN_BYTES).cast("int"))
    return (placed.select("*", number.alias("n")).drop("last").withColumns({"first": first, "last": last})
                  .select("doc_id", (F.col("start") + skipped).alias("start"), length.alias("length"),
                          F.when(F.col("ids").isNull(), F.col("crc")).otherwise(F.crc32(own)).alias("ids_crc32"),
                          "doc_tokens", F.col("n").alias("sequence_id"),
                          (F.col("first") - F.col("n") * sequence).alias("offset")))
