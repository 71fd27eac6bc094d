"""Count the tokens of each document in flat token files.

A token file is a plain run of fixed-width token ids in which an end-of-document
id closes each document; there is no index.  Files are read in blocks, each block
is searched for the separator as one array, and a document that crosses blocks is
stitched by a prefix scan: its start is the last separator seen in any block
before.  The scan runs in two steps, over groups of blocks and then inside them,
so a very long file does not end up in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.tables import stored
from salesmart.session import open_shared

BLOCK_TOKENS = 1 << 20
# Blocks scanned together in the second step of the prefix scan.
GROUP_BLOCKS = 4096
# Bytes of token files that a task reads, about.
TASK_BYTES = 128 << 20


def read_token_blocks(spark: SparkSession, path: str, width: int = 2,
                      block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """The token files under a path as blocks: ``file, first_token, tokens``.

    ``width`` is the number of bytes of a token id.  Files may have any size: they
    are listed, and every task reads its own blocks from the shared file system,
    which pyarrow must be able to open.
    """
    size = block_tokens * width
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    last = F.floor((F.col("length") - 1) / size)
    block = F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block")
    first_token = (F.col("block") * block_tokens).alias("first_token")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, first in zip(batch.column("file").to_pylist(), batch.column("first_token").to_pylist()):
                with open_shared(file) as opened:
                    tokens = opened.read_at(size, first * width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file]), pa.array([first]), pa.array([tokens], pa.binary())],
                    names=["file", "first_token", "tokens"])

    total = files.agg(F.sum("length")).first()[0] or 0
    return (files.select("path", block).select(F.col("path").alias("file"), first_token)
                 .repartition(max(1, -(-total // TASK_BYTES)))
                 .mapInArrow(read, "file string, first_token long, tokens binary"))


def count_tokens(blocks: DataFrame, separator: int, width: int = 2,
                 group_tokens: int = BLOCK_TOKENS * GROUP_BLOCKS) -> DataFrame:
    """One row per document of the token files: where it starts and its length.

    ``blocks`` has ``file``, ``first_token`` (place of the block's first token in
    the file) and ``tokens`` (little-endian ids of ``width`` bytes); blocks may
    have any length and come in any order.  Returns ``file, first_token,
    n_tokens, closed``; the separator is not counted, two in a row enclose an
    empty document, and what follows the last one is a document with ``closed``
    false.  Blocks without a file, place or tokens are ignored.
    """
    kind = np.dtype(f"<u{width}")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts = batch.column("first_token").to_pylist()
            ids = [np.frombuffer(tokens.as_buffer(), kind) for tokens in batch.column("tokens")]
            ends = [first + np.flatnonzero(block == separator) for first, block in zip(firsts, ids)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("first_token"),
                 pa.array([first + len(block) for first, block in zip(firsts, ids)], pa.int64()),
                 pa.array(ends, pa.list_(pa.int64()))], names=["file", "first_token", "stop", "ends"])

    whole = blocks.select("file", F.col("first_token").cast("long").alias("first_token"), "tokens") \
                  .where(F.octet_length("tokens") > 0).dropna()
    searched = stored(whole.mapInArrow(
        search, "file string, first_token long, stop long, ends array<long>"), "token-separators")

    marks = searched.select("file", "first_token", "stop", F.array_max("ends").alias("last_end"),
                            F.floor(F.col("first_token") / group_tokens).alias("part"))
    parts = marks.groupBy("file", "part").agg(F.max("last_end").alias("part_end"))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("file", "part", F.max("part_end").over(
        before(Window.partitionBy("file").orderBy("part"))).alias("earlier_end"))
    inside = F.max("last_end").over(before(Window.partitionBy("file", "part").orderBy("first_token")))
    opened = (marks.withColumn("inside", inside).join(parts, ["file", "part"])
                   .select("file", "first_token",
                           F.coalesce(F.greatest("inside", "earlier_end") + 1, F.lit(0)).alias("open")))
    document = lambda end, i: F.struct(
        F.when(i == 0, F.col("open")).otherwise(F.get("ends", i - 1) + 1).alias("first_token"), end.alias("end"))
    closed = (searched.where(F.size("ends") > 0).join(opened, ["file", "first_token"])
                      .select("file", F.explode(F.transform("ends", document)).alias("d"))
                      .select("file", "d.first_token", (F.col("d.end") - F.col("d.first_token")).alias("n_tokens"),
                              F.lit(True).alias("closed")))
    tails = (marks.groupBy("file").agg(F.max("stop").alias("stop"),
                                       F.coalesce(F.max("last_end") + 1, F.lit(0)).alias("first_token"))
                  .where(F.col("stop") > F.col("first_token"))
                  .select("file", "first_token", (F.col("stop") - F.col("first_token")).alias("n_tokens"),
                          F.lit(False).alias("closed")))
    return closed.unionByName(tails)
