"""Incremental reads of a landing folder of CSV files and of stored tables.

The landing folder holds one CSV file per delivery, which may be compressed
(``.gz``), optionally under ``file_id=<id>/`` sub-folders (the id then becomes a column).  A file's
modification time is its arrival time.  Spark's file stream source keeps the
list of files it has read in the query's checkpoint, so each file is read
exactly once across runs; ``availableNow`` runs stop when every file present
at the start has been read.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.session import can_open, open_shared, scratch_path
from salesmart.sources.landing import REPORT_HEADER, report_schema

# CSV dialect of the landing files: RFC 4180 quoting (a quote inside a quoted
# value is doubled), spaces around values are data.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Most bytes of new files that one micro-batch takes.
BATCH_BYTES = 1 << 40


def _first_line(spark: SparkSession, landing_dir: str) -> list[str]:
    """Header of one file of a landing folder; of an empty folder, the report's own."""
    try:
        first = spark.read.text(landing_dir).select("value").limit(1).collect()
    except AnalysisException:
        first = []
    if not first:
        return list(REPORT_HEADER.values())
    return next(csv.reader([first[0][0]], quotechar='"', doublequote=True))


def _open_lines(path: str) -> io.TextIOWrapper:
    """A landing file's text, unpacked if its name ends in ``.gz``."""
    file = open_shared(path)
    return io.TextIOWrapper(pa.CompressedInputStream(file, "gzip") if path.endswith(".gz") else file, "utf-8", newline="")


def landing_headers(spark: SparkSession, landing_dir: str) -> DataFrame | None:
    """The header of every file in a landing folder: ``file, arrived_at, header``.

    Tasks open the files and read their first line only.  Returns None for a folder
    without files, and for a store that only Spark's own readers can open.
    """
    try:
        files = (spark.read.format("binaryFile").load(landing_dir).where("length > 0")
                      .select("path", F.col("_metadata.file_path").alias("file"),
                              F.col("modificationTime").alias("arrived_at")))
        some = files.first()
    except AnalysisException:
        return None
    if some is None or not can_open(some["path"]):
        return None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            headers = []
            for path in batch.column("path").to_pylist():
                with _open_lines(path) as lines:
                    headers.append(next(csv.reader(lines), []))
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("arrived_at"), pa.array(headers, pa.list_(pa.string()))],
                names=["file", "arrived_at", "header"])

    return files.mapInArrow(read, "file string, arrived_at timestamp, header array<string>")


def _layouts(headers: DataFrame) -> list[list[str]]:
    """The different headers of a folder's files, the one that came first leading."""
    first = headers.groupBy("header").agg(F.min("arrived_at").alias("since"))
    return [r["header"] for r in first.orderBy("since", "header").collect()]


def _by_name(lines: DataFrame, headers: DataFrame, names: list[str], width: int, null_value: str) -> DataFrame:
    """Lines read by position, with every value under the name its own file gives it."""
    cell = lambda i: F.nullif(F.get("header", i), F.lit(null_value))
    known = headers.select(F.col("file").alias("__file"), F.col("header").alias("__header"),
                           F.transform(F.sequence(F.lit(0), F.lit(width - 1)), cell).alias("__as_read"))
    values = F.array(*[F.col(f"_c{i}") for i in range(width)])
    # a file that arrived after the headers were read is left to the next run
    header = F.coalesce("__header", F.raise_error(F.concat(F.lit("no header is known of "), "__path")).cast("array<string>"))
    named = [F.get("__values", (F.array_position("__known", F.lit(n)) - 1).cast("int")).alias(n) for n in names]
    others = [c for c in lines.columns if c not in {f"_c{i}" for i in range(width)}]
    return (lines.withColumn("__values", values).join(known, F.col("__path") == F.col("__file"), "left")
                 .where(~F.col("__values").eqNullSafe(F.col("__as_read")))
                 .withColumn("__known", header).select(*named, *others).drop("__path"))


def _has_file_id_folders(spark: SparkSession, landing_dir: str) -> bool:
    """Whether files lie in ``file_id=<id>`` folders, as an empty folder's will."""
    try:
        files = spark.read.text(landing_dir)
    except AnalysisException:
        return True
    return "file_id" in files.columns or not files.inputFiles()


def landing_stream(spark: SparkSession, landing_dir: str, *, columns: list[str] | None = None,
                   null_value: str = "", files_per_batch: int | None = 1,
                   with_file_id: bool = True, multi_line: bool = False) -> DataFrame:
    """Stream the lines of new CSV files, raw headers, plus file metadata.

    Adds ``file_name`` (as delivered) and ``arrived_at`` (the file's
    modification time).  Columns are matched by name: files may order them
    differently, add some or lack some, and a column that a file lacks is NULL
    there.  In such a folder a line that repeats its file's header is no data.
    Naming the ``columns`` demands exactly those, in that order; a file with
    another header then stops the query.  So does one in a store that only Spark
    can open, where headers can't be read ahead.

    ``files_per_batch=1`` makes every micro-batch one file, taken in arrival
    order; ``None`` takes as many new files as fit in ``BATCH_BYTES``.  Large files
    are split over tasks, unless they are compressed or values may hold line breaks
    (``multi_line``).
    """
    headers = None if columns else landing_headers(spark, landing_dir)
    layouts = [columns] if columns else _layouts(headers) if headers else [_first_line(spark, landing_dir)]
    mixed = len(layouts) > 1
    if mixed:
        path = scratch_path(spark, "landing-headers")
        headers.write.parquet(path)
        headers = spark.read.parquet(path)
        layouts = _layouts(headers)
    names = list(dict.fromkeys(name for layout in layouts for name in layout))
    width = max(map(len, layouts))
    schema = report_schema([f"_c{i}" for i in range(width)] if mixed else names)
    in_folders = with_file_id and _has_file_id_folders(spark, landing_dir)
    if in_folders:
        schema = schema.add(T.StructField("file_id", T.LongType(), True))
    reader = (spark.readStream.format("csv").schema(schema).options(**CSV_OPTIONS)
              .option("header", str(not mixed).lower())
              .option("multiLine", str(multi_line).lower())
              .option("enforceSchema", str(mixed or multi_line).lower())
              .option("nullValue", null_value)
              .option("maxFileAge", "36500d"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    df = reader.load(landing_dir)
    if with_file_id and not in_folders:
        df = df.withColumn("file_id", F.lit(None).cast("long"))
    stamped = [as_named(F.col("_metadata.file_name")).alias("file_name"), F.col("_metadata.file_modification_time").alias("arrived_at")]
    if not mixed:
        return df.select("*", *stamped)
    return _by_name(df.select("*", *stamped, F.col("_metadata.file_path").alias("__path")),
                    headers, names, width, null_value)


def as_named(file: Column) -> Column:
    """A file's name or path as it is; Spark reports it URL-encoded, and a literal plus must survive."""
    return F.url_decode(F.regexp_replace(file, r"\+", "%2B"))


def table_stream(spark: SparkSession, path: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream the rows appended to a Parquet table since the last run.

    When the table was written by a streaming file sink, only files its
    commit log lists are read, so half-written files of a failed batch are
    never seen.
    """
    reader = spark.readStream.format("parquet").schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(path)
