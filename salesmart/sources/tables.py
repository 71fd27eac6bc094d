"""Stored tables that are replaced as a whole, without deleting old copies.

Each write goes to a fresh folder under the table's folder; a row naming it
is then appended to the table's ``_versions`` log.  Readers take the newest
logged folder, so a reader never sees a half-written copy and a failed write
leaves the previous copy current.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSIONS_SCHEMA = "written_at timestamp, path string"


def replace_table(df: DataFrame, table_dir: str) -> str:
    """Store ``df`` as the new current copy of the table; return its folder."""
    now = datetime.datetime.now(datetime.timezone.utc)
    folder = f"{table_dir.rstrip('/')}/v{now:%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(folder)
    (df.sparkSession.createDataFrame([(now, folder)], VERSIONS_SCHEMA)
     .coalesce(1).write.mode("append").parquet(f"{table_dir.rstrip('/')}/_versions"))
    return folder


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest stored copy of the table."""
    try:
        log = spark.read.schema(VERSIONS_SCHEMA).parquet(f"{table_dir.rstrip('/')}/_versions")
    except AnalysisException as e:
        raise ValueError(f"{table_dir} holds no stored copy") from e
    row = log.orderBy(F.col("written_at").desc(), F.col("path").desc()).first()
    if row is None:
        raise ValueError(f"{table_dir} holds no stored copy")
    return spark.read.parquet(row["path"])
