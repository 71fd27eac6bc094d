"""Session defaults and shared-storage locations."""

from __future__ import annotations

import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

# Settings every salesmart session should carry.  UTC keeps calendar dates of
# arrival stamps stable; AQE coalesces small shuffles and splits skewed joins.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "salesmart",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with salesmart's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def with_settings(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """A session beside the given one, which keeps its own settings; the new one differs in these only."""
    other = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if other.conf.isModifiable(key):
            other.conf.set(key, value)
    return other


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Lineage cuts, stream checkpoints and scratch tables live under it, so they
    survive the loss of any executor.  The folder comes from the session's
    ``spark.checkpoint.dir`` setting (or the context's checkpoint directory);
    salesmart never invents a machine-local one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; salesmart needs a shared folder "
            "for checkpoints and scratch tables")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/salesmart/{purpose}-{uuid.uuid4().hex[:12]}"


def open_shared(file: str) -> pa.NativeFile:
    """A file named as Spark names it, opened for reading at any place."""
    system, path = fs.FileSystem.from_uri(quote(file, safe="/:@"))
    return system.open_input_file(path)


def remove_own(folder: str) -> None:
    """Delete a folder that the calling run made itself; in a store that only Spark can open it stays."""
    try:
        system, path = fs.FileSystem.from_uri(quote(folder, safe="/:@") if ":" in folder else folder)
        system.delete_dir(path)
    except (OSError, pa.ArrowException):
        pass


def can_open(file: str) -> bool:
    """Whether the file's store can be read other than by Spark's own readers."""
    try:
        open_shared(file).close()
    except (OSError, pa.ArrowException):
        return False
    return True
