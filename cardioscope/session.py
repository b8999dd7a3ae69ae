"""Session-level helpers: table locations and the shared work folder.

Jobs that write intermediate tables, models, stream sinks or checkpoints put
them under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
so that every executor can read them and a lost executor never loses them.
Only a local-mode session with no such folder gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the survey warehouse with its stored schema."""
    return spark.read.parquet(table_path(tables_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and the session runs in local mode, a private folder
    is created and registered as the checkpoint folder; on a cluster an unset
    folder is an error, since a machine-local folder would not survive the
    loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a shared folder "
            "(HDFS, S3, ...) before running jobs that write intermediate data"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardioscope-"))
    return sc.getCheckpointDir()


def job_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A named folder under the shared folder; ``fresh`` makes a unique one."""
    base = shared_dir(spark).rstrip("/")
    suffix = f"{name}-{uuid.uuid4().hex[:12]}" if fresh else name
    path = f"{base}/{suffix}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path


def warehouse_name(name: str, tables_dir: str) -> str:
    """``name`` with a suffix of its own for each tables folder, for outputs that last."""
    return f"{name}_{zlib.crc32(tables_dir.rstrip('/').encode()):08x}"


def is_missing_path(err: AnalysisException) -> bool:
    return err.getCondition() == "PATH_NOT_FOUND"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage that Spark reads."""
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as err:
        if is_missing_path(err):
            return False
        raise
    return True


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and return the written table.

    Cuts the lineage, so later jobs read the rows, and only the columns they
    need, instead of recomputing them, and the copy survives the loss of any
    executor.
    """
    path = f"{job_dir(df.sparkSession, 'table', fresh=True)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, column metadata and all.

    For frames with model features, whose attribute metadata Parquet cannot
    always hold.  The frame is cached only while the checkpoint is written, so
    it is computed once.
    """
    shared_dir(df.sparkSession)
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


class VersionList:
    """Which of several complete versions of something is in use, kept in a small table at ``path``.

    A version is written in full before its name is added here, so readers never
    see half of one, and a job that dies on the way changes nothing.
    """

    COLUMNS = "version string, place int"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def _last(self) -> tuple[str | None, int]:
        if not path_exists(self.spark, self.path):
            return None, -1
        row = self.spark.read.schema(self.COLUMNS).parquet(self.path).agg(F.max(F.struct("place", "version")).alias("last")).first()
        return (row.last.version, row.last.place) if row.last else (None, -1)

    def current(self) -> str | None:
        """The version published last; none at first."""
        return self._last()[0]

    def publish(self, version: str) -> None:
        row = (version, self._last()[1] + 1)
        self.spark.createDataFrame([row], self.COLUMNS).coalesce(1).write.mode("append").parquet(self.path)
