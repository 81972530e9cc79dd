"""Result tables: where jobs write, and how they write.

A :class:`Warehouse` is a folder on shared storage holding one Parquet dataset
per result table. By default it is a sub-folder of the session's
``spark.sql.warehouse.dir``, which a cluster points at shared storage, so every
executor and a restarted driver see the same files.

Every write goes to a folder of its own, and only a finished one is published as
the table's current version. So jobs that write the same table at the same time do not
disturb each other, and a result that was read before stays readable. Each write
returns the rows it wrote, read back from storage, which also cuts the lineage
of the DataFrame that produced them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SUBDIR = "erpflow"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a few bytes of job bookkeeping) through the cluster file system."""
    p, fs = _hadoop_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears whole or not at all; a file that is there already stays."""
    draft = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, draft, text)
    p, fs = _hadoop_path(spark, path)
    if not fs.rename(_hadoop_path(spark, draft)[0], p) and not fs.exists(p):
        raise OSError(f"cannot publish {path}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the published files in a folder, in order; none if there is no folder."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(n for n in (f.getPath().getName() for f in fs.listStatus(p)) if not n.endswith(".draft"))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file written by :func:`write_text`."""
    p, fs = _hadoop_path(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        return reader.readLine() or ""
    finally:
        stream.close()


def checkpoint_dir(spark: SparkSession, fallback_root: str | None = None) -> str:
    """The session's reliable checkpoint folder.

    Uses ``spark.checkpoint.dir`` when the cluster names one. Otherwise sets a
    folder under the shared warehouse (never a machine-local temporary folder).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = configured or f"{fallback_root or Warehouse(spark).root}/_checkpoints"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


class Warehouse:
    """A folder of result tables, one Parquet dataset per table."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        if root is None:
            base = spark.conf.get("spark.sql.warehouse.dir")
            root = f"{base.rstrip('/')}/{DEFAULT_SUBDIR}"
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _parts(self, name: str) -> list[str]:
        """The folders that make up the current version of a table."""
        versions = list_names(self.spark, f"{self.path(name)}/versions")
        return read_text(self.spark, f"{self.path(name)}/versions/{versions[-1]}").split("|") if versions else []

    def _publish(self, name: str, parts: list[str]) -> DataFrame:
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        publish_text(self.spark, f"{self.path(name)}/versions/{version}", "|".join(parts))
        return self._read(name, parts)

    def _read(self, name: str, parts: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.path(name)}/{part}" for part in parts])

    def _write_part(self, df: DataFrame, name: str) -> str:
        part = f"rows-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path(name)}/{part}")
        return part

    def exists(self, name: str) -> bool:
        return bool(self._parts(name))

    def read(self, name: str) -> DataFrame:
        """The current version of a table."""
        return self._read(name, self._parts(name))

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Make the rows of ``df`` the new version of table ``name``; return them read back."""
        return self._publish(name, [self._write_part(df, name)])

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Add the rows of ``df`` to table ``name`` as a new version that shares the files of the current one."""
        return self._publish(name, [*self._parts(name), self._write_part(df, name)])
