"""Tables that jobs write: replaced by whole versions or grown by committed batches.

Nothing is ever deleted or overwritten in place, so a job stopped at any point leaves the last
committed state readable and a rerun cannot lose rows:

* ``VersionedTable``: each write is a new folder ``v=<n>``; readers take the newest folder that
  carries Spark's ``_SUCCESS`` marker. Replacing a table is writing a new version.
* ``BatchLog``: rows are appended per batch id into ``batch=<id>/attempt=<uuid>``; a batch counts
  once, through its first committed attempt, so a retried micro-batch or a re-sent batch id never
  doubles rows.

Folders are listed with the Hadoop file system of the session, so the same code runs on local
disks, HDFS or object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


class _Fs:
    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.exists(p))

    def data_files(self, path: str) -> list[tuple[str, int, int]]:
        """(path, length, modification time) of every data file under ``path``, recursively.

        Names starting with ``_`` or ``.`` (commit markers, checksums) are skipped.
        """
        fs, p = self._path(path)
        if not fs.exists(p):
            return []
        out = []
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            q = st.getPath()
            if str(q.getName()).startswith(("_", ".")):
                continue
            out.append((str(q.toUri().toString()), int(st.getLen()), int(st.getModificationTime())))
        return sorted(out)

    def children(self, path: str) -> list[str]:
        fs, p = self._path(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    return _Fs(spark).exists(path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file and not a folder."""
    fs, p = _Fs(spark)._path(path)
    return bool(fs.getFileStatus(p).isFile())


def list_data_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, length, modification time) of the data files under ``path`` (a file or folder)."""
    return _Fs(spark).data_files(path)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, none where it does not exist."""
    return _Fs(spark).children(path)


class VersionedTable:
    """A table under ``path`` replaced by writing numbered versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._fs = _Fs(spark)

    def _versions(self) -> list[int]:
        out = []
        for name in self._fs.children(self.path):
            if name.startswith("v=") and self._fs.exists(f"{self.path}/{name}/{SUCCESS}"):
                out.append(int(name[2:]))
        return sorted(out)

    def latest_version(self) -> int | None:
        v = self._versions()
        return v[-1] if v else None

    def version_path(self, version: int) -> str:
        return f"{self.path}/v={version:010d}"

    def write(self, df: DataFrame, partition_by: tuple[str, ...] = ()) -> int:
        """Write ``df`` as the next version and return its number."""
        names = [int(n[2:]) for n in self._fs.children(self.path) if n.startswith("v=")]
        version = (max(names) + 1) if names else 1
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_path(version))
        return version

    def read(self, version: int | None = None) -> DataFrame | None:
        v = version if version is not None else self.latest_version()
        if v is None:
            return None
        return self.spark.read.parquet(self.version_path(v))


class BatchLog:
    """Rows appended per batch id; each batch id counts once."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._fs = _Fs(spark)

    def _batch_dir(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id:012d}"

    def committed_attempt(self, batch_id: int) -> str | None:
        d = self._batch_dir(batch_id)
        for name in self._fs.children(d):
            if name.startswith("attempt=") and self._fs.exists(f"{d}/{name}/{SUCCESS}"):
                return f"{d}/{name}"
        return None

    def has_batch(self, batch_id: int) -> bool:
        return self.committed_attempt(batch_id) is not None

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Append ``df`` as batch ``batch_id`` unless that batch is already committed."""
        from pyspark.sql import functions as F

        if self.has_batch(batch_id):
            return False
        tagged = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        tagged.write.mode("errorifexists").parquet(f"{self._batch_dir(batch_id)}/attempt={uuid.uuid4().hex}")
        return True

    def batch_ids(self) -> list[int]:
        out = []
        for name in self._fs.children(self.path):
            if name.startswith("batch=") and self.has_batch(int(name[6:])):
                out.append(int(name[6:]))
        return out

    def read(self, schema=None, with_batch: bool = False) -> DataFrame:
        """All committed batches; ``with_batch`` keeps the batch id as column ``batch_id``."""
        from pyspark.sql import functions as F

        paths = [self.committed_attempt(b) for b in self.batch_ids()]
        if paths:
            out = self.spark.read.parquet(*paths)
        else:
            if schema is None:
                raise ValueError(f"no committed batches in {self.path}")
            out = self.spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("bigint"))
        return out if with_batch else out.drop("batch_id")
