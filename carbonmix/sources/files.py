"""Utilities for Hadoop-compatible file systems and for scratch storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

Materialize = Callable[[DataFrame], DataFrame]

# Unique ID included in the name of every work directory this process creates, and in no other directory name.
_RUN_ID = uuid.uuid4().hex

_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_FILE_WRITERS_PER_TASK = 64


class FileSystemDir:
    """File system operations that Spark's readers and writers do not provide. Names are relative to `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._at("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._at("")).toString()

    @property
    def is_from_this_run(self) -> bool:
        """Whether the path is inside a work directory created by this process. Files may be overwritten only there."""
        return _RUN_ID in self.uri

    def create(self) -> None:
        self._fs.mkdirs(self._at(""))

    def has(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.has(subdir):
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._at(subdir))
        )
        # Concatenate the paths in the JVM to avoid a slow Py4J round trip per entry.
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(line.rsplit("/", 1)[1] for line in listing.splitlines())

    def size_of(self, name: str) -> int:
        return self._fs.getFileStatus(self._at(name)).getLen()

    def read_bytes(self, name: str) -> bytes:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary path and renaming, so readers never see a partial file."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


def broadcast_file(spark: SparkSession, path: str, max_bytes: int) -> Broadcast:
    """Broadcast a file's contents to the executors. Files larger than `max_bytes` are rejected before being read."""
    parent, _, name = path.rpartition("/")
    parent_dir = FileSystemDir(spark, parent or ".")
    if (size := parent_dir.size_of(name)) > max_bytes:
        raise ValueError(
            f"{path} has {size} bytes; at most {max_bytes} may be broadcast"
        )
    return spark.sparkContext.broadcast(parent_dir.read_bytes(name))


def new_work_dir(spark: SparkSession, label: str) -> str:
    """An unused path inside the shared folder that `spark.checkpoint.dir` names."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _get_local_work_dir()
    return f"{root.rstrip('/')}/carbonmix-{label}-{_RUN_ID}-{uuid.uuid4().hex[:16]}"


def materialize(
    rows: DataFrame, path: str | None = None, spark: SparkSession | None = None
) -> DataFrame:
    """Write `rows` to a new shared directory and read them back, so they are computed once and survive executor loss.

    The result is read with `spark`, which defaults to the DataFrame's own session.
    """
    spark = spark or rows.sparkSession
    path = path or new_work_dir(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class ScratchMaterializer:
    """A `materialize` callable that writes all its results under one directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def __call__(self, rows: DataFrame) -> DataFrame:
        return materialize(rows, self.new_path(), self._spark)

    def new_path(self) -> str:
        return f"{self._path}/{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[ScratchMaterializer]:
    """Yield a materializer whose results are deleted on exit. Only the scratch directory created here is removed."""
    scratch_dir = FileSystemDir(spark, new_work_dir(spark, "scratch"))
    try:
        yield ScratchMaterializer(spark, scratch_dir.path)
    finally:
        scratch_dir._fs.delete(scratch_dir._at(""), True)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers, so tasks keep one file open per output partition instead of sorting.

    Spark falls back to sorting once the open file limit is reached. A limit already set on the session is preserved.
    """
    was_unset = spark.conf.get(_MAX_FILE_WRITERS_KEY, None) is None
    if was_unset:
        spark.conf.set(_MAX_FILE_WRITERS_KEY, _MAX_FILE_WRITERS_PER_TASK)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_MAX_FILE_WRITERS_KEY)


@cache
def _get_local_work_dir() -> str:
    """Return a temporary directory to use as shared storage in local mode, where all tasks run on this machine."""
    return tempfile.mkdtemp(prefix="carbonmix-")
