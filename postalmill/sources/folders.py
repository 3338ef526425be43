"""Folders on any Hadoop-compatible file system, and the cluster's shared scratch space."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_JOB_FOLDER_SETTING = "postalmill.scratch.jobDir"


@dataclass(frozen=True)
class Folder:
    """A folder that may not exist yet. It can hold small JSON records alongside Spark's output."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def fresh(self, purpose: str) -> "Folder":
        """Return a uniquely named subfolder prefixed with `purpose`."""
        return self / f"{purpose}-{uuid.uuid4().hex}"

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves identically in every process."""
        fs, path = self._locate()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at the path."""
        fs, path = self._locate()
        return fs.exists(path)

    def size(self, pattern: str) -> int:
        """Return the total size in bytes of the files matching a glob pattern."""
        return sum(status.getLen() for status in self._glob(pattern))

    def move_to(self, target: "Folder") -> None:
        """Rename the folder or file to `target`, which must not exist."""
        (fs, source_path), (_, target_path) = self._locate(), target._locate()
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries matching a glob pattern."""
        return sorted(status.getPath().getName() for status in self._glob(pattern))

    def read_record(self, name: str) -> dict | None:
        """Read a JSON record written by `add_record`, or return None if it does not exist."""
        fs, path = (self / name)._locate()
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def add_record(self, name: str, record: dict) -> None:
        """Write a new JSON record atomically."""
        fs, path = (self / name)._locate()
        _, temp_path = self.fresh("_draft")._locate()
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(f"another writer has stored {name} in {self.path}")

    def _glob(self, pattern: str):
        fs, path = (self / pattern)._locate()
        return fs.globStatus(path) or []

    def _locate(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """A new folder in the shared space that the cluster names in `spark.checkpoint.dir`.

    Only a local session, which is a single process, may do without that setting.
    """
    if job_dir := spark.conf.get(_JOB_FOLDER_SETTING, None):
        return Folder(spark, job_dir).fresh(purpose)
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="postalmill-"))
        shared_dir = sc.getCheckpointDir()
    return Folder(spark, shared_dir).fresh(purpose)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[Folder]:
    """Yield a new `scratch_folder` and delete it on exit."""
    folder = scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        fs, path = folder._locate()
        fs.delete(path, True)


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect the session's scratch data to a `temporary_folder` that is deleted on exit.

    Results must be saved before the block exits. This affects all threads of the session, so use a
    separate session for each concurrent job.
    """
    previous_job_dir = spark.conf.get(_JOB_FOLDER_SETTING, "")
    with temporary_folder(spark, "job") as folder:
        spark.conf.set(_JOB_FOLDER_SETTING, folder.path)
        try:
            yield
        finally:
            spark.conf.set(_JOB_FOLDER_SETTING, previous_job_dir)
