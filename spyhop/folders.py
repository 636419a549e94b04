"""Directory utilities for any file system that Spark can access, including the cluster's shared scratch space."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from spyhop.session import is_local

_scoped_scratch_dirs: ContextVar[list["Folder"]] = ContextVar(
    "scratch folders made in the current scope"
)


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self.location = str(location).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.location}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def make(self) -> None:
        self._files.mkdirs(self._path)

    def create_whole(self, name: str, content: bytes) -> None:
        """Atomically create the small file `name`, so readers never see a partial write. Fail if it already exists."""
        temp_name = f"draft-{uuid.uuid4().hex}"
        target = self / name
        self.write(temp_name, content)
        if target.exists() or not self._files.rename(
            (self / temp_name)._path, target._path
        ):
            raise FileExistsError(target.location)

    def write(self, name: str, content: bytes) -> None:
        """Create or overwrite the small file `name`."""
        stream = self._files.create(self._path.suffix(f"/{name}"), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read(self, name: str) -> bytes:
        """Return the contents of the small file `name`."""
        stream = self._files.open(self._path.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def find(self, pattern: str) -> list[list[str]]:
        """Return the sorted relative paths that match a glob pattern, each as a list of path components."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._path.suffix(f"/{pattern}")) or []
        return sorted(
            match.getPath().toString().split("/")[-depth:] for match in matches
        )

    @classmethod
    def scratch(cls, spark: SparkSession, label: str, scoped: bool = True) -> "Folder":
        """Create a scratch directory that every executor can access.

        It is deleted when the application ends or, if `scoped`, when the enclosing `scratch_scope` exits.
        """
        folder = cls(
            spark, f"{_get_scratch_root(spark)}/spyhop-{label}-{uuid.uuid4().hex}"
        )
        folder.make()
        folder._files.deleteOnExit(folder._path)
        if scoped:
            _scoped_scratch_dirs.get([]).append(folder)
        return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created inside the block on exit, so that streaming jobs do not accumulate them."""
    scratch_dirs: list[Folder] = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for folder in scratch_dirs:
            folder._files.delete(folder._path, True)
            folder._files.cancelDeleteOnExit(folder._path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spyhop-"))
    return sc.getCheckpointDir()


def resolve_output_location(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new scratch directory, which makes the job a dry run."""
    return str(output_dir) if output_dir else Folder.scratch(spark, "output").location
