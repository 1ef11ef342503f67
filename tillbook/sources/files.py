"""Small-file I/O through the Hadoop FileSystem API, for any file system Spark can write to."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import new_scratch_path

_PACKAGE_DIR = Path(__file__).parents[1]
_PACKAGE_ARCHIVE = "tillbook-workers.zip"
_SHIP_PACKAGE_LOCK = threading.Lock()


class HadoopDirectory:
    """A directory on a Hadoop file system. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._fs, self._root = _resolve_hadoop_path(spark, path)
        self.path = self._root.toString()

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        matches = self._fs.globStatus(self._child(pattern)) or []
        return [
            match.getPath().toString().removeprefix(f"{self.path}/")
            for match in matches
        ]

    def has(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._child(name))

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory."""
        return self._fs.getContentSummary(self._root).getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a UTF-8 file; see :meth:`create_bytes`."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def _child(self, name: str):
        return self._root.suffix(f"/{name}")


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique scratch path under the shared directory and delete it on exit."""
    fs, scratch_dir = _resolve_hadoop_path(spark, new_scratch_path(spark, "scratch"))
    try:
        yield scratch_dir.toString()
    finally:
        fs.delete(scratch_dir, True)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet path and read it back; far more compact than a checkpoint."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to Python workers, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    with _SHIP_PACKAGE_LOCK:
        if _PACKAGE_DIR.is_dir() and not any(
            path.endswith(_PACKAGE_ARCHIVE) for path in sc.listFiles
        ):
            staging_dir = HadoopDirectory(spark, new_scratch_path(spark, "package"))
            staging_dir.create_bytes(_PACKAGE_ARCHIVE, _zip_package())
            sc.addPyFile(f"{staging_dir.path}/{_PACKAGE_ARCHIVE}")


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)
