"""File operations built on the Hadoop FileSystem API, so they work on any storage that Spark supports."""

import re
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

# Matches Hadoop's FileStatus.toString(). Fetching a listing as one string avoids a JVM call per file.
_FILE_STATUS = re.compile(r"\{path=(.*?); isDirectory=false; length=(\d+);")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory on a local disk, HDFS or an object store. Names are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._jvm = spark._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._to_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._located(name))

    def children(self, name: str) -> list[str]:
        """List the entry names in a subdirectory, or return an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        statuses = self._system.listStatus(self._located(name))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return [line.rpartition("/")[2] for line in listing.splitlines()]

    def files_of(self, scan: DataFrame) -> dict[str, int]:
        """Return the name and size of each file in Spark's file index for a plain scan under this directory."""
        root = (
            self._system.makeQualified(self._to_path(self.root)).toString().rstrip("/")
        )
        statuses = (
            scan._jdf.queryExecution()
            .analyzed()
            .relation()
            .location()
            .allFiles()
            .mkString("\n")
        )
        return {
            path.removeprefix(f"{root}/"): int(size)
            for path, size in _FILE_STATUS.findall(statuses)
        }

    def read_text(self, name: str) -> str:
        with closing(self._system.open(self._located(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        with closing(self._system.create(self._located(name), False)) as stream:
            stream.write(bytearray(text.encode()))

    def touch(self, name: str) -> None:
        self._system.createNewFile(self._located(name))

    def rename(self, name: str, new_name: str) -> None:
        if not self._system.rename(self._located(name), self._located(new_name)):
            raise OSError(f"could not rename {self.path(name)} to {new_name}")

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory. Callers must only pass one that they have just created."""
        self._system.delete(self._located(name), True)

    def _located(self, name: str):
        return self._to_path(self.path(name))
