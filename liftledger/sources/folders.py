"""File utilities for any Hadoop-compatible file system."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def generate_unique_name(prefix: str) -> str:
    """Generate a file name that is unique across runs and attempts."""
    return f"{prefix}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Folder:
    """A folder on a Hadoop-compatible file system. It may not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _locate(self, name: str = "."):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path, name)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with this name."""
        fs, path = self._locate(name)
        return fs.exists(path)

    def names(self) -> list[str]:
        """List the folder's entries in sorted order, excluding the hidden ones that Spark's readers skip."""
        fs, path = self._locate()
        entries = fs.listStatus(path) if fs.exists(path) else []
        return sorted(
            name
            for entry in entries
            if not (name := entry.getPath().getName()).startswith(("_", "."))
        )

    def create(self) -> "Folder":
        """Create the folder and its parents if they do not exist."""
        fs, path = self._locate()
        fs.mkdirs(path)
        return self

    def move_to(self, target: "Folder") -> None:
        """Rename the folder so that all of its files become visible at ``target`` at once."""
        fs, path = self._locate()
        if not fs.rename(path, target._locate()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_line(self, name: str) -> str:
        """Read a single-line file written by ``publish_line``."""
        fs, path = self._locate(name)
        java_io = self.spark._jvm.java.io
        reader = java_io.BufferedReader(
            java_io.InputStreamReader(fs.open(path), "UTF-8")
        )
        try:
            return reader.readLine()
        finally:
            reader.close()

    def publish_line(self, name: str, line: str) -> None:
        """Write a single-line file atomically. Raises ``FileExistsError`` instead of overwriting."""
        fs, target_path = self._locate(name)
        _, temp_path = self._locate(generate_unique_name(".pending"))
        stream = fs.create(temp_path, False)
        try:
            stream.write(line.encode())
        finally:
            stream.close()
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            fs.delete(temp_path, False)
            raise FileExistsError((self / name).path)

    def write(self, df: DataFrame, *partition_by: str, **options: object) -> DataFrame:
        """Write a DataFrame to this folder as Parquet and read it back. Fails if the folder exists."""
        df.write.options(**options).partitionBy(*partition_by).parquet(self.path)
        return self.spark.read.schema(df.schema).parquet(self.path)


class RunOwnedFolder(Folder):
    """A uniquely named folder owned by the current run. These are the only folders the library deletes."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, (parent / generate_unique_name(prefix)).path)

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rsplit("/", 1)[1]

    def discard(self) -> None:
        """Delete the folder recursively."""
        fs, path = self._locate()
        fs.delete(path, True)
