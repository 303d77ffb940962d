"""Folder operations on any Hadoop-compatible file system: HDFS, an object store or a local disk."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A reference to a folder that may not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, hadoop_path = self._locate()
        return fs.exists(hadoop_path)

    def is_complete(self) -> bool:
        """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
        return (self / "_SUCCESS").exists()

    def mark_complete(self) -> None:
        """Create the ``_SUCCESS`` marker, for use after writes that had it disabled."""
        self.mark("_SUCCESS")

    def names(self) -> list[str]:
        """Return the file and subfolder names, or an empty list if the folder does not exist."""
        fs, glob_path = (self / "*")._locate()
        return [status.getPath().getName() for status in fs.globStatus(glob_path) or []]

    def mark(self, name: str) -> None:
        """Create an empty marker file if it does not already exist."""
        fs, hadoop_path = (self / name)._locate()
        fs.createNewFile(hadoop_path)

    def _locate(self):
        sc = self.spark.sparkContext
        hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(self.path)
        return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
