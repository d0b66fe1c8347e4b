"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or local disk, accessed using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._spark = spark

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, for non-Hadoop clients."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def create_new(self) -> None:
        if self._files.exists(self._root):
            raise FileExistsError(self.path)
        self.create()

    def create_temporary(self) -> None:
        """Create the directory, which must not already exist, and mark it for deletion on application exit."""
        self.create_new()
        self._files.deleteOnExit(self._root)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self._files.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Atomically create a small file. An existing file is never overwritten."""
        target = self._child(name)
        temp_path = self._draft(self._files, content)
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name} was written by another job.")

    def replace(self, name: str, content: bytes) -> None:
        """Atomically overwrite a small file. Readers see either the old or the new content, even on failure."""
        if self._files.getUri().getScheme() == "file":
            # Use the raw file system to skip checksum files, which cannot be replaced atomically with the data.
            raw_fs = self._files.getRawFileSystem()
            if not raw_fs.rename(self._draft(raw_fs, content), self._child(name)):
                raise OSError(f"Could not replace {name} in {self.path}.")
        else:
            self._rename_over(self._draft(self._files, content), self._child(name))

    def move(self, name: str, new_name: str) -> bool:
        """Rename an entry, returning ``False`` if it does not exist."""
        if not self._files.exists(self._child(name)):
            return False
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}.")
        return True

    def discard(self, name: str) -> None:
        """Recursively delete an entry. Use only for entries the caller created in the current run."""
        self._files.delete(self._child(name), True)

    def _draft(self, fs, content: bytes):
        temp_path = self._child(f"_{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return temp_path

    def _rename_over(self, source, target) -> None:
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        ).rename(source, target, options)

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)
