"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory in shared storage. File names are resolved relative to its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at("").getFileSystem(self._settings)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    def exists(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._files.exists(self._at(name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._at(name)) if self.exists(name) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 text file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, raising `FileExistsError` if it already exists."""
        target_path = self._at(name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f".{uuid.uuid4().hex}.draft"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self / name} was written by someone else")

    def publish(self, temp_name: str, name: str) -> None:
        """Atomically rename a completed file to `name`, so readers see either the old file or the new one."""
        source_path = self._at(temp_name)
        target_path = self._at(name)
        if self._files.getScheme() == "file":
            # Use the raw file system: the checksum wrapper renames the file and its checksum in two steps.
            if not self._files.getRawFileSystem().rename(source_path, target_path):
                raise OSError(f"could not publish {self / name}")
            return
        rename_enum = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._jvm.java.lang.reflect.Array.newInstance(
            rename_enum.OVERWRITE.getClass(), 1
        )
        options[0] = rename_enum.OVERWRITE
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            self._files.getUri(), self._settings
        )
        context.rename(source_path, target_path, options)
