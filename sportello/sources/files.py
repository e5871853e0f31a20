"""Metadata file I/O and directory listings on any Hadoop-compatible file system."""

import re
from time import time
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.functions import concat_ws, unix_millis


class Folder:
    """A directory accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path(location)
        self._fs = root.getFileSystem(_get_hadoop_conf(spark))
        self.location = self._fs.makeQualified(root).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the names of the entries matching a glob, in ascending order."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob, or None if nothing matches."""
        statuses = self._glob(pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def holds_file(self, name: str) -> bool:
        """Return whether `name` exists and is a regular file."""
        return any(status.isFile() for status in self._glob(name))

    def size(self, name: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def versions(self, name: str) -> dict[str, str]:
        """Map a file, or each data file under a directory, to its size and modification time."""
        status = self._fs.getFileStatus(self._child(name))
        if status.isFile():
            return {
                status.getPath().toString(): f"{status.getLen()} {status.getModificationTime()}"
            }
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        version = concat_ws(" ", "length", unix_millis("modificationTime"))
        return dict(
            reader.load(f"{self.location}/{name}").select("path", version).collect()
        )

    def remove(self, name: str) -> None:
        self._fs.delete(self._child(name), True)

    def stamp_in_name_order(self, pattern: str) -> None:
        """Set increasing modification times in file name order, if the file system supports it."""
        for mtime_seconds, status in enumerate(self._glob(pattern), start=int(time())):
            self._fs.setTimes(status.getPath(), mtime_seconds * 1000, -1)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        temp_path = self._child(f"{name}.{uuid4().hex}.draft")
        final_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(final_path) or not self._fs.rename(temp_path, final_path):
            raise FileExistsError(
                f"{self.location}/{name} was created by another writer"
            )

    def _child(self, name: str):
        return self._path(f"{self.location}/{name}")

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._child(pattern)) or []


def read_parquet_columns(spark: SparkSession, uri: str) -> list[str]:
    """Read column names from a Parquet footer. Unlike schema inference, this runs no Spark job."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(unquote(uri))
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    schema = (
        reader.readFooter(_get_hadoop_conf(spark), path).getFileMetaData().getSchema()
    )
    return re.findall(r"^  \w+ \S+ (\w+)", schema.toString(), re.MULTILINE)


def _get_hadoop_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().newHadoopConf()
