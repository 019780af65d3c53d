"""File utilities for any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._to_path = self._hadoop.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._entry("").getFileSystem(self._conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _entry(self, name: str):
        return self._to_path(self / name)

    def storable(self, name: str) -> str:
        """Return ``name``, escaping non-ASCII characters if the file system is local and the JVM locale is not UTF-8."""
        if (
            self._fs.getScheme() != "file"
            or self.spark._jvm.System.getProperty("sun.jnu.encoding") == "UTF-8"
        ):
            return name
        return name.encode("ascii", "backslashreplace").decode().replace("\\", "")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._entry(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths, relative to this folder, that match a glob pattern such as ``*/_SUCCESS``."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._entry(pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of a file or folder, including subfolders."""
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def create(self) -> None:
        self._fs.mkdirs(self._entry(""))

    def move(self, name: str, target: str) -> None:
        """Atomically rename a file or folder to the full path ``target``, overwriting any existing file."""
        source = self._fs.makeQualified(self._entry(name))
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop.FileContext.getFileContext(
            source.toUri(), self._conf
        )
        file_context.rename(source, self._to_path(target), options)

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a unique name for a hidden staging subfolder, which is deleted on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._fs.delete(self._entry(name), True)

    def read_json(self, name: str) -> Any:
        """Parse a small JSON file, or return None if it does not exist."""
        if not self.exists(name):
            return None
        stream = self._fs.open(self._entry(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, document: Any) -> None:
        """Write a small JSON file atomically, so readers never see a partial document."""
        temp_name = f"_{name}.{uuid.uuid4().hex}"
        stream = self._fs.create(self._entry(temp_name))
        try:
            stream.write(
                bytearray(json.dumps(document, ensure_ascii=False, indent=1), "utf-8")
            )
        finally:
            stream.close()
        self.move(temp_name, self / name)
