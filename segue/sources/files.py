"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any path that Spark can read.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# Spark percent-encodes file names but leaves plus signs literal, so escape those before decoding.
FILE_NAME_SQL = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"

# Bypass Hadoop's local checksum layer: it fails on names with a colon, and input files do not need it.
RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def scan_files(
    spark: SparkSession, paths: str | list[str], glob: str = "*"
) -> DataFrame:
    """Return one row per non-empty file. A file is opened only if its ``content`` is selected."""
    return (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=glob, **RAW_LOCAL_FS_OPTIONS)
        .load(paths)
    )


def list_file_names(scan: DataFrame) -> list[str]:
    """Return the names of a scan's input files, including empty files, sorted in byte order."""
    # Fetch one joined string from the JVM, since DataFrame.inputFiles() makes two Py4J calls per file.
    joined_paths = scan.sparkSession._jvm.org.apache.hadoop.util.StringUtils.join(
        "\n", scan._jdf.inputFiles()
    )
    return sorted(
        unquote(path.rpartition("/")[2]) for path in joined_paths.split("\n") if path
    )


def compute_fingerprint(scan: DataFrame) -> int | None:
    """Hash the metadata from :func:`scan_files` to detect added, rewritten or removed files."""
    return scan.selectExpr("bit_xor(xxhash64(path, length, modificationTime))").first()[
        0
    ]


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


class Folder:
    """A handle to a folder that may not exist yet. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._at("").getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, name: str = "") -> bool:
        """Return whether the file or folder exists."""
        return self._system.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted names of the direct children of the subfolder ``name``."""
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._at(name))
        )

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching the glob ``pattern``, or ``None``."""
        matches = self._system.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def make(self, name: str = "") -> None:
        """Create a folder and its parents."""
        self._system.mkdirs(self._at(name))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist."""
        if self.exists(target) or not self._system.rename(
            self._at(source), self._at(target)
        ):
            raise FileExistsError(
                f"Cannot create {self.path}/{target}; is another job writing it?"
            )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
