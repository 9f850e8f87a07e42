"""Path utilities for any Hadoop-compatible file system configured on the cluster."""

import re
from contextlib import closing

from pyspark.sql import SparkSession

# Zstandard halves the size of FIX data with no extra runtime. Shredding a VARIANT into one column
# per field would more than double write time. A row group is the smallest unit a task can read,
# and at the default 128 MB it would hold a million messages.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "spark.sql.variant.inferShreddingSchema": "false",
    "parquet.block.size": str(8 * 1024 * 1024),
}

_HIDDEN_FILE_GLOB = "{_*,.*,*._COPYING_}"


def as_glob(pattern: str) -> str:
    """Escape all Hadoop glob metacharacters except the ``*`` and ``?`` wildcards."""
    return re.sub(r"[\[\]{}\\]", r"\\\g<0>", pattern)


def as_literal_glob(path: str) -> str:
    """Escape all Hadoop glob metacharacters so the result matches only ``path``."""
    return re.sub(r"[\[\]{}\\*?]", r"\\\g<0>", path)


class Location:
    """A fully qualified Hadoop path and its file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self.file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self.file_system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self.path.toString()

    def without_scheme(self) -> str:
        """Return the absolute path without the URI scheme or host."""
        return self.path.toUri().getPath()

    def is_file(self) -> bool:
        """Return whether the path is an existing file."""
        return self.file_system.isFile(self.path)

    def is_folder(self) -> bool:
        """Return whether the path is an existing directory."""
        return self.file_system.isDirectory(self.path)

    def read_text(self) -> str:
        """Read a small file into a string."""
        with closing(self.file_system.open(self.path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        """Write ``text`` to the file, overwriting any existing content."""
        with closing(self.file_system.create(self.path)) as stream:
            stream.write(text.encode())

    def matches_anything(self) -> bool:
        """Return whether the path, treated as a glob, matches any file or directory."""
        return bool(self._glob(self.path))

    def matches(self) -> list[str]:
        """Expand the path as a glob and return the sorted matches."""
        return sorted(status.getPath().toString() for status in self._glob(self.path))

    def hidden_content(self, recursive: bool) -> list[str]:
        """List the non-empty hidden paths that Spark skips in directories matching the glob."""
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        if recursive:
            statuses, level_glob = [], self.path
            while self._glob(level_glob):
                statuses += self._glob(hadoop.Path(level_glob, _HIDDEN_FILE_GLOB))
                level_glob = hadoop.Path(level_glob, "*")
        else:
            directories = hadoop.FileUtil.stat2Paths(self._glob(self.path) or None)
            name_filter = hadoop.GlobFilter(_HIDDEN_FILE_GLOB)
            statuses = (
                self.file_system.listStatus(directories, name_filter)
                if directories
                else []
            )
        paths = (status.getPath() for status in statuses)
        return [
            p.toString()
            for p in paths
            if self.file_system.getContentSummary(p).getLength()
        ]

    def make_folder(self) -> None:
        """Create the directory and any missing parents."""
        self.file_system.mkdirs(self.path)

    def move_to(self, target: "Location") -> None:
        """Move the file, raising ``OSError`` if the target file exists or the rename fails."""
        if target.is_file() or not self.file_system.rename(self.path, target.path):
            raise OSError(f"{self} could not be moved to {target}")

    def _glob(self, pattern):
        return self.file_system.globStatus(pattern) or []
