"""File utilities for any Hadoop-compatible file system that Spark is configured to access."""

import json
import re
import uuid
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def normalize_file_uri(uri: Column | str) -> Column:
    """Normalize a file URI to match :func:`qualify_path`: URL-decoded, with no empty authority."""
    normalized_uri = F.replace(uri, F.lit(":///"), F.lit(":/"))
    return F.url_decode(F.replace(normalized_uri, F.lit("+"), F.lit("%2B")))


def is_hidden(path: str) -> bool:
    """Return whether Spark's readers ignore a file or folder because of its name."""
    return re.search(r"/(_[^/=]*|\.[^/]*|[^/]*\._COPYING_)$", path) is not None


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist, and return its path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def list_files(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the full path and size of each file at or under ``path``, except ``_SUCCESS`` markers.

    Hidden folders are listed like files and are not traversed. Folders at the same depth are
    batched into a few JVM calls, since a call costs more than fetching a file's status.
    """
    fs, hadoop_path = get_fs_and_path(spark, path)
    (
        string_utils,
        hadoop_string_utils,
        iterator_utils,
        collection_utils,
        transformer_utils,
    ) = (
        getattr(spark._jvm, f"org.apache.{name}")
        for name in (
            "commons.lang3.StringUtils",
            "hadoop.util.StringUtils",
            "commons.collections4.IteratorUtils",
            "commons.collections4.CollectionUtils",
            "commons.collections4.TransformerUtils",
        )
    )

    def get_status_values(statuses, getter: str) -> list[str]:
        iterator = iterator_utils.getIterator(statuses)
        values = collection_utils.collect(
            iterator, transformer_utils.invokerTransformer(getter)
        )
        return [*filter(None, string_utils.join(values, "\0").split("\0"))]

    sizes, folders = {}, [hadoop_path.toString()]
    while folders:
        hadoop_paths = hadoop_string_utils.stringToPath(
            string_utils.split("\0".join(folders), "\0")
        )
        statuses, folders = fs.listStatus(hadoop_paths), []
        details = (
            get_status_values(statuses, getter)
            for getter in ("getPath", "isDirectory", "getLen")
        )
        for name, is_folder, size in zip(*details, strict=True):
            if is_folder == "true" and not is_hidden(name):
                folders.append(name)
            elif not name.endswith("/_SUCCESS"):
                sizes[name] = int(size)
    return sizes


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    fs, target_path = get_fs_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        get_fs_and_path(spark, source)[1], target_path
    ):
        raise FileExistsError(f"cannot move {source} to {target}")


@dataclass(frozen=True)
class CommitLog:
    """A folder of small, write-once JSON records that track completed work."""

    spark: SparkSession
    folder: str

    def has(self, key: str | int) -> bool:
        """Return whether a record exists for ``key``."""
        return exists(self.spark, self._path(key))

    def get(self, key: str | int) -> dict | None:
        """Return the record for ``key``, or None if it does not exist."""
        fs, hadoop_path = get_fs_and_path(self.spark, self._path(key))
        if not fs.exists(hadoop_path):
            return None
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def put(self, key: str | int, record: dict) -> None:
        """Add a record atomically by writing a temporary file and renaming it into place."""
        temp_path = f"{self._path(key)}.{uuid.uuid4().hex}.draft"
        fs, hadoop_path = get_fs_and_path(self.spark, temp_path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        move(self.spark, temp_path, self._path(key))

    def append(self, prefix: str, record: dict) -> int:
        """Append a record to the sequence ``prefix-1``, ``prefix-2``, ... and return its number."""
        sequence_number = self.last_number(prefix) + 1
        self.put(f"{prefix}-{sequence_number}", record)
        return sequence_number

    def latest(self, prefix: str) -> dict | None:
        """Return the latest record in a sequence, or None if it is empty."""
        sequence_number = self.last_number(prefix)
        return self.get(f"{prefix}-{sequence_number}") if sequence_number else None

    def last_number(self, prefix: str) -> int:
        """Find the last sequence number by exponential search, since streaming logs grow long."""
        upper_bound = 1
        while self.has(f"{prefix}-{upper_bound}"):
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        return upper_bound // 2 + bisect_left(
            candidates, True, key=lambda n: not self.has(f"{prefix}-{n}")
        )

    def _path(self, key: str | int) -> str:
        if not re.fullmatch(r"[\w.-]+", str(key)):
            raise ValueError(f"{key!r} may hold only letters, digits, '_', '.' and '-'")
        return f"{self.folder}/{key}.json"
