"""File utilities for any Hadoop-compatible file system."""

import re
import time
import uuid

from pyspark.sql import SparkSession

# Names that Spark writes: data files, partition folders, and the two subfolders of a saved model.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-.*|\w+=.*|metadata|stages")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the OS path, or None if ``path`` is not on a local or mounted file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith((".", "_")))


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` has contents that do not look like Spark output."""
    if exists(spark, f"{path}/_SUCCESS"):
        return
    if unexpected_names := [
        name
        for name in list_names(spark, path)
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]:
        raise FileExistsError(
            f"{path} holds {unexpected_names[0]!r}, which no job wrote."
        )


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a text file. The file must not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move_as_newest(
    spark: SparkSession, path: str, folder: str, after_millis: int
) -> int:
    """Move a file into a folder and return its new mtime, ``max(now, after_millis + 1)``."""
    file_system, source_path = _resolve_hadoop_path(spark, path)
    _, target_path = _resolve_hadoop_path(spark, f"{folder}/{source_path.getName()}")
    mtime_millis = max(after_millis + 1, time.time_ns() // 1_000_000)
    file_system.setTimes(source_path, mtime_millis, -1)
    if not file_system.rename(source_path, target_path):
        raise OSError(f"{path} could not be moved to {folder}.")
    return mtime_millis


class RunFolder:
    """A uniquely named folder for one run, so cleanup only deletes that run's files."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self.name = uuid.uuid4().hex
        self.path = f"{parent}/{self.name}"

    def remove(self) -> None:
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        file_system.delete(hadoop_path, True)
