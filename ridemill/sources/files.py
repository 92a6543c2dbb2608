"""Path and file utilities for any Hadoop-compatible file system."""

import re
from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join_path(directory: str, name: str) -> str:
    """Return the path of ``name`` inside ``directory``."""
    return f"{str(directory).rstrip('/')}/{name}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as it appears in file listings."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory, or 0 if the path does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return 0
    return fs.getContentSummary(hadoop_path).getLength()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def walk_files(spark: SparkSession, pattern: str) -> Iterator[tuple[str, str]]:
    """Recursively yield the path and ``size@mtime`` stamp of each file under a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    stack = list(fs.globStatus(hadoop_path) or [])
    while stack:
        status = stack.pop()
        if status.isDirectory():
            stack.extend(fs.listStatus(status.getPath()))
        else:
            yield status.getPath().toString(), f"{status.getLen()}@{status.getModificationTime()}"


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` bytes from the start of a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(num_bytes))
    finally:
        stream.close()


def read_parquet_schema_text(spark: SparkSession, path: str) -> str | None:
    """Read the schema from a Parquet footer without a Spark job; return None if unreadable."""
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    try:
        footer = reader.readFooter(
            spark._jsc.hadoopConfiguration(), _resolve_hadoop_path(spark, path)[1]
        )
    except Py4JJavaError:
        return None
    return footer.getFileMetaData().getSchema().toString()


def copy(spark: SparkSession, src_path: str, dst_path: str) -> None:
    """Copy a file within or across file systems."""
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file_util.copy(
        *_resolve_hadoop_path(spark, src_path),
        *_resolve_hadoop_path(spark, dst_path),
        False,
        False,
        hadoop_conf,
    )


def move(spark: SparkSession, src_path: str, dst_path: str) -> None:
    """Move a directory within a file system, failing if the destination exists."""
    fs, source = _resolve_hadoop_path(spark, src_path)
    _, destination = _resolve_hadoop_path(spark, dst_path)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"could not move {src_path} to {dst_path}")
