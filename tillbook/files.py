"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Append path segments to `folder`, which may be a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape wildcard characters in a path, since Spark readers treat paths as glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI of a path that may be relative or lack a scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Return the `to_uri` result with a PyArrow-compatible scheme, for tasks that open files directly."""
    return re.sub(r"\As3a://", "s3://", to_uri(spark, path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getLen()


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a small metadata folder, excluding dotfiles, or `[]` if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith("."))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a UTF-8 text file using `create_file`."""
    create_file(spark, folder, name, text.encode())


def create_file(spark: SparkSession, folder: str, name: str, content: bytes) -> None:
    """Create a small file via a temporary file and a rename, so readers never see a partial write."""
    file_system, temp_path = _resolve_hadoop_path(
        spark, join(folder, f".{uuid4().hex}")
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    _, target_path = _resolve_hadoop_path(spark, join(folder, name))
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(join(folder, name))
