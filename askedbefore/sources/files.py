"""File utilities built on the Hadoop FileSystem API, so they work on any file system Spark can read."""

from __future__ import annotations

import re
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64


def join(folder: str, *parts: str) -> str:
    """Append ``parts`` to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def validate_folder_name(name: str) -> str:
    """Validate ``name`` as a directory name, rejecting paths, globs and hidden file names."""
    if not re.fullmatch(r"[^\W_][\w .-]*", name):
        raise ValueError(f"{name!r} cannot be the name of a table or collection.")
    return name


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.isFile(hadoop_path)


def is_file_or_nonempty_dir(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file or a non-empty directory."""
    file_system, hadoop_path = resolve(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.listStatusIterator(hadoop_path).hasNext()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob, in sorted order."""
    file_system, hadoop_path = resolve(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob, or ``None`` if nothing matches."""
    file_system, hadoop_path = resolve(spark, pattern)
    statuses = file_system.globStatus(hadoop_path)
    return statuses[-1].getPath().toString() if statuses else None


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, creating the target's parent directory. An existing target is never overwritten."""
    file_system, target_path = resolve(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        resolve(spark, source)[1], target_path
    ):
        raise OSError(f"{source} could not be moved to {target}.")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, draft: str, path: str, text: str) -> None:
    """Publish ``text`` atomically by writing it to the temporary file ``draft`` and renaming that to ``path``."""
    file_system, temp_path = resolve(spark, draft)
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if exists(spark, path) or not file_system.rename(
        temp_path, resolve(spark, path)[1]
    ):
        raise FileExistsError(f"Another writer published {path} first.")


def read_binary_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Return one row per file: ``path``, ``modificationTime``, ``length`` and ``content`` (read only if selected)."""
    return spark.read.format("binaryFile").load(
        paths if isinstance(paths, str) else list(paths)
    )


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Fingerprint a set of files by their paths, sizes and modification times, without reading their contents."""
    file_hash = xxhash64("path", "length", "modificationTime")
    count, digest = (
        read_binary_files(spark, paths)
        .agg(F.count("*"), F.hex(bit_xor(file_hash)))
        .first()
    )
    return f"{count}-{digest}"
