"""Utilities for any Hadoop-compatible file system. None of them delete data."""

import re

from pyspark.sql import SparkSession

from comeback.session import map_concurrently


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_files(spark: SparkSession, folder: str, pattern: str) -> dict[str, int]:
    """Return the size of each file matching a glob pattern, keyed by its path relative to ``folder``."""
    fs, glob_path = _get_fs_and_path(
        spark, re.sub(r"[][{}*?\\]", r"\\\g<0>", folder) + f"/{pattern}"
    )
    depth = pattern.count("/") + 1
    matches = (
        (status.getPath().toString(), status.getLen())
        for status in fs.globStatus(glob_path) or []
    )
    return {"/".join(path.split("/")[-depth:]): size for path, size in matches}


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent directories, unless it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def change_suffixes(
    spark: SparkSession, folder: str, old_suffix: str, new_suffix: str
) -> None:
    """Rename newly written files in ``folder`` from ``old_suffix`` to ``new_suffix`` to reflect their format."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)

    def rename(name: str) -> None:
        if not fs.rename(
            hadoop_path.suffix(f"/{name}"),
            hadoop_path.suffix(f"/{name.removesuffix(old_suffix)}{new_suffix}"),
        ):
            raise OSError(f"Could not rename {name} in {folder}")

    map_concurrently(
        spark,
        rename,
        [name for name in list_names(spark, folder) if name.endswith(old_suffix)],
    )
