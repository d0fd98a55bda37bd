"""Path utilities backed by the same Hadoop filesystem that Spark uses."""

import re

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob pattern, or an empty list if the folder does not exist."""
    escaped_folder = re.sub(r"([*?\[\]{}\\])", r"\\\1", folder)
    filesystem, hadoop_path = _resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    ]


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path`` so that it resolves to the same location on every node.

    Local and mounted paths are returned without the ``file:`` scheme, for compatibility with other tools.
    """
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString().removeprefix("file:")


def get_path_fingerprint(spark: SparkSession, path: str) -> int | None:
    """Hash file metadata at or under ``path`` to detect added, removed or modified files without opening them."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
