"""Session-level settings the library relies on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Only when the session names none (a local test session) is a private
    temporary folder created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="terroir-checkpoints-")
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names (local, HDFS, object store)."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written in this run."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jvm_path, True)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder, none if there is no such folder."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(entry.getPath().getName() for entry in fs.listStatus(jvm_path)) if fs.exists(jvm_path) else []


def write_whole(spark: SparkSession, path: str, text: str) -> None:
    """Make a small text file that is either there whole or not at all."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    part = hadoop.Path(f"{path}.part")
    fs = part.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(part, True)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(part, hadoop.Path(path)):
        raise OSError(f"could not put {path} in place")
