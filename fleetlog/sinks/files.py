"""Small file-system helpers over the Hadoop API of the session (any URI scheme)."""

from __future__ import annotations

import errno
import os

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS}")


def mark(spark: SparkSession, path: str, marker: str) -> None:
    """Put an empty file ``marker`` into folder ``path``."""
    fs, p = _fs(spark, f"{path.rstrip('/')}/{marker}")
    fs.create(p, True).close()


def committed_dirs(spark: SparkSession, path: str, prefix: str, marker: str = SUCCESS) -> list[str]:
    """Names of the sub-folders of ``path`` starting with ``prefix`` whose write committed.

    One glob for the commit markers, however many sub-folders there are.
    """
    fs, p = _fs(spark, path)
    jvm = spark._jvm
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{prefix}*/{marker}"))
    if found is None:
        return []
    return sorted(st.getPath().getParent().getName() for st in found)


def publish(spark: SparkSession, staged: str, path: str) -> bool:
    """Rename the folder ``staged`` to ``path`` in one step; False if ``path`` has content already.

    Of several writers that publish under one name exactly one succeeds.  That needs a file
    system that renames folders atomically, as HDFS and local disks do and plain object
    stores do not.
    """
    fs, target = _fs(spark, path)
    source = _fs(spark, staged)[1]
    if fs.getUri().getScheme() == "file":
        # Hadoop's local file system looks for the target first and renames after that.
        try:
            os.rename(source.toUri().getPath(), target.toUri().getPath())
        except OSError as error:
            if error.errno in (errno.ENOTEMPTY, errno.EEXIST):
                return False
            raise
        return True
    return _rename_to_new(spark, source, target)


def _rename_to_new(spark: SparkSession, source, target) -> bool:
    hadoop = spark._jvm.org.apache.hadoop.fs
    context = hadoop.FileContext.getFileContext(target.toUri(), spark._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        context.rename(source, target, no_options)
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
            return False
        raise
    return True
