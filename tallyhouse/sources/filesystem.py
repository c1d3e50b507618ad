"""Path operations for any Hadoop-compatible file system."""

import posixpath
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from tallyhouse.errors import MissingInputError


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a literal path or glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a literal path or glob pattern matches any existing path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def require_path(spark: SparkSession, pattern: str) -> str:
    """Return ``pattern``, raising ``MissingInputError`` if it matches no path."""
    if not exists(spark, pattern):
        raise MissingInputError(f"Input not found: {pattern}")
    return pattern


def ensure_directory(spark: SparkSession, directory: str) -> str:
    """Create a directory if it does not exist, and return its fully qualified path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


class TemporaryDirectory:
    """A randomly named directory that is deleted on application exit, if not removed earlier."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str) -> None:
        self.path = f"{parent_dir.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._system, self._made = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._made)
        self._system.deleteOnExit(self._made)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._made, True)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file that must not already exist, and return its fully qualified path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    return fs.makeQualified(hadoop_path).toString()


@contextmanager
def overwriting(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a path to write to, staging the output if ``path`` already exists.

    Spark's overwrite mode deletes the existing output first, so a failed run loses it. Here the
    existing output stays in place until the staged output is complete and ready to move to
    ``path``. It is then backed up in a sibling ``_replaced`` directory, which Spark readers ignore.
    """
    if not exists(spark, path):
        yield path
        return
    parent_dir, name = posixpath.split(path.rstrip("/"))
    write_id = uuid4().hex[:12]
    staging_path = posixpath.join(parent_dir, f"_incoming-{write_id}")
    yield staging_path
    backup_dir = ensure_directory(
        spark, posixpath.join(parent_dir, "_replaced", write_id)
    )
    _rename(spark, path, f"{backup_dir}/{name}")
    _rename(spark, staging_path, path)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
