"""File system utilities built on the Hadoop FileSystem API that Spark itself uses."""

from contextlib import closing

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        jvm_path,
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, jvm_path = hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(jvm_path) or ()
    )


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a directory."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.isDirectory(jvm_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file or directory tree, or 0 if the path does not exist."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.getContentSummary(jvm_path).getLength() if fs.exists(jvm_path) else 0


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, jvm_path = hadoop_path(spark, path)
    with closing(fs.open(jvm_path)) as stream:
        return stream.readAllBytes().decode()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating parent directories as needed. Fail if the file exists."""
    fs, jvm_path = hadoop_path(spark, path)
    with closing(fs.create(jvm_path, False)) as stream:
        stream.write(content)


def rename_folder(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a directory within the same file system. Fail if ``new_path`` exists."""
    fs, source = hadoop_path(spark, path)
    _, target = hadoop_path(spark, new_path)
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"could not rename {path} to {new_path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, defaulting to the session's scheme and host."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toUri().toString()
