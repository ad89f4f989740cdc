"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so that the resulting pattern matches only ``path``."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def require_paths_absent(spark: SparkSession, *paths: str | None) -> None:
    """Raise ``FileExistsError`` if any of the output paths already exists."""
    for path in filter(None, paths):
        if exists(spark, path):
            raise FileExistsError(f"output already exists: {path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def require_file(spark: SparkSession, path: str) -> None:
    """Raise an error if ``path`` does not exist or is a directory."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"no such file: {path}")
    if fs.getFileStatus(hadoop_path).isDirectory():
        raise IsADirectoryError(f"expected a file, not a folder: {path}")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return all paths that match ``pattern``."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def has_matching_path(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches ``pattern``."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_indexed_files(scan: DataFrame) -> DataFrame:
    """Return the ``uri`` of each file in a scan's file index, without collecting them to Python."""
    spark = scan.sparkSession
    uris = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(scan._jdf.inputFiles())
        .toSeq()
    )
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


def ends_with(spark: SparkSession, path: str, ending: str) -> bool:
    """Return whether the file's contents end with ``ending``."""
    fs, hadoop_path = resolve_path(spark, path)
    expected = ending.encode()
    stream = fs.open(hadoop_path)
    try:
        stream.seek(max(fs.getFileStatus(hadoop_path).getLen() - len(expected), 0))
        return bytes(stream.readAllBytes()) == expected
    finally:
        stream.close()


def publish(spark: SparkSession, finished: str, path: str) -> None:
    """Move a completed file or directory to ``path`` in a single rename, without overwriting."""
    require_paths_absent(spark, path)
    fs, target = resolve_path(spark, path)
    if not fs.rename(resolve_path(spark, finished)[1], target):
        raise OSError(f"could not rename {finished} to {path}")


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically, so that readers never see partial contents."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    publish(spark, temp_path, path)


def read_small_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
