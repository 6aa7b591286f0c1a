"""File utilities built on the Hadoop FileSystem API, so paths resolve the same way as in Spark's readers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob(spark: SparkSession, pattern: str):
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, what: str) -> str:
    """Return ``path`` if it exists, or raise a FileNotFoundError that describes it as ``what``."""
    if not exists(spark, path):
        raise FileNotFoundError(
            f"{what} not found at {path}; check the path, or run the job that writes it"
        )
    return path


def require_safe_to_overwrite(spark: SparkSession, path: str) -> str:
    """Return ``path`` if it is unused or contains only Spark output; otherwise raise, so a typo cannot destroy data."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        n_entries, n_spark_entries = (
            len(_glob(spark, f"{path}/{pattern}"))
            for pattern in ("*", "{part-*,_*,.*,[!_.]*=*}")
        )
        if fs.getFileStatus(hadoop_path).isFile() or n_spark_entries < n_entries:
            raise ValueError(
                f"{path} holds something other than earlier output; choose another output path"
            )
    return path


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains Spark's ``_SUCCESS`` marker."""
    return exists(spark, f"{folder}/_SUCCESS")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    return [status.getPath().toString() for status in _glob(spark, pattern)]


def _to_object_array(spark: SparkSession, java_array):
    """Copy a Java array to an ``Object[]``, since Py4J does not match other array types to ``Object[]`` parameters."""
    objects = spark.sparkContext._gateway.new_array(spark._jvm.Object, len(java_array))
    spark._jvm.System.arraycopy(java_array, 0, objects, 0, len(objects))
    return objects


def _paths_to_df(spark: SparkSession, java_strings) -> DataFrame:
    """Convert a Java array of paths to a DataFrame inside the JVM, avoiding a Py4J call per element."""
    java_list = spark._jvm.java.util.Arrays.asList(
        _to_object_array(spark, java_strings)
    )
    paths = spark._jsparkSession.createDataset(
        java_list, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths.toDF(), spark).select(
        regexp_replace("value", ":///", ":/").alias("path")
    )


def list_paths_recursive(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` of every entry under ``folder`` breadth-first, including those Spark's readers ignore."""
    jvm, levels = spark._jvm, []
    while statuses := _glob(spark, folder + "/*" * len(levels)):
        paths = _to_object_array(
            spark, jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        )
        levels.append(
            _paths_to_df(
                spark, jvm.org.apache.commons.lang3.ArrayUtils.toStringArray(paths)
            )
        )
    return reduce(DataFrame.union, levels)


def list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` URI of each zero-byte file under ``folder``. Spark lists these but never scans them."""
    files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    scanned_paths = files.select(
        regexp_replace("_metadata.file_path", ":///", ":/").alias("path")
    )
    return _paths_to_df(spark, files._jdf.inputFiles()).join(
        scanned_paths, "path", "anti"
    )


def has_magic_bytes(spark: SparkSession, path: str, prefix: bytes) -> bool:
    """Return whether the file at ``path``, or the first data file under that directory, starts with ``prefix``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.getFileStatus(hadoop_path).isDirectory():
        children = _glob(spark, f"{path}/[!_.]*")
        return bool(children) and has_magic_bytes(
            spark, children[0].getPath().toString(), prefix
        )
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(len(prefix))) == prefix
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating parent directories and overwriting any existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small text file to a temporary path and rename it, so readers never see a partial write."""
    write_text(spark, f"{path}.draft", text)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path.suffix(".draft"), hadoop_path):
        raise OSError(f"could not publish {path}; is another job writing there?")


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
