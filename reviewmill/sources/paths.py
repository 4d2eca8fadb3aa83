"""Path utilities built on the Hadoop FileSystem API, so they work with any storage that Spark can read."""

from contextlib import closing

from pyspark.sql import SparkSession

_PATH_LIST_SEPARATOR = "\n\n"


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its file system scheme."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_within(spark: SparkSession, path: str, directory: str) -> bool:
    """Return whether `path` equals or is under `directory`, comparing fully qualified paths."""
    return f"{qualify_path(spark, path)}/".startswith(
        f"{qualify_path(spark, directory)}/"
    )


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read up to `num_bytes` bytes from the start of a file."""
    fs, hadoop_path = resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(num_bytes))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = resolve(spark, pattern)
    matches = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(hadoop_path)
    )
    if not matches:
        return []
    # Concatenate the paths in the JVM to avoid a Py4J round trip for each one.
    path_seq = _get_java_class(
        spark, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(matches)
    return sorted(path_seq.mkString(_PATH_LIST_SEPARATOR).split(_PATH_LIST_SEPARATOR))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    fs, hadoop_path = resolve(spark, path)
    fs.createNewFile(hadoop_path)
