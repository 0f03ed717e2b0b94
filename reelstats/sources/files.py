"""Hadoop file system operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileNotFoundError`` listing all missing paths, if there are any."""
    missing_paths = [path for path in paths if not exists(spark, path)]
    if missing_paths:
        raise FileNotFoundError(f"Missing input: {', '.join(missing_paths)}")


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent directories. Fail if the file exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()
