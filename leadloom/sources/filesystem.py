"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` exists and is a file."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.isFile(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` exists and is a directory."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.isDirectory(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file and any missing parent directories."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.createNewFile(path)


def list_folders_containing(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted parent directory names of the files matching the glob pattern."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().getParent().getName() for status in fs.globStatus(path)
    )


def remove_folder(spark: SparkSession, location: str) -> None:
    """Recursively delete a directory. Only use on directories created by the current run."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.delete(path, True)


def qualified(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of ``location``, including scheme and authority."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def move_folders(spark: SparkSession, pattern: str, target: str, but: str) -> None:
    """Move directories matching the glob pattern into ``target``, except the one named ``but``."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    _, destination = _resolve_hadoop_path(spark, target)
    for status in fs.globStatus(path):
        source = status.getPath()
        if source.getName() != but:
            fs.mkdirs(destination)
            if not fs.rename(
                source, _resolve_hadoop_path(spark, f"{target}/{source.getName()}")[1]
            ):
                raise OSError(f"Could not move {source} to {target}")
