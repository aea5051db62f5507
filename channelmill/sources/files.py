"""File utilities that work on any Hadoop-compatible file system available to the session."""

import uuid
from contextlib import closing

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)


def _resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_path(spark, location)
    return file_system.exists(path)


def has_content(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is a file or a non-empty folder."""
    file_system, path = _resolve_path(spark, location)
    return file_system.exists(path) and file_system.listStatusIterator(path).hasNext()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    file_system, path = _resolve_path(spark, folder)
    if not file_system.exists(path):
        return []
    # Fetch all paths as a single string, since one Py4J call per entry would be far slower.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(path)
    )
    listing = _get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )[1:-1]
    return (
        sorted(f",{listing}".split(f",{paths[0].getParent()}/")[1:]) if listing else []
    )


def make_folder(spark: SparkSession, location: str) -> None:
    file_system, path = _resolve_path(spark, location)
    file_system.mkdirs(path)


def create_temp_folder(spark: SparkSession, parent: str, purpose: str) -> str:
    """Create a uniquely named folder in `parent` that is deleted when the application exits."""
    folder = f"{parent}/channelmill-{purpose}-{uuid.uuid4().hex}"
    file_system, path = _resolve_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def touch(spark: SparkSession, location: str) -> None:
    """Atomically create a file containing its own name, by writing a temp file and renaming it."""
    folder, _, name = location.rpartition("/")
    file_system, temp_path = _resolve_path(spark, f"{folder}/.{name}")
    with closing(file_system.create(temp_path)) as stream:
        stream.write(name.encode())
    if not file_system.rename(temp_path, _resolve_path(spark, location)[1]):
        raise OSError(f"could not create {location}")
