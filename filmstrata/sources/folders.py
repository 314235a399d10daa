"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import re
from contextlib import closing
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_own_folders: set[str] = set()


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def _entries(spark: SparkSession, folder: str):
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    names = (status.getPath().getName() for status in _entries(spark, folder))
    return sorted(name for name in names if not name.startswith((".", "_")))


def input_files(df: DataFrame) -> list[str]:
    """Fetch a DataFrame's input file URIs in one Py4J call; `inputFiles` makes two calls per file."""
    joined_uris = _get_jvm_class(
        df.sparkSession, "org.apache.hadoop.util.StringUtils"
    ).join(" ", df._jdf.inputFiles())
    return joined_uris.split(" ") if joined_uris else []


def file_sizes(spark: SparkSession, folder: str) -> list[int]:
    """Return the size in bytes of each file in a folder."""
    return [status.getLen() for status in _entries(spark, folder)]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to a path that must not exist. A subfolder of an owned folder stays owned by this run."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")
    if (
        source.rpartition("/")[0] in _own_folders
        and file_system.getFileStatus(target_path).isDirectory()
    ):
        _own_folders.add(target)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def make_owned_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that this run owns and may delete. An existing folder is not marked as owned."""
    if not exists(spark, folder):
        make_folder(spark, folder)
        _own_folders.add(folder)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is owned by this run and deleted on application exit."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    make_owned_folder(spark, folder)
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(hadoop_path)
    return folder


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder if this run owns it; otherwise do nothing."""
    if folder in _own_folders:
        _own_folders.remove(folder)
        file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
        file_system.cancelDeleteOnExit(hadoop_path)
        file_system.delete(hadoop_path, True)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)
    rename(spark, temp_path, path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 text file atomically using `write_bytes`."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
