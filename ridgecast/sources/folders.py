"""Path and small-file utilities built on the Hadoop file system that Spark is configured with."""

import re
import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import SparkSession


def join_path(root: str, *parts: str) -> str:
    """Join path segments, skipping empty ones to avoid duplicate slashes."""
    segments = [segment for part in parts for segment in part.split("/") if segment]
    return "/".join([str(root).rstrip("/"), *segments])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_any_of(names: Iterable[object]) -> str:
    """Build a glob that matches any of ``names``."""
    return f"{{{','.join(map(str, names))}}}"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path that includes its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to a percent-encoded URI, the format that Python tasks expect."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of the entries in ``directory``."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def iter_glob_matches(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Iterate over the paths matching a glob in descending name order, fetching each lazily from the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    return (statuses[i].getPath().toString() for i in reversed(range(len(statuses))))


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in name order that matches a glob, or None if there is no match."""
    return next(iter_glob_matches(spark, pattern), None)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"{source} could not be moved to {target}.")


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def try_acquire_lock(spark: SparkSession, path: str, owner_id: str) -> bool:
    """Try to create a lock directory at ``path`` for ``owner_id``. Returns True for exactly one concurrent caller.

    The lock is a directory because a rename can overwrite a file, but never a non-empty directory.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_dir = join_path(path.rpartition("/")[0], f"_draft-{uuid.uuid4().hex}")
    create_file_atomically(spark, join_path(temp_dir, "mark"), owner_id.encode())
    fs.rename(_get_fs_and_path(spark, temp_dir)[1], hadoop_path)
    if (current_owner := get_lock_owner(spark, path)) is None:
        raise OSError(f"{path} could not be created.")
    return current_owner == owner_id


def get_lock_owner(spark: SparkSession, path: str) -> str | None:
    """Return the owner id of the lock at ``path``, or None if the lock is not held."""
    fs, hadoop_path = _get_fs_and_path(spark, owner_file := join_path(path, "mark"))
    return read_file(spark, owner_file).decode() if fs.exists(hadoop_path) else None


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file so that readers never see a partial write. Raises ``FileExistsError`` if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"Another job has already written {path}.")
