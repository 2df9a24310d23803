"""Access files by their Spark URIs from inside a Python task."""

from functools import lru_cache
from urllib.parse import unquote, urlsplit

from pyarrow import fs

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@lru_cache(maxsize=16)
def _store(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    file_system, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return file_system, root.rstrip("/")


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a percent-encoded URI to an Arrow file system and path."""
    parts = urlsplit(uri)
    file_system, root = _store(parts.scheme or "file", parts.netloc)
    return file_system, root + unquote(parts.path)


def move_file(
    file_system: fs.FileSystem, source: str, target: str, may_be_gone: bool = False
) -> None:
    """Move a file, first moving the ``.crc`` checksum sidecar that Hadoop writes for local files."""
    checksum_paths = tuple(
        "/.".join(path.rsplit("/", 1)) + ".crc" for path in (source, target)
    )
    for paths, missing_ok in ((checksum_paths, True), ((source, target), may_be_gone)):
        try:
            file_system.move(*paths)
        except OSError:
            if not missing_ok or file_system.get_file_info(paths[0]).is_file:
                raise
