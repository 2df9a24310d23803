"""Versioned storage for small JSON documents, such as manifests and fitted models. All versions are retained.

Version 1,234,567 is stored as ``001/234/567.json``, so finding the latest version only lists a few small
directories, regardless of the number of versions.
"""

import json

from pyspark.sql import SparkSession

from ridgecast.sources.folders import (
    create_file_atomically,
    join_path,
    escape_glob,
    iter_glob_matches,
    read_file,
)

_THREE_DIGIT_GLOB = "[0-9]" * 3


def _find_latest_path(
    spark: SparkSession, directory: str, depth: int = 2
) -> str | None:
    matches = iter_glob_matches(
        spark, f"{escape_glob(directory)}/{_THREE_DIGIT_GLOB}{'' if depth else '.json'}"
    )
    return next(
        filter(
            None,
            (
                (_find_latest_path(spark, path, depth - 1) for path in matches)
                if depth
                else matches
            ),
        ),
        None,
    )


def load_document(spark: SparkSession, directory: str) -> dict:
    """Load the latest document in ``directory`` with its ``version``, or ``{"version": 0}`` if there is none."""
    latest_path = _find_latest_path(spark, directory)
    return json.loads(read_file(spark, latest_path)) if latest_path else {"version": 0}


def save_document(
    spark: SparkSession, directory: str, document: dict, after: int | None = None
) -> None:
    """Save ``document`` as the next version. Pass its base version as ``after`` to fail on a concurrent write."""
    version = (
        load_document(spark, directory)["version"] if after is None else after
    ) + 1
    content = json.dumps({**document, "version": version}, indent=1)
    create_file_atomically(
        spark,
        join_path(directory, f"{version:011,d}.json".replace(",", "/")),
        content.encode(),
    )
