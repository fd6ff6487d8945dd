"""Atomic publishing of related tables, such as a model's artifacts.

Tables are written to a new directory and published with a single marker file. A failure before then leaves
the previous release current. Older releases are retained for rollbacks and in-flight readers.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tastemill.core import files

RELEASE_MARKER = "_released.json"


def list_releases(spark: SparkSession, folder: str) -> list[str]:
    """List the published release paths in ``folder``, oldest first."""
    return [
        path.removesuffix(f"/{RELEASE_MARKER}")
        for path in files.glob_paths(spark, f"{folder}/release-*/{RELEASE_MARKER}")
    ]


def get_current_release(spark: SparkSession, folder: str) -> str:
    """Return the latest release path, falling back to ``folder`` for tables written there directly."""
    return [folder, *list_releases(spark, folder)][-1]


@contextmanager
def new_release(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield an output directory, and publish it as the current release if the block succeeds."""
    version = 1 + max(
        (
            int(release_dir.split("-")[-2])
            for release_dir in list_releases(spark, folder)
        ),
        default=0,
    )
    release_dir = f"{folder}/release-{version:06d}-{uuid.uuid4().hex[:8]}"
    yield release_dir
    files.write_document(spark, f"{release_dir}/{RELEASE_MARKER}", {"number": version})
