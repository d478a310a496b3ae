"""Output and scratch folders on any Hadoop-compatible file system.

A job replaces its output by adding a version: ``<output>/v000002-1f3a9c0e/`` becomes current once it contains the
``_FINISHED`` marker. All tables of a run are therefore committed atomically, and an interrupted run leaves the last
successful output in place. Files from earlier runs are never modified or deleted.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

from crashgauge.session import get_fs_and_path, remove_on_exit, get_shared_folder

FINISHED_MARKER = "_FINISHED"
CURRENT_VERSION_ALIAS = "@current"

_VERSION_NAME_PATTERN = re.compile(r"v(\d+)-[0-9a-f]{8}")


def _glob(spark: SparkSession, pattern: str) -> list:
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return list(fs.globStatus(hadoop_path) or [])


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(content))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    return read_bytes(spark, path).decode()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch folder under the shared folder. It is deleted when the Spark application exits."""
    path = f"{get_shared_folder(spark)}/crashgauge-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    remove_on_exit(spark, path)
    return path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_folder_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def describe_files(spark: SparkSession, pattern: str) -> list[tuple[str, int, int]]:
    """Return the path, modification time and total size of each glob match, for detecting changed inputs."""
    fs, _ = get_fs_and_path(spark, pattern)
    return sorted(
        (
            status.getPath().toString(),
            status.getModificationTime(),
            fs.getContentSummary(status.getPath()).getLength(),
        )
        for status in _glob(spark, pattern)
    )


def list_finished_versions(
    spark: SparkSession, output: str, before: int | None = None
) -> dict[int, str]:
    """Map finished version numbers to their folders, oldest first, keeping only those below ``before`` if given."""
    names = sorted(
        marker.getPath().getParent().getName()
        for marker in _glob(spark, f"{output}/v*/{FINISHED_MARKER}")
    )
    versions = {
        int(match[1]): f"{output}/{match[0]}"
        for match in map(_VERSION_NAME_PATTERN.fullmatch, names)
        if match
    }
    return {
        number: versions[number]
        for number in sorted(versions)
        if before is None or number < before
    }


def get_current_version(
    spark: SparkSession, output: str, before: int | None = None
) -> str | None:
    """Return the folder of the latest finished version, or ``None`` if there is none."""
    return next(reversed(list_finished_versions(spark, output, before).values()), None)


def require_version(spark: SparkSession, output: str) -> str:
    """Return the folder of the latest finished version, raising ``FileNotFoundError`` if there is none."""
    folder = get_current_version(spark, output)
    if folder is None:
        raise FileNotFoundError(f"no finished output in {output}")
    return folder


@contextmanager
def new_version(
    spark: SparkSession, output: str, number: int | None = None
) -> Iterator[str]:
    """Yield a new version folder and mark it finished if the block exits without an error.

    Streaming jobs pass their batch ID as ``number``, so that a retried batch supersedes its first attempt.
    """
    if number is None:
        number = max(list_finished_versions(spark, output), default=0) + 1
    folder = f"{output}/v{number:06d}-{uuid.uuid4().hex[:8]}"
    yield folder
    write_text(spark, f"{folder}/{FINISHED_MARKER}", "")


def get_or_create_version(
    spark: SparkSession, output: str, write: Callable[[str], None]
) -> str:
    """Return the current version's folder, calling ``write`` to populate a new one if no finished version exists."""
    folder = get_current_version(spark, output)
    if folder is None:
        with new_version(spark, output) as folder:
            write(folder)
    return folder


def resolve(spark: SparkSession, path: str) -> str:
    """Resolve ``<output>/@current/<table>`` to the path of that table in the current version."""
    output, alias, suffix = path.partition(f"/{CURRENT_VERSION_ALIAS}")
    return require_version(spark, output) + suffix if alias else path
