"""File utilities built on the Hadoop FileSystem API, so they support any path that Spark can read."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing
from datetime import datetime, timezone
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUPERSEDED_FOLDER = "_superseded"

_log = logging.getLogger(__name__)


class Entry(NamedTuple):
    """A file or subfolder in a folder listing."""

    name: str
    path: str
    is_folder: bool
    n_bytes: int


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def children(spark: SparkSession, folder: str) -> list[Entry]:
    """List a folder's entries sorted by name, excluding those that Spark treats as hidden."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        raise FileNotFoundError(f"No such folder: {folder}")
    statuses = (
        (status.getPath().getName(), status) for status in fs.listStatus(hadoop_path)
    )
    return sorted(
        Entry(
            name, f"{folder.rstrip('/')}/{name}", status.isDirectory(), status.getLen()
        )
        for name, status in statuses
        if not name.startswith(("_", "."))
    )


def walk(spark: SparkSession, folder: str) -> Iterator[Entry]:
    """Recursively yield the entries under ``folder`` in sorted path order."""
    for entry in children(spark, folder):
        yield entry
        if entry.is_folder:
            yield from walk(spark, entry.path)


def first_file(spark: SparkSession, path: str) -> str | None:
    """Return ``path`` if it is a file, otherwise the first file found under it, without fetching every name."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.isDirectory(hadoop_path):
        return path
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")) and (
            file_path := first_file(spark, f"{path.rstrip('/')}/{name}")
        ):
            return file_path
    return None


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the relative path segments (``steps``) of each non-hidden file under ``root``.

    Spark lists wide directory trees in parallel.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, root)
    if not fs.isDirectory(hadoop_path):
        raise FileNotFoundError(f"No such folder: {root}")
    escaped_root = re.sub(r"[][{}*?\\]", r"\\\g<0>", root)
    scan = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(escaped_root)
    )
    # Running the scan would skip empty files, so take the paths from its file index.
    input_files = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(scan._jdf.inputFiles())
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    urls = DataFrame(
        spark._jsparkSession.createDataset(input_files, string_encoder).toDF(), spark
    )
    segments = "split(url_decode(replace(regexp_replace(value, '^[^/]*(//[^/]*)?/', ''), '+', '%2B')), '/')"
    return urls.selectExpr(
        f"slice({segments}, {fs.makeQualified(hadoop_path).depth() + 1}, length(value)) AS steps"
    )


def find_all_by_name(spark: SparkSession, root: str, names: Sequence[str]) -> list[str]:
    """For each name, return the first matching file or non-empty folder under ``root`` in sorted path order."""
    segments = list_files(spark, root).selectExpr(
        "steps", "posexplode(steps) AS (place, name)"
    )
    matches = segments.filter(F.col("name").isin(*names))
    first_matches = dict(
        matches.groupBy("name").agg(F.expr("min(slice(steps, 1, place + 1))")).collect()
    )
    if missing_names := [name for name in names if name not in first_matches]:
        raise FileNotFoundError(f"No {' and no '.join(missing_names)} below {root}")
    return ["/".join([root.rstrip("/"), *first_matches[name]]) for name in names]


def find_by_name(spark: SparkSession, root: str, name: str) -> str:
    return find_all_by_name(spark, root, [name])[0]


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the full contents of a small file, such as a settings file or a model."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_range(spark: SparkSession, path: str, offset: int, n_bytes: int) -> bytes:
    """Read up to ``n_bytes`` starting at ``offset``, stopping at end of file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        stream.seek(offset)
        return bytes(stream.readNBytes(n_bytes))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(content))


def archive_existing_output(spark: SparkSession, path: str) -> str:
    """Move any existing output at ``path`` to a sibling ``_superseded`` folder and return ``path``.

    Nothing is deleted, so a failed rerun never loses the last successful output.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        suffix = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        parent = fs.makeQualified(hadoop_path).getParent().toString()
        _, archive_path = resolve_hadoop_path(
            spark, f"{parent}/{SUPERSEDED_FOLDER}/{hadoop_path.getName()}-{suffix}"
        )
        if not (
            fs.mkdirs(archive_path.getParent()) and fs.rename(hadoop_path, archive_path)
        ):
            raise OSError(f"Could not move the earlier output at {path} aside")
        _log.info("Moved the earlier %s to %s", path, SUPERSEDED_FOLDER)
    return path
