"""Read landing files as delivered, with arbitrary file names and per-file schemas.

Parquet files are detected by content rather than by extension. Every skipped object is reported
with a reason.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.operators.frames import literal_frame
from ridemill.schemas import SOURCE_FILE_SCHEMA, STRING, build_schema
from ridemill.services import Service
from ridemill.session import run_concurrently
from ridemill.sources import files
from ridemill.sources.workspace import make_unique_path

log = logging.getLogger(__name__)

UNREADABLE_FILES_SCHEMA = build_schema(SOURCE_FILE_SCHEMA, reason=STRING)
NOT_PARQUET = "not a Parquet file"
DAMAGED = "damaged"
UNFINISHED = "part of an unfinished write"


class LandedObject(NamedTuple):
    """A file in the landing bucket, identified by ``name``. Rewriting it changes its ``stamp``."""

    name: str
    path: str
    stamp: str


class Landing(NamedTuple):
    """Landing files grouped by schema, since Spark cannot read conflicting types in one scan.

    ``kinds`` holds one DataFrame per physical schema, and ``names`` lists the files in each. The
    ``source_file`` column is set to the file name unless the file already has that column.
    """

    kinds: list[DataFrame]
    names: list[list[str]]
    stamps: dict[str, str]
    unreadable: dict[str, str]

    def unreadable_objects(self, spark: SparkSession) -> DataFrame:
        """Return the skipped objects as a DataFrame with ``UNREADABLE_FILES_SCHEMA``."""
        return literal_frame(spark, self.unreadable.items(), UNREADABLE_FILES_SCHEMA)

    def require_columns(self, service: Service) -> "Landing":
        """Raise ``ValueError`` if a file is missing one of the service's required columns."""
        for df, file_names in zip(self.kinds, self.names, strict=True):
            if missing := set(service.required) - set(
                map(service.column_name, df.columns)
            ):
                raise ValueError(f"{file_names[0]} lacks {', '.join(sorted(missing))}")
        return self

    def require_intact(self) -> "Landing":
        """Raise ``ValueError`` if a Parquet file is corrupt, since skipping it would lose rows."""
        if corrupt_files := [
            name for name, reason in self.unreadable.items() if reason == DAMAGED
        ]:
            raise ValueError(f"damaged Parquet files: {', '.join(corrupt_files)}")
        return self


def build_bucket_glob(bucket: str, service: Service, year: int) -> str:
    """Build the glob pattern for one service and year in a landing bucket."""
    return files.join_path(bucket, f"{service.prefix(year)}*")


def list_objects(
    spark: SparkSession,
    source: str,
    service: Service,
    patterns: Iterable[str] | None = None,
) -> list[LandedObject]:
    """List the objects under a path or glob, or only those matching ``patterns`` if given.

    If the source is inside the service's directory, names start at that directory (for example
    ``yellow/2019/a.parquet``), so a file has the same name regardless of which job loads it.
    """
    literal_prefix = re.split(r"[*?\[{]", source)[0].rstrip("/")
    parent_dir = files.qualify_path(spark, literal_prefix).rpartition("/")[0]
    root = f"{parent_dir}/".rpartition(f"/{service.name}/")[0] or parent_dir
    return sorted(
        LandedObject(path.removeprefix(f"{root}/"), path, stamp)
        for pattern in ([source] if patterns is None else patterns)
        for path, stamp in files.walk_files(spark, pattern)
    )


def _inspect_file_schema(
    spark: SparkSession, path: str
) -> tuple[str | None, str | None]:
    """Return ``(physical schema text, None)``, or ``(None, reason)`` if the file is unreadable."""
    if "/_temporary/" in path:
        return None, UNFINISHED
    if files.read_first_bytes(spark, path, 4) != b"PAR1":
        return None, NOT_PARQUET
    schema_text = files.read_parquet_schema_text(spark, path)
    return schema_text, None if schema_text else DAMAGED


def _is_hidden(obj: LandedObject) -> bool:
    """Return whether Spark skips the file because of its name, even when given its exact path."""
    return re.search(r"/[_.][^/]*\Z|\._COPYING_\Z", obj.path) is not None


def _read_schema_group(spark: SparkSession, alike: Sequence[LandedObject]) -> DataFrame:
    first = alike[0]
    if _is_hidden(first):
        staging_path = make_unique_path(spark, "hidden-file")
        files.copy(spark, first.path, staging_path)
        df = spark.read.parquet(staging_path)
        file_name = F.lit(first.name)
    else:
        df = spark.read.parquet(*(files.escape_glob(obj.path) for obj in alike))
        path = F.col("_metadata.file_path")
        if any(quote(obj.path, safe="/:=") != obj.path for obj in alike):
            path = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
        file_name = F.substr(path, F.lit(len(first.path) - len(first.name) + 1))
    return (
        df
        if "source_file" in df.columns
        else df.select(file_name.alias("source_file"), "*")
    )


def open_objects(spark: SparkSession, objects: Sequence[LandedObject]) -> Landing:
    """Read objects grouped by Parquet schema, logging a warning for each unreadable one."""
    results = run_concurrently(
        spark, (partial(_inspect_file_schema, spark, obj.path) for obj in objects)
    )
    groups, unreadable = defaultdict(list), {}
    for obj, (schema_text, reason) in zip(objects, results, strict=True):
        if reason:
            unreadable[obj.name] = reason
            log.warning("%s is not read: %s", obj.path, reason)
        else:
            groups[obj.path if _is_hidden(obj) else schema_text].append(obj)
    return Landing(
        kinds=run_concurrently(
            spark,
            (partial(_read_schema_group, spark, group) for group in groups.values()),
        ),
        names=[[obj.name for obj in group] for group in groups.values()],
        stamps={obj.name: obj.stamp for group in groups.values() for obj in group},
        unreadable=unreadable,
    )


def read_delivered_files(spark: SparkSession, source: str, service: Service) -> Landing:
    """Read and validate all files under a path or glob pattern.

    Raises if no Parquet file is found, or if one is corrupt or is missing a required column.
    """
    landing = open_objects(spark, list_objects(spark, source, service))
    if not landing.require_intact().kinds:
        raise FileNotFoundError(f"there is no Parquet file at {source}")
    return landing.require_columns(service)
